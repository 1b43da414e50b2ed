"""Scoring text with the term weights of the row's own group.

Two forms give the same numbers:

* the *join* form (``score_texts``) explodes each text into tokens and joins the long weight
  table on ``(group, token)``. It scales with the vocabulary: weights are shuffled once on the
  join key (or broadcast when AQE sees they are small), and skewed hot tokens are split by AQE's
  skew-join handling.
* the *map* form (``weight_maps`` + ``score_with_map``) puts a group's whole vocabulary into one
  ``map<string,double>`` and looks every token up in it. Map lookups are linear scans in Spark,
  and every row carries its group's map, so this form is for small vocabularies only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termweave.functions import text as T


def _cols(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


def weight_maps(weights: DataFrame, group: str, weight: str, token: str = "token",
                map_col: str = "model_map") -> DataFrame:
    """One row per group: ``token -> weight`` for all of the group's tokens.

    Weights must be unique on ``(group, token)``; a repeated key raises in Spark.
    """
    entries = F.collect_list(F.struct(F.col(token), F.col(weight).cast("double")))
    return weights.groupBy(group).agg(F.map_from_entries(entries).alias(map_col))


def score_with_map(tokens: Column, model_map: Column) -> Column:
    """Sum of the map's weight for each token occurrence; unknown tokens and NULL weights add 0."""
    return F.aggregate(
        tokens, F.lit(0.0),
        lambda acc, t: acc + F.coalesce(F.try_element_at(model_map, t), F.lit(0.0)),
    )


def score_rows_with_maps(rows: DataFrame, maps: DataFrame, group: str, tokens: Column,
                         map_col: str = "model_map", keep: Sequence[str] = ()) -> DataFrame:
    """Score every row against its group's map; rows whose group has no map are dropped."""
    joined = rows.join(F.broadcast(maps), on=group, how="inner")
    return joined.select(*keep, F.col(group), score_with_map(tokens, F.col(map_col)).alias("score"))


def score_texts(rows: DataFrame, weights: DataFrame, key: str | Sequence[str], group: str,
                tokens: Column, weight: str, token: str = "token") -> DataFrame:
    """Score each row's tokens with its group's long weights (the join form).

    ``rows`` must be unique on ``key``, which should include ``group``. Rows whose group has
    no weights are dropped; rows with no matching token, NULL or empty text score 0. Returns
    ``key..., score``.
    """
    return score_texts_by(rows, weights, key, group, tokens, {"score": weight}, token)


def score_texts_by(rows: DataFrame, weights: DataFrame, key: str | Sequence[str],
                   group: str | Sequence[str], tokens: Column, outputs: dict[str, str],
                   token: str = "token") -> DataFrame:
    """The join form for several weight columns at once: ``{output column: weight column}``.

    One explode, one join and one aggregate serve every scheme.
    """
    keys, group = _cols(key), _cols(group)
    if not set(group) <= set(keys):
        raise ValueError("the row key must include the group columns")
    groups = weights.select(*group).distinct()
    modelled = rows.join(groups, on=group, how="left_semi")
    occurrences = modelled.select(*keys, F.explode_outer(tokens).alias(token))
    w = weights.select(*group, token, *[F.col(c).cast("double").alias(f"_w_{o}")
                                        for o, c in outputs.items()])
    scored = occurrences.join(w, on=[*group, token], how="left")
    return scored.groupBy(*keys).agg(*[
        F.sum(F.coalesce(F.col(f"_w_{o}"), F.lit(0.0))).alias(o) for o in outputs])


def suggest_groups(rows: DataFrame, weights: DataFrame, key: str | Sequence[str], group: str,
                   tokens: Column, weight: str, token: str = "token", digits: int = 12) -> DataFrame:
    """The group whose vocabulary fits each text best: ``key..., group, score, runner_up_score``.

    A group's score is the sum of its weights over the text's token occurrences, rounded to
    ``digits``; equal scores go to the first group name. Where no score is above 0 (no known
    token, NULL or empty text), the group is NULL and both scores are 0. ``rows`` must be unique
    on ``key``. A token that all groups share weighs nothing under tf-idf, so the most frequent
    tokens meet no weight in the join. A text holds at most one score per group.
    """
    keys = _cols(key)
    known = weights.where(F.col(weight) > 0).select(group, token, F.col(weight).cast("double").alias("_w"))
    occurrences = rows.select(*keys, F.explode_outer(tokens).alias(token))
    scores = occurrences.join(known, token, "left").groupBy(*keys, group) \
        .agg(F.round(F.sum("_w"), digits).alias("_score"))
    ranked = F.array_sort(F.collect_list(
        F.when(F.col("_score") > 0, F.struct((-F.col("_score")).alias("lost"), F.col(group).alias("name")))))
    best = scores.groupBy(*keys).agg(ranked.alias("_ranked"))

    def score(place: int) -> Column:
        return F.coalesce(-F.get("_ranked", F.lit(place))["lost"], F.lit(0.0))

    return best.select(*keys, F.get("_ranked", F.lit(0))["name"].alias(group),
                       score(0).alias("score"), score(1).alias("runner_up_score"))


def raw_tokens(text: Column | str) -> Column:
    """Tokens of raw text as the scorer sees them: split on white space, nothing else."""
    return T.whitespace_tokens(text)


def normalized_tokens(text: Column | str) -> Column:
    """Tokens of text normalised like the vocabulary, split on single spaces, unfiltered."""
    return T.space_tokens(T.clean_text(text))
