"""Approximate nearest neighbours by cosine: a hierarchical navigable small-world graph per shard (after Malkov and Yashunin, 2016).

Rows are dealt into shards by a hash of their ids. A shard's distinct vectors are the nodes of its graph, and rows
with equal vectors share one. Nodes are numbered so that layer i holds the first ``sizes[i]`` of them, and links
are flat arrays of node numbers: a layer is a table with a row per node, padded with -1. Each shard is built by one
task and stored as one row, so an index can be kept and searched again.

Every query goes to all shards. In each it walks from the top layer down to a beam of the ``BEAM`` nearest nodes found;
their rows are scored exactly, in double precision, and the best of all shards are ranked. Work for
a query thus grows with the number of shards and the logarithm of their size: use shards as large as a task's memory allows.

Many nodes or queries walk at once, one step each, so that all arithmetic is done on arrays.

Vectors that are null, zero, or hold a null or non-finite component take no part, and only vectors of one length are compared.
Of rows with one id the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from termweave.lake import Lake
from termweave.llm.vector_blocks import is_finite, matrix, numbers, one_per_id, renewed

SHARD_ROWS = 16384
LINKS = 12                 # links of a node; twice as many in the lowest layer
BACK_LINKS = 6             # links back to new nodes that a node weighs at once
BUILD_BEAM = 48
BEAM = 192
FAN_OUT = 16               # a layer has this many times the nodes of the next higher one
AT_ONCE = 256              # nodes or queries that walk together
QUERY_BLOCK = 4096
_STEPS = 4                 # nodes of a beam expanded in one step

_INDEX = ("length int, shard long, ids array<long>, nodes array<int>, vectors array<double>, "
          "sizes array<int>, links array<int>")
_FOUND = "query_id long, vec_id long, score double"


@dataclass
class Graph:
    """Links of all layers, lowest first, over the nodes' unit vectors."""

    units: np.ndarray
    layers: list[np.ndarray]

    def search(self, asked: np.ndarray, width: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, similarities) of each vector's beam in layer ``lowest``, nearest first; -1 where there are fewer."""
        found = np.zeros((len(asked), 1), np.int32)
        for layer in range(len(self.layers) - 1, lowest, -1):
            found, _ = self.walk(self.layers[layer], asked, found[:, :1], _STEPS)
        return self.walk(self.layers[lowest], asked, found, width)

    def walk(self, links: np.ndarray, asked: np.ndarray, entries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow links from the entries until no node of the beam has an unseen neighbour that is nearer."""
        every = np.arange(len(asked))[:, None]
        seen = np.zeros((len(asked), len(links) + 1), bool)    # the last column stands for the padding, -1
        seen[:, -1] = True
        seen[every, entries] = True
        beam = np.full((len(asked), width), -1, np.int32)
        nearness = np.full((len(asked), width), -np.inf, np.float32)
        beam[:, :entries.shape[1]] = entries
        nearness[:, :entries.shape[1]] = np.einsum("qd,qed->qe", asked, self.units[entries])
        waiting = beam >= 0
        active = np.arange(len(asked))
        while len(active):
            waits, near = waiting[active], nearness[active]
            order = np.argsort(np.where(waits, -near, np.inf), axis=1)[:, :_STEPS]
            rows = np.arange(len(active))[:, None]
            next_nodes = np.where(waits[rows, order], beam[active][rows, order], -1)
            waiting[active[:, None], order] = False
            around = np.where(next_nodes[:, :, None] >= 0, links[next_nodes], -1).reshape(len(active), -1)
            around = np.sort(around, axis=1)       # two nodes may share a neighbour
            around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
            around = np.where(seen[active[:, None], around], -1, around)
            seen[active[:, None], around] = True
            fresh_rows, fresh_columns = np.nonzero(around >= 0)
            sims = np.full(around.shape, -np.inf, np.float32)
            sims[fresh_rows, fresh_columns] = np.einsum("nd,nd->n", asked[active[fresh_rows]], self.units[around[fresh_rows, fresh_columns]])
            nodes, near = np.hstack([beam[active], around]), np.hstack([near, sims])
            waits = np.hstack([waiting[active], around >= 0])
            best = np.argpartition(-near, width - 1, axis=1)[:, :width]
            beam[active], nearness[active], waiting[active] = nodes[rows, best], near[rows, best], waits[rows, best] & (near[rows, best] > -np.inf)
            active = active[waiting[active].any(axis=1)]
        order = np.argsort(-nearness, axis=1, kind="stable")
        return beam[every, order], nearness[every, order]


def _spread(units: np.ndarray, owners: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose each owner's links among candidates: the nearest that lie nearer to it than to any link chosen before.

    Places left over go to the nearest of the others.
    """
    order = np.argsort(-near, axis=1, kind="stable")
    rows = np.arange(len(owners))[:, None]
    nodes, near = nodes[rows, order], near[rows, order]
    usable = (nodes >= 0) & (nodes != owners[:, None])
    between = units[nodes] @ units[nodes].transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    for place in range(nodes.shape[1]):
        crowded = (chosen & (between[:, place] > near[:, place, None])).any(axis=1)
        chosen[:, place] = usable[:, place] & ~crowded & (chosen.sum(axis=1) < most)
    first = np.argsort(np.where(chosen, 0, np.where(usable, 1, 2)), axis=1, kind="stable")[:, :most]
    links = np.where(usable[rows, first], nodes[rows, first], -1).astype(np.int32)
    return np.pad(links, ((0, 0), (0, most - links.shape[1])), constant_values=-1)


def _connect(graph: Graph, layer: int, new: np.ndarray, most: int) -> None:
    """Link new nodes of a layer with their neighbours among earlier ones and each other, in both directions."""
    links, units = graph.layers[layer], graph.units
    nodes, near = graph.search(units[new], BUILD_BEAM, layer) if new[0] else (np.zeros((len(new), 0), np.int32), np.zeros((len(new), 0), np.float32))
    among = units[new] @ units[new].T
    np.fill_diagonal(among, -np.inf)
    mates = np.argsort(-among, axis=1)[:, :most]
    nodes = np.hstack([nodes, new[mates]])
    near = np.hstack([near, among[np.arange(len(new))[:, None], mates]])
    links[new] = _spread(units, new, nodes, near, most)

    sources, targets = np.repeat(new, most), links[new].ravel()
    sources, targets = sources[targets >= 0], targets[targets >= 0]
    order = np.argsort(targets, kind="stable")
    sources, targets = sources[order], targets[order]
    _, first, counts = np.unique(targets, return_index=True, return_counts=True)
    place = np.arange(len(targets)) - np.repeat(first, counts)
    # Most nodes were chosen by few new ones; the others take several rounds.
    for begin in range(0, int(counts.max(initial=0)), BACK_LINKS):
        now = (place >= begin) & (place < begin + BACK_LINKS)
        back, at = np.unique(targets[now], return_inverse=True)
        wanted = np.full((len(back), BACK_LINKS), -1, np.int32)
        wanted[at, place[now] - begin] = sources[now]
        wanted[(links[back][:, :, None] == wanted[:, None, :]).any(axis=1)] = -1
        nodes = np.hstack([links[back], wanted])
        near = np.where(nodes >= 0, np.einsum("nd,ncd->nc", units[back], units[nodes]), -np.inf)
        links[back] = _spread(units, back, nodes, near, most)


def build_graph(units: np.ndarray) -> Graph:
    """The graph of unit vectors, whose order decides which of them are in higher layers."""
    sizes = [len(units)]
    while sizes[-1] > 2 * FAN_OUT:
        sizes.append(sizes[-1] // FAN_OUT)
    graph = Graph(units, [np.full((n, 2 * LINKS if layer == 0 else LINKS), -1, np.int32) for layer, n in enumerate(sizes)])
    for layer in range(len(sizes) - 1, -1, -1):
        done = 0
        while done < sizes[layer]:     # a round adds at most as many nodes as there are
            new = np.arange(done, min(sizes[layer], done + min(AT_ONCE, max(LINKS, done))), dtype=np.int32)
            _connect(graph, layer, new, graph.layers[layer].shape[1])
            done += len(new)
    return graph


def _index_shard(table: pa.Table) -> pa.Table:
    ids, vectors = numbers(table, "id"), matrix(table, "vector")
    ids, vectors = ids[np.argsort(ids)], vectors[np.argsort(ids)]
    distinct, nodes = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(len(ids)).permutation(len(distinct))
    number = np.empty(len(mixed), np.int32)
    number[mixed] = np.arange(len(mixed))
    distinct, nodes = distinct[mixed], number[nodes.ravel()]
    graph = build_graph(_units(distinct))
    row = {"length": table.column("length")[0].as_py(), "shard": table.column("shard")[0].as_py(), "ids": ids, "nodes": nodes,
           "vectors": distinct.ravel(), "sizes": np.array([len(layer) for layer in graph.layers], np.int32),
           "links": np.concatenate([layer.ravel() for layer in graph.layers])}
    return pa.table({name: pa.array([value]) for name, value in row.items()}).cast(
        pa.schema([("length", pa.int32()), ("shard", pa.int64()), ("ids", pa.list_(pa.int64())), ("nodes", pa.list_(pa.int32())),
                   ("vectors", pa.list_(pa.float64())), ("sizes", pa.list_(pa.int32())), ("links", pa.list_(pa.int32()))]))


def _units(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)       # so that squares neither overflow nor vanish
    scaled = vectors / largest
    return (scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))).astype(np.float32)


def _search_shard(k: int, width: int):
    def search(shards: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if shards.num_rows and queries.num_rows:
            get = lambda name: shards.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
            sizes, links, nodes, ids = (get(name) for name in ("sizes", "links", "nodes", "ids"))
            vectors = get("vectors").reshape(sizes[0], -1)
            ends = np.cumsum(sizes * np.where(np.arange(len(sizes)) == 0, 2 * LINKS, LINKS))
            graph = Graph(_units(vectors), [part.reshape(n, -1) for part, n in zip(np.split(links, ends[:-1]), sizes)])
            by_node = np.argsort(nodes, kind="stable")         # ids ascend within a node
            starts = np.searchsorted(nodes[by_node], np.arange(len(vectors) + 1))
            asked, wanted = numbers(queries, "id"), matrix(queries, "vector")
            for first in range(0, len(asked), AT_ONCE):
                own = wanted[first:first + AT_ONCE]
                beams, _ = graph.search(_units(own), max(width, k + 1))
                for query, vector, beam in zip(asked[first:first + AT_ONCE].tolist(), own, beams):
                    found.append(_best_rows(query, vector, beam[beam >= 0], vectors, ids[by_node], starts, k))
        columns = [np.concatenate(column) for column in zip(*found)]
        return pa.table(dict(zip(["query_id", "vec_id", "score"], columns)))

    return search


def _cosines(vector: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    vector, vectors = vector / np.abs(vector).max(), vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors * vector).sum(axis=1) / np.sqrt((vector * vector).sum()) / np.sqrt((vectors * vectors).sum(axis=1))


def _best_rows(query: int, vector: np.ndarray, nodes: np.ndarray, vectors: np.ndarray, ids: np.ndarray, starts: np.ndarray, k: int):
    """The ``k`` rows that are nearest among those of some nodes; a node's first ``k + 1`` ids are enough."""
    scores, counts = _cosines(vector, vectors[nodes]), np.minimum(starts[nodes + 1] - starts[nodes], k + 1)
    places = np.repeat(starts[nodes], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    rows, scores = ids[places], np.repeat(scores, counts)
    rows, scores = rows[rows != query], scores[rows != query]
    best = np.lexsort((rows, -scores))[:k]
    return np.full(len(best), query), rows[best], scores[best]


def _usable(rows: DataFrame) -> DataFrame:
    vector = F.transform("vector", lambda x: x.cast("double"))
    rows = rows.select("id", F.when(is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0), vector).alias("vector"))
    return one_per_id(rows.where("vector IS NOT NULL")).withColumn("length", F.size("vector"))


def build_index(rows: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Graphs over all rows of a table with a long ``id`` and a ``vector``, one shard a row; store it before use.

    A shard takes long to build for its size, so shards are dealt to tasks by number, not packed by size.
    """
    rows = Lake.fresh(rows.sparkSession, "neighbours").store(rows.sparkSession, _usable(rows), "vectors", "rows")
    shards = rows.groupBy("length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = rows.join(shards, "length").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")))
    dealt = dealt.repartition(4 * (rows.count() // shard_rows + 1), "length", "shard")
    return dealt.groupBy("length", "shard").applyInArrow(_index_shard, _INDEX)


def search_index(index: DataFrame, queries: DataFrame, k: int = 5, beam: int = BEAM) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest rows found for each query, ties to smaller ids.

    ``queries`` has a long ``id`` and a ``vector``; a row with the query's own id is no match for it.
    """
    queries = _usable(queries)
    blocks = F.greatest(F.lit(1), F.ceil(F.count("*") / QUERY_BLOCK))
    blocks = queries.groupBy("length").agg(blocks.alias("blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    shards = index.join(blocks, "length").select(*index.columns, every_block)
    asked = (queries.join(blocks, "length").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .join(index.select("length", "shard"), "length").select("length", "shard", "block", "id", "vector"))
    keys = ["length", "shard", "block"]
    found = renewed(shards).groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search_shard(k, beam), _FOUND)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
