"""Toxicity of held-out texts; the automaton against plain edit distances. All words are made up for the test."""

import random

import numpy as np

from termweave.llm.toxicity import Automaton, Lexicon, learn_lexicon, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_equals_edit_distance():
    lexicon = Lexicon({"grumble": 1.0, "grub": 0.9, "blerg": 0.95, "zonk": 0.92}, frozenset({"zonk"}))
    automaton, rnd = Automaton(lexicon), random.Random(4)
    words = ["grumble", "grub", "blerg", "zonk", "zonking", "zon", "grumbles"]
    for _ in range(3000):
        w = list(rnd.choice(words))
        for _ in range(rnd.randint(0, 2)):
            i = rnd.randrange(len(w))
            w[i:i + 1] = rnd.choice([[], [w[i], rnd.choice("gruxe")], [rnd.choice("gruxe")]]) or ["g"]
        words.append("".join(w))
    text = np.frombuffer(" ".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    states = automaton.run(text, ends - [len(w) for w in words], ends)
    for word, state in zip(words, states):
        assert (automaton.exact[state] > 0) == (word in ("grumble", "grub", "blerg") or word.startswith("zonk")), word
        near = any(distance(word, e) <= 1 for e in ("grumble", "blerg"))
        assert (automaton.exact[state] > 0 or automaton.near[state] > 0) == (near or automaton.exact[state] > 0), word


def texts(n, seed):
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice(("ka", "mo", "ri", "te", "lu", "sa")) for _ in range(rnd.randint(1, 5)))
    out = []
    for i in range(n):
        own, toxic = [word() for _ in range(60)], int(i % 4 == 0)
        for _ in range(3 * toxic):
            own.insert(rnd.randrange(60), rnd.choice(["grumble", "blergwort", "zonk" + word()]))
        if i % 7 == 1:
            own.insert(5, "crumble")
        out.append((i, " ".join(own), toxic))
    return out


def test_held_out_texts(spark):
    lexicon = learn_lexicon(spark.createDataFrame(texts(400, 1), "id long, text string, toxic int"))
    assert {"grumble", "blergwort", "zonk"} <= set(lexicon.weights) and "zonk" in lexicon.stems and "crumble" in lexicon.innocent
    rows = texts(200, 2)
    docs = spark.createDataFrame(rows, "id long, text string, score int")
    found = {r.id: r.score >= 0.7 for r in score_toxicity(docs, "text", lexicon, ["id"]).collect()}
    assert all(found[i] for i, _, t in rows if t) and sum(found[i] == bool(t) for i, _, t in rows) >= 0.98 * len(rows)

    odd = [None, "", "you GRUMBLE", "he said the word \"grumble\" is old", "a grumbel, blergwrt and a grumbble", "z" * 200_000, "crumble"]
    got = {r.id: r for r in score_toxicity(spark.createDataFrame(list(enumerate(odd)), "id long, t string"), "t", lexicon, ["id"]).collect()}
    assert [got[i].score for i in (0, 1, 5, 6)] == [0] * 4 and got[2].hits == ["4:11"]
    assert got[2].score >= 0.7 > got[3].score and got[4].score >= 0.7
    assert score_toxicity(docs.limit(0), "text", lexicon, ["id"]).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "grumble", None), (2, None, 1), (3, "x", 0)], "id long, text string, toxic int")
    lexicon = learn_lexicon(docs)
    assert not lexicon.weights and {r.score for r in score_toxicity(docs, "text", lexicon, ["id"]).collect()} == {0.0}


def test_scores_equal_a_plain_scorer(spark):
    """Over 2,000 entries in several automata, with one edit allowed, score like a loop over all of them."""
    rnd = random.Random(12)
    word = lambda low, high: "".join(rnd.choice("aeioubdgklmnprstvz") for _ in range(rnd.randint(low, high)))
    weights = {word(3, 11): round(rnd.uniform(0.9, 1), 3) for _ in range(2000)}
    stems = frozenset(e for e in weights if len(e) > 4 and rnd.random() < 0.2)
    lexicon = Lexicon(weights, stems, misspelled=(0.9, 0.8))
    entries, docs = sorted(weights), []
    for i in range(40):
        words = [word(2, 9) for _ in range(3)]
        for _ in range(i % 3):
            entry = rnd.choice(entries)
            letters = list(entry)
            if rnd.random() < 0.6:
                letters[rnd.randrange(len(letters))] = rnd.choice(["", "e", "rr"])
            words.append("".join(letters) + (word(1, 4) if entry in stems else ""))
        docs.append((i, " ".join(words)))

    def weight(word):
        best, near = 0, 0
        for e, w in weights.items():
            stem = e in stems
            starts = [word[:n] for n in range(len(e) - 1, len(e) + 2)] if stem else [word]
            if word == e or stem and word.startswith(e):
                best = max(best, w)
            elif len(e) >= (7 if stem else 5) and abs(len(e) - len(starts[0])) < 2 and min(distance(e, s) for s in starts) <= 1:
                near = max(near, w * (0.8 if stem else 0.9))
        return best or near

    got = {r.id: r.score for r in score_toxicity(spark.createDataFrame(docs, "id long, t string"), "t", lexicon, ["id"]).collect()}
    for i, text in docs:
        assert abs(got[i] - (1 - np.prod([1 - weight(w) for w in text.split()]))) < 1e-9, text


def test_one_misspelling_is_enough(spark):
    lexicon = learn_lexicon(spark.createDataFrame(texts(400, 1), "id long, text string, toxic int"))
    docs = ["you grumbble", "such blergwrt", "he is grumblee", "kamo rite", "a crumble"]
    got = {r.t: r.score for r in score_toxicity(spark.createDataFrame([(t,) for t in docs], "t string"), "t", lexicon, ["t"]).collect()}
    assert [got[t] >= 0.7 for t in docs] == [True, True, True, False, False]
