"""Repeated passages are found by their words, on texts made up for these tests."""

import numpy as np

from corpus_pipeline import cut_repeated_passages
from keyfold.llm.repeats import cut_repeats

PASSAGE = " ".join(f"p{i}" for i in range(53))


def own(name, n):
    return " ".join(f"{name}{i}" for i in range(n))


def test_short_words_repeat_too(spark):
    texts = [f"{own('a', 30)} {PASSAGE} {own('b', 9)}", f"{own('c', 70)}\n{PASSAGE.upper().replace(' ', '  ')}", own("d", 60)]
    texts += [own("e", 5) + " " + own("s", 50), own("f", 5) + " " + own("s", 50), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert len(PASSAGE) < 400
    left = {r.doc_id: r.text for r in cut_repeated_passages(spark, docs, "").collect()}
    assert left == {0: f"{own('a', 30)}  {own('b', 9)}", 1: own("c", 70) + "\n"} | {i: texts[i] for i in range(2, 7)}


def test_word_runs_match_brute_force(spark):
    rng = np.random.default_rng(5)
    pool = [f"v{i}" for i in range(3000)]
    texts = [list(rng.choice(pool, 200)) for _ in range(40)]
    for _ in range(60):
        a, b = rng.integers(0, 40, 2)
        i, j, n = *rng.integers(0, 130, 2), rng.integers(12, 40)
        texts[a][i : i + n] = texts[b][j : j + n]
    texts += [texts[3], texts[3]]
    places = {}
    for d, t in enumerate(texts):
        for i in range(len(t) - 19):
            places.setdefault(tuple(t[i : i + 20]), []).append((d, i))
    gone = {(d, i + k) for found in places.values() if len(found) > 1 for d, i in found for k in range(20)}
    want = [[w for i, w in enumerate(t) if (d, i) not in gone] for d, t in enumerate(texts)]
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in enumerate(texts)], "doc_id long, text string")
    left = {r.doc_id: r.text.split() for r in cut_repeats(docs, window=100_000, passage=20).collect()}
    assert gone and [left[d] for d in range(len(texts))] == want
