"""Spelling variants against all pairs of a small vocabulary made up for these tests."""

import random

from keyfold.llm.spelling import variants, word_counts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(n):
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (n[w], len(near[w]), form.get(w), n[form[w]] if w in form else None, root(w)) for w in n}


def test_equals_all_pairs(spark):
    rng = random.Random(11)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 6))) for _ in range(400)} | {"aaaa", "aaaaa", "über", "uber", "x"}
    n = {w: rng.choice([1, 2, 3, 4, 8, 16, 40, 100, 100, 900]) for w in words}
    found = variants(spark.createDataFrame([(w, c, "x") for w, c in n.items()], "word string, n long, root string"))
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found.collect()} == expected(n)


def test_long_chains_end_at_their_root(spark):
    chain = {"a" * i + "b" * (20 - i): 2**i for i in range(21)}
    found = variants(spark.createDataFrame(list(chain.items()), "word string, n long"))
    assert {r.root for r in found.collect()} == {"a" * 20}


def test_counts_runs_of_letters(spark):
    texts = ["Hello, WORLD! hello2hello", "Ünder ünder under_", None, "", "hello" + " hello" * 100_000]
    frame = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    found = {r.word: r.n for r in word_counts(frame, least=1).collect()}
    assert found == {"hello": 100_004, "world": 1, "Ünder": 1, "ünder": 1, "under": 1}


def test_empty_table(spark):
    assert variants(word_counts(spark.createDataFrame([], "text string"))).count() == 0
