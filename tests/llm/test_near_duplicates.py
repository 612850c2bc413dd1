"""Near-duplicate groups against all pairs of small texts, which are made up for these tests."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfold.llm import minhash
from keyfold.llm.minhash import least_agreement, linked_signatures, near_duplicates


def shingles(text: str, size: int) -> set:
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def brute_force(texts: dict, size: int, share: tuple[int, int]) -> dict:
    sets, top = {i: shingles(t, size) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(texts, 2):
        if sets[a] and share[1] * len(sets[a] & sets[b]) >= share[0] * len(sets[a] | sets[b]) and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = {i: low if t == high else t for i, t in top.items()}
    return top


@pytest.fixture(scope="module")
def texts():
    """Texts that are half boilerplate, chains of ever more edited copies, and some odd ones."""
    rng = random.Random(5)
    common = [f"clause{i}" for i in range(120)]
    found = {i: " ".join(common + [f"w{rng.randrange(10**6)}" for _ in range(60)]) for i in range(300)}
    for start in range(300, 400, 10):
        words = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        for i in range(start, start + 10):
            found[i] = " ".join(words)
            words[rng.randrange(100)] = f"edit{i}"
    return found | {400: None, 401: "", 402: " \t\n", 403: "two words", 404: "Two  WORDS", 405: "word " * 3000, 406: "word word word"}


@pytest.mark.parametrize("size,share", [(3, (85, 100)), (5, (80, 100))])
def test_components_equal_all_pairs(spark, texts, size, share):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("component", F.lit("own"))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, size, share).collect()}
    want = brute_force(texts, size, share)
    assert found == {i: (len(shingles(t, size)), want[i]) for i, t in texts.items()}


def test_boilerplate_forms_no_large_cluster(spark, texts, monkeypatch):
    seen, links = [], minhash.exact_links

    def watched(rows, clusters, *rest):
        seen.append([r["count"] for r in clusters.groupBy("component").count().collect()])
        return links(rows, clusters, *rest)

    parted, before = minhash.parted_clusters, []

    def counted(clusters, *rest):
        before.append(max(r["count"] for r in clusters.groupBy("component").count().collect()))
        return parted(clusters, *rest)

    monkeypatch.setattr(minhash, "exact_links", watched)
    monkeypatch.setattr(minhash, "parted_clusters", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    near_duplicates(docs, 3, (85, 100)).count()
    assert before[0] > 200
    assert max(seen[0]) <= 10


def test_linked_signatures_follow_chains():
    rows = np.zeros((5, 100), np.uint8)
    rows[1, :20], rows[2, :40], rows[3], rows[4, :60] = 1, 1, 9, 1
    assert linked_signatures(rows, 80).tolist() == [0, 0, 0, 3, 0]
    assert linked_signatures(rows, 81).tolist() == [0, 1, 2, 3, 4]


def test_pairs_at_the_threshold_seldom_agree_less():
    least = least_agreement(0.85, 210)
    agreeing = np.random.default_rng(1).binomial(210, 0.85, 10**6)
    assert 0.7 * 210 < least and (agreeing < least).mean() < 1e-4
