"""The corpus operators on small rows made up for these tests, odd ones included."""

import os
import zlib

import numpy as np
import pytest

from keyfold.llm.decontamination import contaminated_passages
from keyfold.llm.encoding import WordEncoder
from keyfold.llm.factorization import with_scores
from keyfold.llm.kd_sharding import shard_documents
from keyfold.llm.kdtree_search import top_k
from keyfold.llm.lattice import lattice_scores
from keyfold.llm.licenses import notices, patience
from keyfold.llm.minhash import near_duplicates
from keyfold.llm.packing import binary_parts, pack_documents
from keyfold.llm.repeats import difference_cover, repeat_counts

TOKENIZERS = os.environ["TOKENIZER_DIR"]
WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS)
ROWS = [
    (1, LONG, "en"),
    (2, LONG, "en"),
    (3, LONG.replace("w200", "changed"), "en"),
    (4, "", None),
    (5, None, "en"),
    (6, "Released under the MIT License. Über ΑΣ café!!  two\nlines", "de"),
    (6, "Released under the MIT License. Über ΑΣ café!!  two\nlines", "de"),
    (None, "no id", "en"),
]
SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_packing_round_trip(docs, empty):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    encoder = WordEncoder(path)
    want = sorted(np.array([*encoder.tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for _, t, _ in ROWS)
    rows = sorted(pack_documents(docs, path).collect(), key=lambda r: r.sequence_id)
    texts = []
    for r in rows:
        assert len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0
        texts = [*texts, r.ids] if r.start == 0 else [*texts[:-1], texts[-1] + r.ids]
    assert sorted(texts) == want
    assert binary_parts(9000) == [4096, 4096, 512, 256, 32, 8]
    assert pack_documents(empty, path).count() == 0


def test_near_duplicates(docs, empty):
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, None: None}
    assert near_duplicates(empty).count() == 0


def test_repeated_bytes_match_brute_force(docs, empty):
    period, cover = difference_cover()
    assert {(a - b) % period for a in cover.tolist() for b in cover.tolist()} == set(range(period))
    texts = [(t or "").encode() for _, t, _ in ROWS]
    windows = [t[i : i + 400] for t in texts for i in range(len(t) - 399)]
    seen, twice = set(), set()
    for w in windows:
        (twice if w in seen else seen).add(w)
    want = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if t[i : i + 400] in twice:
                gone[i : i + 400] = True
        want.append((len(t), int(gone.sum())))
    assert sorted((r.n_bytes, r.n_removed) for r in repeat_counts(docs).collect()) == sorted(want)
    assert repeat_counts(empty).count() == 0


def test_benchmark_passages(spark, docs):
    items = spark.createDataFrame([(7, " ".join(WORDS[50:90])), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in contaminated_passages(docs, items).collect()}
    assert found == {(1, 7, 50), (2, 7, 50), (3, 7, 50)}


def test_license_notices(docs):
    assert [(r.doc_id, r.license) for r in notices(docs).collect()] == [(6, "MIT")] * 2
    assert patience(list("abcdxe"), list("abde")) == [(0, 0), (1, 1), (3, 2), (5, 3)]


def test_shards_are_gapless(docs, empty):
    rows = shard_documents(docs, shards=2).collect()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert {r.text_crc32 for r in rows} == {zlib.crc32((t or "").encode()) for _, t, _ in ROWS}
    assert shard_documents(empty).count() == 0


def test_exact_top_k(spark):
    vectors = np.random.default_rng(3).integers(-9, 9, (600, 5)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None, 0.0, 0.0, 0.0]), (1002, [float("nan")] * 5), (None, [1.0] * 5)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    scores = np.floor(256 * vectors) @ np.floor(256 * vectors[0])
    want = sorted((-int(s), i) for i, s in enumerate(scores) if i)[:5]
    found = top_k(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [(-r.score, r.vec_id) for r in found] == want


def test_toxicity_on_unseen_documents(spark):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS, 30)) + (" nasty" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = with_scores(table.select("doc_id", "text"), table.where("doc_id < 200"), "score").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 == 0) for r in found)


def test_likelihood_counts(docs, spark):
    rows = docs.selectExpr("doc_id", "text", "doc_id <=> 1 as learn")
    found = {r.doc_id: r for r in lattice_scores(rows, os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    assert (found[3].n_tokens, found[3].n_known, found[3].train_tokens) == (401, 400, 401)
    assert found[4].n_tokens == 1 and found[6].score < 0
