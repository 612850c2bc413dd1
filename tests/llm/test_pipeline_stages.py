"""Every stage of the corpus pipeline on made-up rows: odd columns, no labels, empty tables."""

import pytest

import corpus_pipeline as pipeline
from pyspark.sql import functions as F

WORDS = [f"w{i}" for i in range(300)]
PASSAGE = " ".join(f"p{i}" for i in range(60))
ITEM = " ".join(f"item{i}" for i in range(30))
BEFORE = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "ab"]
TEXTS = {
    1: " ".join(WORDS),
    2: " ".join(WORDS).replace("w150", "other"),
    3: f"{BEFORE[0]} {PASSAGE} after",
    4: f"{BEFORE[1]} {PASSAGE} last",
    5: f"exam {ITEM} answers",
    6: "plain text",
    7: None,
    8: "",
}
OWN_COLUMNS = ["drop", "copy_number", "gone_id", "n_removed", "toxicity", "id", "text_set", "other", "kept"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = spark.createDataFrame([(k, t, len(t or "")) for k, t in TEXTS.items()], "doc_id long, text string, n_chars int")
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def stage(spark, name, docs, folder):
    return dict(pipeline.STAGES)[name](spark, docs, folder)


@pytest.mark.parametrize(
    "name, gone",
    [("toxicity", set()), ("near duplicates", {2}), ("repeated passages", set()), ("decontamination", {5})],
)
def test_decisions_with_clashing_columns(spark, tables, name, gone):
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns({c: F.lit(c) for c in OWN_COLUMNS})
    out = stage(spark, name, docs, tables)
    assert out.columns == docs.columns
    rows = {r.doc_id: r for r in out.collect()}
    if name == "repeated passages":
        assert rows[3].text.split() == [*BEFORE[0].split(), "after"] and rows[6].text == "plain text"
        assert rows[3].n_chars == len(rows[3].text)
    else:
        assert {k: r.text for k, r in rows.items()} == {k: t for k, t in TEXTS.items() if k not in gone}
    assert all(r[c] == c for r in rows.values() for c in OWN_COLUMNS)


@pytest.mark.parametrize("name", dict(pipeline.STAGES))
def test_empty_tables(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    assert stage(spark, name, docs.limit(0), tables).count() == 0


def test_one_row_of_each_repeated_document_stays(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").where("doc_id > 2")
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 6").withColumn("text", F.lit("another text of this id")))
    out = stage(spark, "near duplicates", docs, tables).where("text != ''")
    assert sorted(r.doc_id for r in out.collect()) == [3, 4, 5, 6, 6]


def test_whole_run_packs_what_is_left(spark, tables):
    assert {r.doc_id for r in pipeline.run(spark, tables).select("doc_id").collect()} == {1, 3, 4, 6, 7, 8}


@pytest.mark.parametrize("label, high", [(0, False), (1, True)])
def test_labels_of_one_class(spark, tables, label, high):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.createDataFrame([(6, label)], "doc_id long, toxic int")
    scores = [r.score for r in pipeline.with_scores(docs, labels, "score").collect()]
    assert all((s > 0.9) == high and (s < 0.1) != high for s in scores)
