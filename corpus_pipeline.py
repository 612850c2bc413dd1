"""Prepare a document collection for training: filter, remove duplicates, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` writes every
stage's result as Parquet and reads it back for the next one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.llm.decontamination import contaminated_passages
from keyfold.llm.factorization import with_scores
from keyfold.llm.filtering import one_of_each, without
from keyfold.llm.minhash import near_duplicates
from keyfold.llm.packing import pack_documents
from keyfold.llm.repeats import cut_repeats
from keyfold.llm.storage import persisted
from keyfold.sources.feeds import table_path

PASSAGE_WORDS = 51
# Name of a table's own "n_removed" while the cut adds one.
GIVEN = "n_removed given"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    name = "toxicity"
    while name in docs.columns:
        name += "_"
    return with_scores(docs, labels, name).where(F.col(name) < 0.5).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    found = near_duplicates(docs).where("doc_id IS NOT NULL")
    same = F.col("doc_id").eqNullSafe(F.col("component_id"))
    by_id = persisted(found.groupBy("doc_id").agg(F.max(same).alias("kept"), F.count("*").alias("rows")), "kept-ids")
    left = without(docs, by_id.where("NOT kept").select("doc_id"))
    repeated = by_id.where("kept AND rows > 1").select("doc_id")
    return left if repeated.isEmpty() else one_of_each(left, repeated)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without passages of over 50 words that occur more than once; a text of which no word is left goes.

    Repeated strings of 400 bytes go too: in a script without spaces a passage has few words.
    """
    given = docs.withColumnRenamed("n_removed", GIVEN) if "n_removed" in docs.columns else docs
    cut = cut_repeats(given, passage=PASSAGE_WORDS).where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.drop("n_removed").select(*given.columns).toDF(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contaminated_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return without(docs, persisted(found.select("doc_id").distinct(), "contaminated"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of power-of-two lengths."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = persisted(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
