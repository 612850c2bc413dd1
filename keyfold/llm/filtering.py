"""Drop documents by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without(docs: DataFrame, gone: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the ids in the only column of ``gone``; rows without an id stay."""
    return _matching(docs, gone, id_column, "left_anti")


def one_of_each(docs: DataFrame, repeated: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row for each text of the ids in the only column of ``repeated``; all other rows stay."""
    same = _matching(docs, repeated, id_column, "left_semi").dropDuplicates([id_column, text_column])
    return _matching(docs, repeated, id_column, "left_anti").unionByName(same)


def _matching(docs: DataFrame, ids: DataFrame, id_column: str, how: str) -> DataFrame:
    # The ids grow with the corpus, so they are dealt like the documents and never sent to every task.
    ids = ids.toDF("id").alias("ids").hint("shuffle_hash")
    # Such joins return the left side's columns only, so no name can clash.
    return docs.alias("docs").join(ids, F.col(f"docs.{id_column}") == F.col("ids.id"), how)
