"""Tables that micro-batches keep up to date, in numbered folders that are never overwritten.

Every write goes to a new folder ``<kind>=<number>-<unique part>``, and readers only take
folders with a success marker.  A crash leaves at most a folder that nobody reads, and a
micro-batch that runs again writes the same rows under the same number.

A table with one row per entity consists of ``changes`` folders, one per micro-batch with the rows it
changed, and now and then a ``base`` folder with all rows up to its number.  A new base is
written once the changes since the last one outweigh it, so a row is rewritten a
logarithmic number of times at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WRITTEN = "_written"
# Change folders that a reader has to merge at most.
MOST_CHANGES = 100


def new_folder(table: str, kind: str, number: int) -> str:
    return os.path.join(table, f"{kind}={number:015d}-{uuid.uuid4().hex[:8]}")


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, table: str, kind: str) -> list[tuple[int, str]]:
    """Number and path of the completely written folders of a kind, in ascending order."""
    root, fs = _path(spark, table)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        name, path = status.getPath().getName(), status.getPath().toString()
        if name.startswith(kind + "=") and fs.exists(_path(spark, path + "/_SUCCESS")[0]):
            found.append((int(name.split("=", 1)[1].split("-")[0]), path))
    return sorted(found)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows that micro-batches have added to a table of ``changes`` folders."""
    paths = [path for _, path in committed(spark, table, "changes")]
    if not paths:
        raise FileNotFoundError(f"nothing committed under {table}")
    return spark.read.parquet(*paths)


def path_exists(spark: SparkSession, path: str) -> bool:
    found, fs = _path(spark, path)
    return fs.exists(found)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> str | None:
    """Newest committed version folder of a table (optionally with a number below ``before``)."""
    found = [path for n, path in committed(spark, table, "version") if before is None or n < before]
    return found[-1] if found else None


def _parts(spark: SparkSession, table: str) -> tuple[list[tuple[int, str]], list[tuple[int, str]]]:
    """The newest base, if there is one, and the changes after it."""
    base = committed(spark, table, "base")[-1:]
    return base, [c for c in committed(spark, table, "changes") if not base or c[0] > base[0][0]]


def _merged(spark: SparkSession, paths: list[str], order: str) -> DataFrame:
    rows = spark.read.parquet(*paths)
    if len(paths) == 1:
        return rows  # every folder has one row per entity
    last = F.max_by(F.struct("*"), F.struct(order, WRITTEN))
    return rows.groupBy("data_id").agg(last.alias("r")).select("r.*")


def read_upserted(spark: SparkSession, table: str, order: str) -> DataFrame:
    """One row per entity: the one with the largest ``order``; among equals the one written last."""
    base, changes = _parts(spark, table)
    if not base and not changes:
        raise FileNotFoundError(f"nothing committed under {table}")
    return _merged(spark, [path for _, path in base + changes], order).drop(WRITTEN)


def upsert_by_id(batch: DataFrame, table: str, order: str, number: int | None = None) -> None:
    """Merge rows into a table by data_id (see ``read_upserted``).

    ``number`` is the micro-batch's; without it the write comes after all earlier ones.
    """
    spark = batch.sparkSession
    if number is None:
        number = max([n for part in _parts(spark, table) for n, _ in part], default=-1) + 1
    last = batch.groupBy("data_id").agg(F.max_by(F.struct("*"), F.col(order)).alias("r"))
    rows = last.select("r.*", F.lit(number).cast("long").alias(WRITTEN))
    rows.write.parquet(new_folder(table, "changes", number))
    compact(spark, table, order)


def compact(spark: SparkSession, table: str, order: str) -> None:
    """Write a new base if the changes since the last one outweigh it."""
    base, changes = _parts(spark, table)
    sizes = [sum(folder_size(spark, path) for _, path in part) for part in (base, changes)]
    if len(changes) > 1 and (sizes[1] > sizes[0] or len(changes) > MOST_CHANGES):
        merged = _merged(spark, [path for _, path in base + changes], order)
        merged.write.parquet(new_folder(table, "base", changes[-1][0]))


def folder_size(spark: SparkSession, path: str) -> int:
    found, fs = _path(spark, path)
    return fs.getContentSummary(found).getLength()
