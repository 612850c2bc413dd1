"""Read the four feeds (batch or stream) with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from keyfold.schema import FEEDS, PRIOR_STATE_SCHEMA, SCHEMA_VERSIONS_SCHEMA, WIRE_SCHEMA, Feed


def table_path(data_dir: str, table: str) -> str:
    """Location of a table stored as ``<data_dir>/<table>.parquet``."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """One feed as a batch DataFrame, read with its declared schema (no inference)."""
    return spark.read.schema(feed.schema()).parquet(table_path(data_dir, feed.table))


def read_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All four feeds keyed by feed name."""
    return {f.name: read_feed(spark, data_dir, f) for f in FEEDS}


def read_feed_stream(
    spark: SparkSession, folder: str, feed: Feed, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One feed as a streaming DataFrame over a folder of parquet files.

    New files landing in ``folder`` become new micro-batches.  Capping files
    per trigger bounds the micro-batch, and with it the work one hot entity can
    put on one task.
    """
    reader = spark.readStream.schema(feed.schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_prior_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PRIOR_STATE_SCHEMA).parquet(table_path(data_dir, "prior_state"))


def read_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WIRE_SCHEMA).parquet(table_path(data_dir, "wire_records"))


def read_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMA_VERSIONS_SCHEMA).parquet(table_path(data_dir, "schema_versions"))
