"""Jobs that tag, re-key, validate and route feed rows before the fold."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import work_dir
from keyfold.operators import unify as U
from keyfold.operators.fold import reconcile
from keyfold.operators.scan import plan_scan
from keyfold.schema import FEEDS
from keyfold.sources.feeds import read_feeds

# Buckets of the co-located update table.
BUCKETS = 64


def unified_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four feeds mapped onto the combined layout as one stream of tagged
    updates (one row per distinct seq, valid or not)."""
    return U.unified_updates(read_feeds(spark, data_dir))


def rekey_by_data_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row re-keyed by the entity id in its payload, keeping the transport key."""
    return U.rekey(read_feeds(spark, data_dir))


def split_valid_invalid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed row in exactly one of two branches, with error and failing input."""
    return U.split_valid_invalid(read_feeds(spark, data_dir))


def reconcile_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every update the reconciliation rejects, as a string key and an error text."""
    return U.dead_letters(read_feeds(spark, data_dir))


def bucket_of(col: str, buckets: int) -> F.Column:
    """The bucket Spark's bucketed writer puts a value in: pmod(murmur3 hash, buckets)."""
    return F.expr(f"pmod(hash({col}), {int(buckets)})").cast("int")


def write_buckets(updates: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write updates with all their columns as a table bucketed by data_id, and return it.

    Tasks take ranges of bucket and seq: the files of a bucket follow each other in seq order, and a hot
    bucket is spread over several tasks.
    """
    rows = updates.where(F.col("data_id").isNotNull()).withColumn("bucket", bucket_of("data_id", buckets))
    rows = rows.repartitionByRange("bucket", "seq")
    rows.write.mode("overwrite").bucketBy(buckets, "data_id").sortBy("seq").option("path", path).saveAsTable(table)
    return updates.sparkSession.table(table)


def bucket_updates_by_id(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Updates with an entity id, written so that each entity's updates sit in one bucket, and read back."""
    table = f"keyfold_updates_{uuid.uuid4().hex[:12]}"
    written = write_buckets(unified_updates(spark, data_dir), table, work_dir(spark, "update-buckets"), buckets)
    return written.select("seq", "data_id", "feed", "bucket")


def reconcile_buckets(spark: SparkSession, table: str, path: str, policy: str = "strict") -> DataFrame:
    """The changelog of a table that ``write_buckets`` wrote: each bucket is folded where it lies, without a shuffle.

    Only the rows of hot entities are shuffled, as a bucket would put each of them into one task.
    """
    complete = lambda rows: rows.where(
        reduce(or_, [(F.col("feed") == f.name) & reduce(and_, [F.col(t).isNotNull() for t in f.targets]) for f in FEEDS])
    )
    rows = complete(spark.table(table))
    hot = plan_scan(rows, "data_id", "seq").hot_keys
    if not hot:
        return reconcile(rows, policy)
    is_hot = F.col("data_id").isin(*hot)
    # Read as plain files, the hot rows have no buckets to stay in.
    spread = complete(spark.read.schema(spark.table(table).schema).parquet(path)).where(is_hot)
    return reconcile(rows.where(~is_hot), policy).unionByName(reconcile(spread, policy))


def reconcile_bucketed_updates(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """The strict changelog from updates that were bucketed by entity once, as later jobs would use them."""
    table, path = f"keyfold_updates_{uuid.uuid4().hex[:12]}", work_dir(spark, "update-buckets")
    write_buckets(unified_updates(spark, data_dir), table, path, buckets)
    return reconcile_buckets(spark, table, path)


# Reference SQL (DuckDB) for the routing jobs.
_FEED_ROWS_SQL = """
rows AS (
  SELECT seq, 'main' AS feed, key, data_id,
    CASE WHEN data_id IS NULL THEN 'null data_id' WHEN main_info1 IS NULL THEN 'null main_info1'
         WHEN main_info2 IS NULL THEN 'null main_info2' END AS error
  FROM main_data
  UNION ALL SELECT seq, 'a', key, data_id,
    CASE WHEN data_id IS NULL THEN 'null data_id' WHEN satellite_info_a IS NULL THEN 'null satellite_info_a' END
  FROM satellite_a
  UNION ALL SELECT seq, 'b', key, data_id,
    CASE WHEN data_id IS NULL THEN 'null data_id' WHEN satellite_info_b IS NULL THEN 'null satellite_info_b' END
  FROM satellite_b
  UNION ALL SELECT seq, 'c', key, data_id,
    CASE WHEN data_id IS NULL THEN 'null data_id' WHEN satellite_info_c IS NULL THEN 'null satellite_info_c' END
  FROM satellite_c
)"""

SPLIT_VALID_INVALID_SQL = (
    "WITH "
    + _FEED_ROWS_SQL
    + """
SELECT seq, feed, error IS NULL AS ok, error, CASE WHEN error IS NOT NULL THEN data_id END AS failing_value
FROM rows"""
)

REKEY_BY_DATA_ID_SQL = (
    "WITH "
    + _FEED_ROWS_SQL
    + """
SELECT seq, feed, key AS transport_key, data_id AS key, key IS DISTINCT FROM data_id AS key_changed FROM rows"""
)

DEAD_LETTER_KEYS_SQL = (
    "WITH "
    + _FEED_ROWS_SQL
    + """
SELECT DISTINCT seq, feed, key, error AS reason FROM rows WHERE error IS NOT NULL"""
)

UNIFIED_UPDATES_SQL = """
WITH u AS (
  SELECT seq, 'main' AS feed, data_id, key, ts, main_info1, main_info2, CAST(NULL AS VARCHAR) AS satellite_info1,
    CAST(NULL AS VARCHAR) AS satellite_info2, CAST(NULL AS VARCHAR) AS satellite_info3, headers FROM main_data
  UNION ALL SELECT seq, 'a', data_id, key, ts, NULL, NULL, satellite_info_a, NULL, NULL, headers FROM satellite_a
  UNION ALL SELECT seq, 'b', data_id, key, ts, NULL, NULL, NULL, satellite_info_b, NULL, headers FROM satellite_b
  UNION ALL SELECT seq, 'c', data_id, key, ts, NULL, NULL, NULL, NULL, satellite_info_c, headers FROM satellite_c
)
SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1"""
