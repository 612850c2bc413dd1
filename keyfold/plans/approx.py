"""Sketch-based estimates for capacity planning and skew: distinct ids, quantiles,
hot keys and membership in the saved snapshot.

Each estimate is a mergeable aggregate (HyperLogLog++, Greenwald-Khanna
quantiles) computed per partition and merged, so no task sees more than its
share of rows, whatever the skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.plans.changelog import time_to_main
from keyfold.plans.profile import distinct_updates, updates_per_id, utc_day
from keyfold.sources.feeds import read_feeds, read_prior_state
from keyfold.schema import FEEDS

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000
# Share of a feed's rows from which an id is reported as a heavy hitter; it lies
# between the share that must be reported (1%) and the share that must not (0.5%).
HEAVY_SHARE = 0.0075

UPDATE_QUANTILES = (0.5, 0.9, 0.99, 0.999)
DELAY_QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_ids_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per feed and UTC day of event time."""
    feeds = read_feeds(spark, data_dir)
    out = None
    for f in FEEDS:
        sel = feeds[f.name].where(F.col("data_id").isNotNull()).select(F.lit(f.name).alias("feed"), "data_id", "ts")
        out = sel if out is None else out.unionByName(sel)
    return out.groupBy("feed", utc_day("ts").alias("day")).agg(
        F.approx_count_distinct("data_id", DISTINCT_RSD).alias("ids_estimate")
    )


def _quantile_rows(df: DataFrame, value: str, qs: tuple[float, ...], group: list[str]) -> DataFrame:
    q = F.percentile_approx(value, list(qs), QUANTILE_ACCURACY)
    g = df.groupBy(*group).agg(q.alias("_q"), F.max(value).alias("_max"), F.count(value).alias("_n"))
    levels = F.array(*[F.lit(x) for x in qs])
    z = F.explode(F.arrays_zip(levels.alias("q"), F.col("_q").alias("v"))).alias("z")
    return g.select(*group, z, "_max", "_n")


def approx_updates_per_id_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of the update count per entity in each feed, with the exact maximum and id count."""
    counts = updates_per_id(spark, data_dir)
    rows = _quantile_rows(counts, "updates", UPDATE_QUANTILES, ["feed"])
    return rows.select(
        "feed",
        F.col("z.q").cast("double").alias("q"),
        F.col("z.v").cast("bigint").alias("updates"),
        F.col("_max").cast("bigint").alias("max_updates"),
        F.col("_n").cast("bigint").alias("ids"),
    )


def approx_main_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles of how long entities wait for main data after their first update."""
    delays = time_to_main(spark, data_dir).where(F.col("main_delay_seconds").isNotNull())
    rows = _quantile_rows(delays.withColumn("_g", F.lit(0)), "main_delay_seconds", DELAY_QUANTILES, ["_g"])
    return rows.select(
        F.col("z.q").cast("double").alias("q"),
        F.col("z.v").cast("double").alias("delay_seconds"),
        F.col("_n").cast("bigint").alias("n"),
    )


def heavy_hitter_ids(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Entities sending a large share of a feed's updates, with their update counts.

    Counts are exact: a grouped count is combined map-side, so even an id with a
    third of all rows costs one partial row per task.
    """
    rows = distinct_updates(spark, data_dir, "data_id").where(F.col("data_id").isNotNull())
    per_id = rows.groupBy("feed", "data_id").agg(F.count(F.lit(1)).alias("updates_estimate"))
    totals = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("_total"))
    # One row per feed: a bounded side to broadcast.
    joined = per_id.join(F.broadcast(totals), "feed")
    return joined.where(F.col("updates_estimate") >= F.col("_total") * F.lit(share)).select(
        "feed", "data_id", "updates_estimate"
    )


def approx_known_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each update tagged by whether its entity is in the saved snapshot.

    Only a 64-bit hash of each saved id is joined, so an unknown id passes as known about once in
    2**64 / (saved ids) times, and a known one is never missed.
    """
    rows = distinct_updates(spark, data_dir, "data_id").where(F.col("data_id").isNotNull()).select("seq", "data_id")
    saved = read_prior_state(spark, data_dir).where(F.col("data_id").isNotNull())
    saved = saved.select(F.xxhash64("data_id").alias("saved")).distinct()
    found = rows.join(saved, F.xxhash64("data_id") == F.col("saved"), "left")
    return found.select("seq", "data_id", F.col("saved").isNotNull().alias("known"))
