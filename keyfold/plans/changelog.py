"""Changelog jobs: what each entity looked like after each published update."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.fold import fold, fold_planned, gate_open, main_present_gate, reconcile, strict_gate
from keyfold.operators.scan import ordered_scan
from keyfold.operators.unify import dedupe_seq
from keyfold.plans.inputs import RUNNING_STATE_SQL, load_unified, load_valid
from keyfold.schema import FEEDS, MAIN


def reconcile_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog under the strict policy: every main update, and satellite updates
    once both stored main fields have content."""
    return reconcile(load_valid(spark, data_dir), "strict")


def reconcile_main_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changelog under the main-present policy: any update after which the stored
    first main field is not exactly ""."""
    return reconcile(load_valid(spark, data_dir), "main_present")



def policy_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid updates published by exactly one of the strict and main-present policies."""
    folded = fold(load_valid(spark, data_dir))
    s, m = strict_gate(), main_present_gate()
    return folded.where(s != m).select(
        "seq",
        "data_id",
        "feed",
        F.when(s, F.lit("strict")).otherwise(F.lit("main_present")).alias("emitted_by"),
        "main_info1",
        "main_info2",
    )


def held_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid satellite updates the strict policy does not publish, why, and the seq
    of the entity's next published row (which carries them)."""
    folded, plan = fold_planned(load_valid(spark, data_dir))
    emitted = strict_gate()
    scanned = ordered_scan(
        folded.withColumn("_emit", emitted),
        plan,
        next_after={"released_seq": F.when(F.col("_emit"), F.col("seq"))},
    )
    return scanned.where((F.col("feed") != F.lit(MAIN)) & ~F.col("_emit")).select(
        "seq",
        "data_id",
        "feed",
        F.when(F.col("prev_main_seq").isNull(), F.lit("no main")).otherwise(F.lit("main blank")).alias("reason"),
        "released_seq",
    )


def gate_reclosed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main updates that close an open strict gate, with how many satellite updates
    are then held before the gate opens again."""
    folded, plan = fold_planned(load_valid(spark, data_dir))
    is_main = F.col("feed") == F.lit(MAIN)
    open_after = gate_open()
    reclose = is_main & gate_open("prev_main_info1", "prev_main_info2") & ~open_after
    marked = folded.withColumn("_reclose", reclose).withColumn("_open_main", is_main & open_after)
    scanned = ordered_scan(
        marked,
        plan,
        last_upto={
            "_last_reclose": F.when(F.col("_reclose"), F.col("seq")),
            "_last_open": F.when(F.col("_open_main"), F.col("seq")),
        },
    )
    held = (
        scanned.where(
            (F.col("feed") != F.lit(MAIN))
            & F.col("_last_reclose").isNotNull()
            & (F.col("_last_reclose") > F.coalesce(F.col("_last_open"), F.lit(-(2**63))))
        )
        .groupBy("data_id", F.col("_last_reclose").alias("seq"))
        .agg(F.count(F.lit(1)).alias("held_after"))
    )
    recloses = scanned.where(F.col("_reclose")).select("seq", "data_id", "main_info1", "main_info2")
    return recloses.join(held, ["data_id", "seq"], "left").select(
        "seq", "data_id", "main_info1", "main_info2", F.coalesce(F.col("held_after"), F.lit(0)).alias("held_after")
    )


def time_to_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity: its first update, when its main data arrived and when its first
    record was published."""
    folded = fold(load_valid(spark, data_dir))
    main_seq = F.when(F.col("feed") == F.lit(MAIN), F.col("seq"))
    per_id = folded.groupBy("data_id").agg(
        F.min("seq").alias("first_seq"),
        F.min_by("ts", F.col("seq")).alias("first_ts"),
        F.min(main_seq).alias("main_seq"),
        F.min_by("ts", main_seq).alias("main_ts"),
        F.min(F.when(strict_gate(), F.col("seq"))).alias("published_seq"),
    )
    delay = (F.unix_micros("main_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)
    return per_id.select(
        "data_id", "first_seq", "first_ts", "main_seq", delay.cast("double").alias("main_delay_seconds"), "published_seq"
    )


def emission_stats_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per triggering feed: updates, invalid ones, rows each policy publishes and ids."""
    rows = dedupe_seq(load_unified(spark, data_dir).select("seq", "feed", "data_id", "error"))
    totals = rows.groupBy("feed").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count("error").alias("invalid"),
        F.countDistinct("data_id").alias("ids"),
    )
    folded = fold(load_valid(spark, data_dir))
    emitted = folded.groupBy("feed").agg(
        F.count(F.when(strict_gate(), F.lit(1))).alias("strict_emitted"),
        F.count(F.when(main_present_gate(), F.lit(1))).alias("main_present_emitted"),
    )
    feeds = spark.createDataFrame([(f.name,) for f in FEEDS], "feed string")
    out = feeds.join(totals, "feed", "left").join(emitted, "feed", "left")
    return out.select(
        "feed",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("updates", "invalid", "strict_emitted", "main_present_emitted", "ids")],
    )


# Reference SQL (DuckDB) for the two changelogs.
STRICT_CHANGELOG_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """
SELECT seq, data_id, feed, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, ts, headers
FROM strict_rows"""
)

MAIN_PRESENT_CHANGELOG_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """
SELECT seq, data_id, feed, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, ts, headers
FROM running WHERE main_info1 <> ''"""
)


POLICY_DIVERGENCE_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
g AS (
  SELECT *, feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]')) AS s,
         main_info1 <> '' AS m
  FROM running
)
SELECT seq, data_id, feed, CASE WHEN s THEN 'strict' ELSE 'main_present' END AS emitted_by, main_info1, main_info2
FROM g WHERE s <> m"""
)

HELD_UPDATES_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
g AS (
  SELECT *, feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]')) AS s
  FROM running
),
n AS (
  SELECT *, first_value(CASE WHEN s THEN seq END IGNORE NULLS) OVER (
      PARTITION BY data_id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS released_seq
  FROM g
)
SELECT seq, data_id, feed, CASE WHEN prev_main_seq IS NULL THEN 'no main' ELSE 'main blank' END AS reason, released_seq
FROM n WHERE feed <> 'main' AND NOT s"""
)

GATE_RECLOSED_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
g AS (
  SELECT *,
    regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]') AS open_after,
    regexp_matches(prev_main_info1, '[^\\x00-\\x20]') AND regexp_matches(prev_main_info2, '[^\\x00-\\x20]') AS open_before
  FROM running
),
r AS (
  SELECT *, feed = 'main' AND open_before AND NOT open_after AS reclose, feed = 'main' AND open_after AS open_main FROM g
),
c AS (
  SELECT *,
    max(CASE WHEN reclose THEN seq END) OVER w AS last_reclose,
    max(CASE WHEN open_main THEN seq END) OVER w AS last_open
  FROM r WINDOW w AS (PARTITION BY data_id ORDER BY seq ROWS UNBOUNDED PRECEDING)
),
h AS (
  SELECT data_id, last_reclose AS seq, count(*) AS held_after FROM c
  WHERE feed <> 'main' AND last_reclose IS NOT NULL AND (last_open IS NULL OR last_reclose > last_open)
  GROUP BY ALL
)
SELECT c.seq, c.data_id, main_info1, main_info2, coalesce(h.held_after, 0) AS held_after
FROM c LEFT JOIN h ON c.data_id = h.data_id AND c.seq = h.seq
WHERE reclose"""
)

TIME_TO_MAIN_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """
SELECT data_id, min(seq) AS first_seq, arg_min(ts, seq) AS first_ts,
  min(seq) FILTER (WHERE feed = 'main') AS main_seq,
  (epoch_us(arg_min(ts, seq) FILTER (WHERE feed = 'main')) - epoch_us(arg_min(ts, seq))) / 1e6 AS main_delay_seconds,
  min(seq) FILTER (WHERE feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]')
                                           AND regexp_matches(main_info2, '[^\\x00-\\x20]'))) AS published_seq
FROM running GROUP BY data_id"""
)

EMISSION_STATS_BY_FEED_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
raw AS (
  SELECT seq, 'main' AS feed, data_id, data_id IS NULL OR main_info1 IS NULL OR main_info2 IS NULL AS bad FROM main_data
  UNION ALL SELECT seq, 'a', data_id, data_id IS NULL OR satellite_info_a IS NULL FROM satellite_a
  UNION ALL SELECT seq, 'b', data_id, data_id IS NULL OR satellite_info_b IS NULL FROM satellite_b
  UNION ALL SELECT seq, 'c', data_id, data_id IS NULL OR satellite_info_c IS NULL FROM satellite_c
),
d AS (SELECT DISTINCT * FROM raw),
t AS (SELECT feed, count(*) AS updates, count(*) FILTER (WHERE bad) AS invalid, count(DISTINCT data_id) AS ids FROM d GROUP BY feed),
e AS (
  SELECT feed,
    count(*) FILTER (WHERE feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]')
                                             AND regexp_matches(main_info2, '[^\\x00-\\x20]'))) AS strict_emitted,
    count(*) FILTER (WHERE main_info1 <> '') AS main_present_emitted
  FROM running GROUP BY feed
)
SELECT t.feed, updates, invalid, coalesce(strict_emitted, 0) AS strict_emitted,
  coalesce(main_present_emitted, 0) AS main_present_emitted, ids
FROM t LEFT JOIN e USING (feed)"""
)
