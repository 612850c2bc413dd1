"""Feed health and data-quality profiles: activity, skew, copies, replays, lateness, ids.

Rows with equal seq are copies of one update; where a profile counts updates
the copies are removed first with an exchange on seq, which cannot skew (a seq
has only a few copies).  Columns are pruned before that exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.functions.text import entity_norm, text_class
from keyfold.operators.scan import ordered_scan, plan_scan, with_chunks
from keyfold.operators.unify import dedupe_seq, feed_error
from keyfold.schema import FEEDS
from keyfold.sources.feeds import read_feeds

# Rows a top-k report lists.
TOP_IDS = 100


def utc_hour(ts: str) -> F.Column:
    """Start of the UTC hour of a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)) * F.lit(3_600_000_000))


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def distinct_updates(spark: SparkSession, data_dir: str, *columns: str, with_error: bool = False) -> DataFrame:
    """Distinct updates (copies removed) of all feeds with the given columns."""
    feeds = read_feeds(spark, data_dir)
    out = None
    for f in FEEDS:
        cols = [F.col("seq"), F.lit(f.name).alias("feed")] + [F.col(c) for c in columns]
        if with_error:
            cols.append(feed_error(f).alias("error"))
        sel = feeds[f.name].select(*cols)
        out = sel if out is None else out.unionByName(sel)
    return dedupe_seq(out)


def updates_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates per entity and feed with first and last arrival and event-time range."""
    rows = distinct_updates(spark, data_dir, "data_id", "ts").where(F.col("data_id").isNotNull())
    return rows.groupBy("data_id", "feed").agg(
        F.count(F.lit(1)).alias("updates"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
    )


def top_ids_by_updates(spark: SparkSession, data_dir: str, k: int = TOP_IDS) -> DataFrame:
    """The k entities with the most updates over all feeds, with their share."""
    counts = (
        distinct_updates(spark, data_dir, "data_id").where(F.col("data_id").isNotNull()).groupBy("data_id").count()
    )
    total = counts.agg(F.sum("count")).collect()[0][0] or 0
    # orderBy + limit plans as a per-partition top-k merged on one task: k rows each.
    top = counts.orderBy(F.col("count").desc(), F.col("data_id").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("data_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "data_id",
        F.col("count").alias("updates"),
        (F.col("count") / F.lit(float(total) if total else None)).cast("double").alias("share"),
    )


def feed_volume_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates, invalid updates and distinct ids per feed and UTC hour of event time."""
    rows = distinct_updates(spark, data_dir, "data_id", "ts", with_error=True)
    return rows.groupBy("feed", utc_hour("ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("updates"),
        F.count("error").alias("invalid"),
        F.countDistinct("data_id").alias("ids"),
    )


def empty_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and field: null, empty, whitespace-only, other white space and filled counts.

    Each row is classified where it is read (one small array of field classes
    per row), and copies are removed with one exchange on seq for all feeds.
    """
    feeds = read_feeds(spark, data_dir)
    rows = None
    for f in FEEDS:
        fields = ["data_id", *f.payload_columns]
        cells = F.array(*[F.struct(F.lit(c).alias("field"), text_class(c).alias("cls")) for c in fields])
        part = feeds[f.name].select("seq", F.lit(f.name).alias("feed"), cells.alias("cells"))
        rows = part if rows is None else rows.unionByName(part)
    exploded = dedupe_seq(rows).select("feed", F.explode("cells").alias("x"))
    classes = ["null", "empty", "blank", "other_space", "filled"]
    return exploded.groupBy("feed", F.col("x.field").alias("field")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(F.when(F.col("x.cls") == F.lit(c), F.lit(1))).alias("nulls" if c == "null" else c) for c in classes],
    )


def exact_copy_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows that landed more than once, by feed and seq."""
    feeds = read_feeds(spark, data_dir)
    out = None
    for f in FEEDS:
        sel = feeds[f.name].select(F.lit(f.name).alias("feed"), "seq")
        out = sel if out is None else out.unionByName(sel)
    return out.groupBy("feed", "seq").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def replayed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries: updates equal in key, id, event time and payload to an earlier
    update of the same feed, with the seq of the first one."""
    feeds = read_feeds(spark, data_dir)
    parts = []
    for f in FEEDS:
        content = ["key", "data_id", "ts", *f.payload_columns]
        rows = dedupe_seq(feeds[f.name].select("seq", *content))
        # The first seq of each content group: a grouped aggregate, combined
        # map-side, so a large group of equal rows costs one row per task.
        firsts = rows.groupBy(*content).agg(F.min("seq").alias("original_seq"))
        firsts = firsts.select("original_seq", *[F.col(c).alias(f"_f_{c}") for c in content])
        cond = [F.col(c).eqNullSafe(F.col(f"_f_{c}")) for c in content]
        joined = rows.join(firsts, cond, "inner").where(F.col("seq") > F.col("original_seq"))
        parts.append(joined.select("seq", F.lit(f.name).alias("feed"), "data_id", "original_seq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def out_of_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates whose event time is earlier than that of an earlier-arrived update of
    the same entity and feed, with the largest earlier event time and the lag."""
    rows = distinct_updates(spark, data_dir, "data_id", "ts").where(F.col("data_id").isNotNull())
    keyed = rows.withColumn("_k", F.concat(F.col("feed"), F.lit("|"), F.col("data_id")))
    plan = plan_scan(keyed, "_k", "seq")
    scanned = ordered_scan(with_chunks(keyed, plan), plan, max_before={"prior_max_ts": F.col("ts")})
    late = scanned.where(F.col("ts") < F.col("prior_max_ts"))
    lag = (F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    return late.select("seq", "data_id", "feed", "ts", "prior_max_ts", lag.cast("double").alias("lag_seconds"))


def id_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that differ only by letter case or surrounding spaces and control characters."""
    rows = distinct_updates(spark, data_dir, "data_id").where(F.col("data_id").isNotNull())
    g = rows.groupBy(entity_norm("data_id").alias("norm")).agg(
        F.countDistinct("data_id").alias("variants"), F.count(F.lit(1)).alias("updates")
    )
    return g.where(F.col("variants") >= 2)


def shared_transport_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transport keys used with two or more entity ids."""
    rows = distinct_updates(spark, data_dir, "key", "data_id").where(
        F.col("key").isNotNull() & F.col("data_id").isNotNull()
    )
    g = rows.groupBy("key").agg(F.countDistinct("data_id").alias("ids"), F.count(F.lit(1)).alias("updates"))
    return g.where(F.col("ids") >= 2)



# Reference SQL (DuckDB) for the profiles.
_DISTINCT_ROWS_SQL = """
raw AS (
  SELECT seq, 'main' AS feed, key, data_id, ts,
    data_id IS NULL OR main_info1 IS NULL OR main_info2 IS NULL AS bad FROM main_data
  UNION ALL SELECT seq, 'a', key, data_id, ts, data_id IS NULL OR satellite_info_a IS NULL FROM satellite_a
  UNION ALL SELECT seq, 'b', key, data_id, ts, data_id IS NULL OR satellite_info_b IS NULL FROM satellite_b
  UNION ALL SELECT seq, 'c', key, data_id, ts, data_id IS NULL OR satellite_info_c IS NULL FROM satellite_c
),
d AS (SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1)"""

UPDATES_PER_ID_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """
SELECT data_id, feed, count(*) AS updates, min(seq) AS first_seq, max(seq) AS last_seq, min(ts) AS min_ts,
  max(ts) AS max_ts
FROM d WHERE data_id IS NOT NULL GROUP BY data_id, feed"""
)

TOP_IDS_BY_UPDATES_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """,
c AS (SELECT data_id, count(*) AS updates FROM d WHERE data_id IS NOT NULL GROUP BY data_id),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY updates DESC, data_id ASC) AS INT) AS rank, data_id, updates,
    updates / (SELECT sum(updates) FROM c) AS share
  FROM c
)
SELECT * FROM r WHERE rank <= 100"""
)

FEED_VOLUME_HOURLY_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """
SELECT feed, date_trunc('hour', ts) AS hour, count(*) AS updates, count(*) FILTER (WHERE bad) AS invalid,
  count(DISTINCT data_id) AS ids
FROM d GROUP BY ALL"""
)

EXACT_COPY_ROWS_SQL = """
WITH raw AS (
  SELECT 'main' AS feed, seq FROM main_data UNION ALL SELECT 'a', seq FROM satellite_a
  UNION ALL SELECT 'b', seq FROM satellite_b UNION ALL SELECT 'c', seq FROM satellite_c
)
SELECT feed, seq, count(*) AS copies FROM raw GROUP BY feed, seq HAVING count(*) > 1"""

OUT_OF_ORDER_UPDATES_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """,
m AS (
  SELECT seq, data_id, feed, ts,
    max(ts) OVER (PARTITION BY data_id, feed ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM d WHERE data_id IS NOT NULL
)
SELECT seq, data_id, feed, ts, prior_max_ts, (epoch_us(prior_max_ts) - epoch_us(ts)) / 1e6 AS lag_seconds
FROM m WHERE ts < prior_max_ts"""
)

ID_VARIANT_GROUPS_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """,
n AS (
  SELECT data_id, upper(regexp_replace(data_id, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) AS norm
  FROM d WHERE data_id IS NOT NULL
)
SELECT norm, count(DISTINCT data_id) AS variants, count(*) AS updates FROM n GROUP BY norm
HAVING count(DISTINCT data_id) >= 2"""
)

SHARED_TRANSPORT_KEYS_SQL = (
    "WITH "
    + _DISTINCT_ROWS_SQL
    + """
SELECT key, count(DISTINCT data_id) AS ids, count(*) AS updates FROM d
WHERE key IS NOT NULL AND data_id IS NOT NULL GROUP BY key HAVING count(DISTINCT data_id) >= 2"""
)

REPLAYED_UPDATES_SQL = """
WITH m AS (SELECT DISTINCT seq, key, data_id, ts, main_info1, main_info2 FROM main_data),
a AS (SELECT DISTINCT seq, key, data_id, ts, satellite_info_a AS v FROM satellite_a),
b AS (SELECT DISTINCT seq, key, data_id, ts, satellite_info_b AS v FROM satellite_b),
c AS (SELECT DISTINCT seq, key, data_id, ts, satellite_info_c AS v FROM satellite_c),
r AS (
  SELECT seq, 'main' AS feed, data_id,
    min(seq) OVER (PARTITION BY key, data_id, ts, main_info1, main_info2) AS original_seq FROM m
  UNION ALL SELECT seq, 'a', data_id, min(seq) OVER (PARTITION BY key, data_id, ts, v) FROM a
  UNION ALL SELECT seq, 'b', data_id, min(seq) OVER (PARTITION BY key, data_id, ts, v) FROM b
  UNION ALL SELECT seq, 'c', data_id, min(seq) OVER (PARTITION BY key, data_id, ts, v) FROM c
)
SELECT seq, feed, data_id, original_seq FROM r WHERE seq > original_seq"""

EMPTY_FIELD_PROFILE_SQL = """
WITH cells AS (
  SELECT DISTINCT seq, 'main' AS feed, 'data_id' AS field, data_id AS v FROM main_data
  UNION ALL SELECT DISTINCT seq, 'main', 'main_info1', main_info1 FROM main_data
  UNION ALL SELECT DISTINCT seq, 'main', 'main_info2', main_info2 FROM main_data
  UNION ALL SELECT DISTINCT seq, 'a', 'data_id', data_id FROM satellite_a
  UNION ALL SELECT DISTINCT seq, 'a', 'satellite_info_a', satellite_info_a FROM satellite_a
  UNION ALL SELECT DISTINCT seq, 'b', 'data_id', data_id FROM satellite_b
  UNION ALL SELECT DISTINCT seq, 'b', 'satellite_info_b', satellite_info_b FROM satellite_b
  UNION ALL SELECT DISTINCT seq, 'c', 'data_id', data_id FROM satellite_c
  UNION ALL SELECT DISTINCT seq, 'c', 'satellite_info_c', satellite_info_c FROM satellite_c
),
k AS (
  SELECT feed, field,
    CASE WHEN v IS NULL THEN 'null' WHEN v = '' THEN 'empty'
         WHEN NOT regexp_matches(v, '[^\\x00-\\x20]') THEN 'blank'
         WHEN NOT regexp_matches(v, '[^\\x09-\\x0D\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]')
           THEN 'other_space'
         ELSE 'filled' END AS cls
  FROM cells
)
SELECT feed, field, count(*) AS rows, count(*) FILTER (WHERE cls = 'null') AS nulls,
  count(*) FILTER (WHERE cls = 'empty') AS empty, count(*) FILTER (WHERE cls = 'blank') AS blank,
  count(*) FILTER (WHERE cls = 'other_space') AS other_space, count(*) FILTER (WHERE cls = 'filled') AS filled
FROM k GROUP BY feed, field"""
