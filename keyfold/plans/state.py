"""Jobs on the current (or past) state of every entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import has_content
from keyfold.operators.fold import fold, gate_open, reconcile, snapshot, strict_gate
from keyfold.operators.select import lower_median
from keyfold.operators.unify import dedupe_seq
from keyfold.plans.inputs import RUNNING_STATE_SQL, VALID_UPDATES_SQL, load_unified, load_valid
from keyfold.schema import CHANGELOG_COLUMNS, MAIN, STATE_FIELDS

# Idle limit after which an entity's state is purged.
IDLE_LIMIT_DAYS = 7


def snapshot_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final combined record of every entity with a valid update, with no gate."""
    snap = snapshot(load_valid(spark, data_dir))
    return snap.select("data_id", *STATE_FIELDS, "last_seq", "has_main")


def state_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity held in state, with whether it still waits for main data and
    whether its strict gate is open."""
    snap = snapshot(load_valid(spark, data_dir))
    return snap.select(
        "data_id",
        *STATE_FIELDS,
        (~F.col("has_main")).alias("waiting_for_main"),
        gate_open().alias("gate_open"),
    )


def publishable_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record of every entity whose strict gate is open now."""
    snap = snapshot(load_valid(spark, data_dir))
    return snap.where(gate_open()).select("data_id", *STATE_FIELDS, "last_seq")


def _completeness(snap: DataFrame) -> DataFrame:
    flags = {
        "has_main": gate_open(),
        "has_a": has_content("satellite_info1"),
        "has_b": has_content("satellite_info2"),
        "has_c": has_content("satellite_info3"),
    }
    parts = sum(F.col(n).cast("int") for n in flags)
    return snap.select("data_id", *[e.alias(n) for n, e in flags.items()]).select(
        "*", parts.cast("int").alias("parts"), (parts == 4).alias("complete")
    )


def completeness_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which of its four parts each entity has with content in its final record."""
    return _completeness(snapshot(load_valid(spark, data_dir)))


def completeness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities counted by the combination of parts they have."""
    flags = ["has_main", "has_a", "has_b", "has_c"]
    return (
        _completeness(snapshot(load_valid(spark, data_dir)))
        .groupBy(*flags)
        .agg(F.count(F.lit(1)).alias("ids"))
    )


def pending_main_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose final state fails the strict gate, with how many satellite
    updates are held back and what is waiting."""
    folded = fold(load_valid(spark, data_dir))
    held = (F.col("feed") != F.lit(MAIN)) & ~strict_gate()
    per_id = folded.groupBy("data_id").agg(
        F.max_by(F.struct(*[F.col(f) for f in STATE_FIELDS]), F.col("seq")).alias("s"),
        F.max(F.col("feed") == F.lit(MAIN)).alias("has_main"),
        F.count(F.when(held, F.lit(1))).alias("held_updates"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )
    return per_id.where(~gate_open("s.main_info1", "s.main_info2")).select(
        "data_id",
        "has_main",
        "held_updates",
        "first_seq",
        "last_seq",
        F.col("s.satellite_info1").alias("satellite_info1"),
        F.col("s.satellite_info2").alias("satellite_info2"),
        F.col("s.satellite_info3").alias("satellite_info3"),
    )


def default_cutoff(spark: SparkSession, data_dir: str):
    """Lower median of the distinct seq values of all feed rows."""
    seqs = dedupe_seq(load_unified(spark, data_dir, with_error=False).select("seq"))
    return lower_median(seqs, "seq")


def state_as_of(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """Every entity's record as it stood once all valid updates with seq <= cutoff
    were applied (default cutoff: the lower median of the distinct seq values)."""
    if cutoff is None:
        cutoff = default_cutoff(spark, data_dir)
    valid = load_valid(spark, data_dir).where(F.col("seq") <= F.lit(cutoff))
    snap = snapshot(valid)
    return snap.select("data_id", *STATE_FIELDS, "last_seq", gate_open().alias("gate_open"))


def expire_idle_state(spark: SparkSession, data_dir: str, idle_days: int = IDLE_LIMIT_DAYS) -> DataFrame:
    """State with last_ts per entity, flagged expired when its last valid update is
    more than the idle limit older than the newest valid update."""
    valid = load_valid(spark, data_dir)
    newest = valid.agg(F.max("ts")).collect()[0][0]
    snap = snapshot(valid)
    limit = F.lit(newest) - F.expr(f"INTERVAL {int(idle_days)} DAYS") if newest is not None else F.lit(None)
    return snap.select("data_id", *STATE_FIELDS, "last_ts", F.coalesce(F.col("last_ts") < limit, F.lit(False)).alias("expired"))


def latest_published_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict changelog compacted to its last row per entity, as a compacted
    output topic would hold it."""
    log = reconcile(load_valid(spark, data_dir), "strict")
    others = [c for c in CHANGELOG_COLUMNS if c != "data_id"]
    last = log.groupBy("data_id").agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col("seq")).alias("r"))
    return last.select(*[F.col(f"r.{c}").alias(c) if c != "data_id" else F.col(c) for c in CHANGELOG_COLUMNS])


# Reference SQL (DuckDB) for the state jobs.
FINAL_STATE_SQL = (
    "WITH "
    + VALID_UPDATES_SQL
    + """,
final AS (
  SELECT data_id,
    coalesce(arg_max(main_info1, CASE WHEN feed = 'main' THEN seq END), '') AS main_info1,
    coalesce(arg_max(main_info2, CASE WHEN feed = 'main' THEN seq END), '') AS main_info2,
    coalesce(arg_max(satellite_info1, CASE WHEN feed = 'a' THEN seq END), '') AS satellite_info1,
    coalesce(arg_max(satellite_info2, CASE WHEN feed = 'b' THEN seq END), '') AS satellite_info2,
    coalesce(arg_max(satellite_info3, CASE WHEN feed = 'c' THEN seq END), '') AS satellite_info3,
    max(seq) AS last_seq, bool_or(feed = 'main') AS has_main
  FROM updates GROUP BY data_id
)"""
)

SNAPSHOT_STATE_SQL = FINAL_STATE_SQL + "\nSELECT * FROM final"

STATE_SCAN_SQL = (
    FINAL_STATE_SQL
    + """
SELECT data_id, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3,
  NOT has_main AS waiting_for_main,
  regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]') AS gate_open
FROM final"""
)

PUBLISHABLE_SNAPSHOT_SQL = (
    FINAL_STATE_SQL
    + """
SELECT data_id, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, last_seq
FROM final
WHERE regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]')"""
)

COMPLETENESS_BY_ID_SQL = (
    FINAL_STATE_SQL
    + """,
flags AS (
  SELECT data_id,
    regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]') AS has_main,
    regexp_matches(satellite_info1, '[^\\x00-\\x20]') AS has_a,
    regexp_matches(satellite_info2, '[^\\x00-\\x20]') AS has_b,
    regexp_matches(satellite_info3, '[^\\x00-\\x20]') AS has_c
  FROM final
)
SELECT *, CAST(has_main AS INT) + CAST(has_a AS INT) + CAST(has_b AS INT) + CAST(has_c AS INT) AS parts,
  has_main AND has_a AND has_b AND has_c AS complete
FROM flags"""
)

COMPLETENESS_SUMMARY_SQL = (
    "SELECT has_main, has_a, has_b, has_c, count(*) AS ids FROM ("
    + COMPLETENESS_BY_ID_SQL
    + ") GROUP BY ALL"
)

PENDING_MAIN_IDS_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
per_id AS (
  SELECT data_id,
    arg_max(main_info1, seq) AS main_info1, arg_max(main_info2, seq) AS main_info2,
    arg_max(satellite_info1, seq) AS satellite_info1, arg_max(satellite_info2, seq) AS satellite_info2,
    arg_max(satellite_info3, seq) AS satellite_info3,
    bool_or(feed = 'main') AS has_main,
    count(*) FILTER (WHERE feed <> 'main' AND NOT (regexp_matches(main_info1, '[^\\x00-\\x20]')
                                                  AND regexp_matches(main_info2, '[^\\x00-\\x20]'))) AS held_updates,
    min(seq) AS first_seq, max(seq) AS last_seq
  FROM running GROUP BY data_id
)
SELECT data_id, has_main, held_updates, first_seq, last_seq, satellite_info1, satellite_info2, satellite_info3
FROM per_id
WHERE NOT (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]'))"""
)

LATEST_PUBLISHED_RECORD_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """
SELECT seq, data_id, feed, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, ts, headers
FROM strict_rows QUALIFY row_number() OVER (PARTITION BY data_id ORDER BY seq DESC) = 1"""
)

EXPIRE_IDLE_STATE_SQL = (
    FINAL_STATE_SQL
    + """,
last_ts AS (SELECT data_id, max(ts) AS last_ts FROM updates GROUP BY data_id),
newest AS (SELECT max(ts) AS t FROM updates)
SELECT f.data_id, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, l.last_ts,
  l.last_ts < (SELECT t FROM newest) - INTERVAL 7 DAY AS expired
FROM final f JOIN last_ts l USING (data_id)"""
)

STATE_AS_OF_SQL = (
    "WITH "
    + VALID_UPDATES_SQL.replace(
        "updates AS (",
        """cut AS (
  SELECT quantile_disc(seq, 0.5) AS c FROM (
    SELECT seq FROM main_data UNION SELECT seq FROM satellite_a
    UNION SELECT seq FROM satellite_b UNION SELECT seq FROM satellite_c)
),
all_updates AS (""",
    )
    + """,
updates AS (SELECT * FROM all_updates WHERE seq <= (SELECT c FROM cut)),
final AS (
  SELECT data_id,
    coalesce(arg_max(main_info1, CASE WHEN feed = 'main' THEN seq END), '') AS main_info1,
    coalesce(arg_max(main_info2, CASE WHEN feed = 'main' THEN seq END), '') AS main_info2,
    coalesce(arg_max(satellite_info1, CASE WHEN feed = 'a' THEN seq END), '') AS satellite_info1,
    coalesce(arg_max(satellite_info2, CASE WHEN feed = 'b' THEN seq END), '') AS satellite_info2,
    coalesce(arg_max(satellite_info3, CASE WHEN feed = 'c' THEN seq END), '') AS satellite_info3,
    max(seq) AS last_seq
  FROM updates GROUP BY data_id
)
SELECT *, regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]') AS gate_open
FROM final"""
)
