"""Jobs on how each entity's state changed: versions, field changes, no-ops, blanking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.text import has_content
from keyfold.operators.fold import fold, fold_planned, prev, strict_gate
from keyfold.operators.scan import ordered_scan
from keyfold.plans.inputs import RUNNING_STATE_SQL, load_valid
from keyfold.schema import FEEDS, STATE_FIELDS


def _changed(field: str) -> Column:
    return F.col(field) != F.col(prev(field))


def state_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of each entity's record: one row per run of equal states,
    valid from the update that created it to the update that created the next."""
    folded, plan = fold_planned(load_valid(spark, data_dir))
    any_change = F.lit(False)
    for f in STATE_FIELDS:
        any_change = any_change | _changed(f)
    starts = folded.withColumn("_starts", F.col("prev_seq").isNull() | any_change)
    scanned = ordered_scan(starts, plan, next_after={"valid_to_seq": F.when(F.col("_starts"), F.col("seq"))})
    return scanned.where(F.col("_starts")).select(
        "data_id",
        *STATE_FIELDS,
        F.col("seq").alias("valid_from_seq"),
        "valid_to_seq",
        F.col("valid_to_seq").isNull().alias("is_current"),
    )


def _field_events(folded: DataFrame, condition) -> DataFrame:
    """One row per update and stored field for which ``condition(field)`` holds."""
    events = F.array(
        *[
            F.when(
                condition(f),
                F.struct(F.lit(f).alias("field"), F.col(prev(f)).alias("old_value"), F.col(f).alias("new_value")),
            )
            for f in STATE_FIELDS
        ]
    )
    return folded.select("*", F.explode(F.filter(events, lambda e: e.isNotNull())).alias("_e"))


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One change event per stored field whose value an update changes."""
    folded = fold(load_valid(spark, data_dir))
    return _field_events(folded, _changed).select(
        "seq", "data_id", "feed", "_e.field", "_e.old_value", "_e.new_value", "ts"
    )


def noop_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid updates that leave all five stored fields as they were, and whether
    the strict policy still publishes them."""
    folded = fold(load_valid(spark, data_dir))
    same = F.lit(True)
    for f in STATE_FIELDS:
        same = same & ~_changed(f)
    return folded.where(same).select("seq", "data_id", "feed", strict_gate().alias("emitted"))


def blanked_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates where an empty or whitespace-only value overwrote a stored value with content."""
    folded = fold(load_valid(spark, data_dir))
    sets = {f: F.col("feed").isin([fd.name for fd in FEEDS if f in fd.targets]) for f in STATE_FIELDS}

    def blanked(f: str) -> Column:
        return sets[f] & has_content(prev(f)) & ~has_content(f)

    return _field_events(folded, blanked).select("seq", "data_id", "feed", "_e.field", "_e.old_value", "_e.new_value")


# Reference SQL (DuckDB) for the history jobs.
_FIELD_ROWS_SQL = """,
fields AS (
  SELECT seq, data_id, feed, ts, 'main_info1' AS field, prev_main_info1 AS old_value, main_info1 AS new_value FROM running
  UNION ALL SELECT seq, data_id, feed, ts, 'main_info2', prev_main_info2, main_info2 FROM running
  UNION ALL SELECT seq, data_id, feed, ts, 'satellite_info1', prev_satellite_info1, satellite_info1 FROM running
  UNION ALL SELECT seq, data_id, feed, ts, 'satellite_info2', prev_satellite_info2, satellite_info2 FROM running
  UNION ALL SELECT seq, data_id, feed, ts, 'satellite_info3', prev_satellite_info3, satellite_info3 FROM running
)"""

FIELD_CHANGE_LOG_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + _FIELD_ROWS_SQL
    + """
SELECT seq, data_id, feed, field, old_value, new_value, ts FROM fields WHERE old_value <> new_value"""
)

BLANKED_FIELDS_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + _FIELD_ROWS_SQL
    + """
SELECT seq, data_id, feed, field, old_value, new_value FROM fields
WHERE ((feed = 'main' AND field IN ('main_info1', 'main_info2')) OR (feed = 'a' AND field = 'satellite_info1')
       OR (feed = 'b' AND field = 'satellite_info2') OR (feed = 'c' AND field = 'satellite_info3'))
  AND regexp_matches(old_value, '[^\\x00-\\x20]') AND NOT regexp_matches(new_value, '[^\\x00-\\x20]')"""
)

NOOP_UPDATES_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """
SELECT seq, data_id, feed,
  feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]')) AS emitted
FROM running
WHERE main_info1 = prev_main_info1 AND main_info2 = prev_main_info2 AND satellite_info1 = prev_satellite_info1
  AND satellite_info2 = prev_satellite_info2 AND satellite_info3 = prev_satellite_info3"""
)

STATE_HISTORY_SCD2_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
s AS (
  SELECT *, prev_seq IS NULL OR main_info1 <> prev_main_info1 OR main_info2 <> prev_main_info2
    OR satellite_info1 <> prev_satellite_info1 OR satellite_info2 <> prev_satellite_info2
    OR satellite_info3 <> prev_satellite_info3 AS starts
  FROM running
),
runs AS (SELECT * FROM s WHERE starts)
SELECT data_id, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3,
  seq AS valid_from_seq, lead(seq) OVER (PARTITION BY data_id ORDER BY seq) AS valid_to_seq,
  lead(seq) OVER (PARTITION BY data_id ORDER BY seq) IS NULL AS is_current
FROM runs"""
)
