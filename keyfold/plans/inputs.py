"""Shared first steps of the jobs: read the feeds and map them to tagged updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold.operators.unify import unify, unify_valid
from keyfold.sources.feeds import read_feeds


def load_unified(spark: SparkSession, data_dir: str, with_error: bool = True) -> DataFrame:
    """All feed rows (copies kept) in the unified layout, with their validity error."""
    return unify(read_feeds(spark, data_dir), with_error=with_error)


def load_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid updates (copies kept) in the unified layout."""
    return unify_valid(read_feeds(spark, data_dir))


# Reference SQL (DuckDB dialect) for the shared first steps, used to check the
# jobs: the valid updates of all feeds in the unified layout, copies removed,
# and the state of each entity before and after every valid update.
VALID_UPDATES_SQL = """
valid AS (
  SELECT seq, 'main' AS feed, data_id, key, ts, headers, main_info1, main_info2,
         CAST(NULL AS VARCHAR) AS satellite_info1, CAST(NULL AS VARCHAR) AS satellite_info2,
         CAST(NULL AS VARCHAR) AS satellite_info3
  FROM main_data WHERE data_id IS NOT NULL AND main_info1 IS NOT NULL AND main_info2 IS NOT NULL
  UNION ALL
  SELECT seq, 'a', data_id, key, ts, headers, NULL, NULL, satellite_info_a, NULL, NULL
  FROM satellite_a WHERE data_id IS NOT NULL AND satellite_info_a IS NOT NULL
  UNION ALL
  SELECT seq, 'b', data_id, key, ts, headers, NULL, NULL, NULL, satellite_info_b, NULL
  FROM satellite_b WHERE data_id IS NOT NULL AND satellite_info_b IS NOT NULL
  UNION ALL
  SELECT seq, 'c', data_id, key, ts, headers, NULL, NULL, NULL, NULL, satellite_info_c
  FROM satellite_c WHERE data_id IS NOT NULL AND satellite_info_c IS NOT NULL
),
updates AS (
  SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1
)"""

RUNNING_STATE_SQL = (
    VALID_UPDATES_SQL
    + """,
running AS (
  SELECT seq, data_id, feed, key, ts, headers,
    coalesce(last_value(main_info1 IGNORE NULLS) OVER wb, '') AS prev_main_info1,
    coalesce(last_value(main_info2 IGNORE NULLS) OVER wb, '') AS prev_main_info2,
    coalesce(last_value(satellite_info1 IGNORE NULLS) OVER wb, '') AS prev_satellite_info1,
    coalesce(last_value(satellite_info2 IGNORE NULLS) OVER wb, '') AS prev_satellite_info2,
    coalesce(last_value(satellite_info3 IGNORE NULLS) OVER wb, '') AS prev_satellite_info3,
    coalesce(main_info1, last_value(main_info1 IGNORE NULLS) OVER wb, '') AS main_info1,
    coalesce(main_info2, last_value(main_info2 IGNORE NULLS) OVER wb, '') AS main_info2,
    coalesce(satellite_info1, last_value(satellite_info1 IGNORE NULLS) OVER wb, '') AS satellite_info1,
    coalesce(satellite_info2, last_value(satellite_info2 IGNORE NULLS) OVER wb, '') AS satellite_info2,
    coalesce(satellite_info3, last_value(satellite_info3 IGNORE NULLS) OVER wb, '') AS satellite_info3,
    lag(seq) OVER w AS prev_seq,
    last_value(CASE WHEN feed = 'main' THEN seq END IGNORE NULLS) OVER wb AS prev_main_seq
  FROM updates
  WINDOW w AS (PARTITION BY data_id ORDER BY seq),
         wb AS (PARTITION BY data_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
strict_rows AS (
  SELECT * FROM running
  WHERE feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]'))
)"""
)
