"""Jobs that continue from a saved snapshot of combined records.

The saved snapshot holds, per entity, the five stored fields, the seq of the
last update applied (``last_seq``) and its time.  It enters the fold as one
more update per entity that sets all five fields at ``last_seq``; ordered after
any feed update with the same seq, it overrides everything before it, and feed
updates at or before it are dropped as already applied.  No join is needed for
the changelog or the new snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.fold import fold_planned, strict_gate
from keyfold.operators.scan import ordered_scan
from keyfold.operators.unify import dedupe_seq
from keyfold.plans.inputs import VALID_UPDATES_SQL, load_valid
from keyfold.schema import CHANGELOG_COLUMNS, FEEDS, FIELD_DEFAULT, STATE_FIELDS
from keyfold.sources.feeds import read_prior_state

PRIOR = "prior"
RANK = "_rank"


def prior_as_updates(prior: DataFrame) -> DataFrame:
    """Saved records as updates that set all five fields at their last_seq."""
    return prior.select(
        F.col("last_seq").alias("seq"),
        F.lit(PRIOR).alias("feed"),
        F.col("data_id"),
        F.lit(None).cast("string").alias("key"),
        F.col("updated_at").alias("ts"),
        *[F.coalesce(F.col(f), F.lit(FIELD_DEFAULT)).alias(f) for f in STATE_FIELDS],
        F.lit(None).cast("array<struct<key:string,value:binary>>").alias("headers"),
        F.lit(1).alias(RANK),
    )


def with_prior(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """Valid feed updates plus the saved records as updates, ranked after equal seqs."""
    return valid.withColumn(RANK, F.lit(0)).unionByName(prior_as_updates(prior))


def resume(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """Strict changelog of ``valid`` continued from the saved records ``prior``."""
    folded, plan = fold_planned(with_prior(valid, prior), order=("seq", RANK))
    scanned = ordered_scan(
        folded, plan, next_after={"_prior_later": F.when(F.col("feed") == F.lit(PRIOR), F.col("seq"))}
    )
    applied = scanned.where((F.col("feed") != F.lit(PRIOR)) & F.col("_prior_later").isNull())
    return applied.where(strict_gate()).select(*CHANGELOG_COLUMNS)


def resume_from_prior_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict changelog continued from the saved snapshot: ids found there start
    from their stored fields, and feed updates at or before their last_seq are skipped."""
    return resume(load_valid(spark, data_dir), read_prior_state(spark, data_dir))


def merge(valid: DataFrame, prior: DataFrame) -> DataFrame:
    """New snapshot: the saved records ``prior`` with all later valid updates applied."""
    rows = with_prior(valid, prior)
    order = F.struct(F.col("seq"), F.col(RANK))
    aggs = []
    for f in FEEDS:
        sets = F.col("feed").isin(f.name, PRIOR)
        pick = F.when(sets, order)
        value = F.struct(*[F.col(t) for t in f.targets]) if len(f.targets) > 1 else F.col(f.targets[0])
        aggs.append(F.max_by(value, pick).alias(f"_{f.name}"))
    aggs += [F.max_by(F.struct(F.col("seq"), F.col("ts")), order).alias("_last")]
    g = rows.groupBy("data_id").agg(*aggs)
    cols = [F.col("data_id")]
    for f in FEEDS:
        for t in f.targets:
            src = F.col(f"_{f.name}.{t}") if len(f.targets) > 1 else F.col(f"_{f.name}")
            cols.append(F.coalesce(src, F.lit(FIELD_DEFAULT)).alias(t))
    cols += [F.col("_last.seq").alias("last_seq"), F.col("_last.ts").alias("updated_at")]
    return g.select(*cols)


def merge_into_prior_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """New snapshot of every entity: the saved record with all later valid updates
    applied, as one grouped aggregate (combined map-side, so hot ids stay cheap)."""
    return merge(load_valid(spark, data_dir), read_prior_state(spark, data_dir))


def snapshot_diff_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entity of the new snapshot or the saved one, classified as inserted,
    changed or unchanged, with how many fields differ and how many updates applied."""
    prior = read_prior_state(spark, data_dir)
    new = merge_into_prior_state(spark, data_dir)
    valid = dedupe_seq(load_valid(spark, data_dir).select("seq", "data_id"))
    applied = (
        valid.join(prior.select("data_id", "last_seq"), "data_id", "left")
        .where(F.col("last_seq").isNull() | (F.col("seq") > F.col("last_seq")))
        .groupBy("data_id")
        .agg(F.count(F.lit(1)).alias("updates_applied"))
    )
    old = prior.select("data_id", *[F.col(f).alias(f"_old_{f}") for f in STATE_FIELDS], F.lit(True).alias("_known"))
    joined = new.join(old, "data_id", "left").join(applied, "data_id", "left")
    diff = sum(
        (F.col(f) != F.coalesce(F.col(f"_old_{f}"), F.lit(FIELD_DEFAULT))).cast("int") for f in STATE_FIELDS
    )
    change = (
        F.when(F.col("_known").isNull(), F.lit("inserted"))
        .when(diff > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return joined.select(
        "data_id",
        change.alias("change"),
        diff.cast("int").alias("changed_fields"),
        F.coalesce(F.col("updates_applied"), F.lit(0)).cast("bigint").alias("updates_applied"),
    )


# Reference SQL (DuckDB) for the jobs that continue from the saved snapshot.
_APPLIED_SQL = (
    VALID_UPDATES_SQL
    + """,
applied AS (
  SELECT u.* FROM updates u LEFT JOIN prior_state p USING (data_id)
  WHERE p.last_seq IS NULL OR u.seq > p.last_seq
)"""
)

MERGE_INTO_PRIOR_STATE_SQL = (
    "WITH "
    + _APPLIED_SQL
    + """,
agg AS (
  SELECT data_id,
    arg_max(main_info1, CASE WHEN feed = 'main' THEN seq END) AS m1,
    arg_max(main_info2, CASE WHEN feed = 'main' THEN seq END) AS m2,
    arg_max(satellite_info1, CASE WHEN feed = 'a' THEN seq END) AS s1,
    arg_max(satellite_info2, CASE WHEN feed = 'b' THEN seq END) AS s2,
    arg_max(satellite_info3, CASE WHEN feed = 'c' THEN seq END) AS s3,
    bool_or(feed = 'main') AS has_m, bool_or(feed = 'a') AS has_a, bool_or(feed = 'b') AS has_b,
    bool_or(feed = 'c') AS has_c,
    max(seq) AS last_seq, arg_max(ts, seq) AS last_ts
  FROM applied GROUP BY data_id
)
SELECT coalesce(a.data_id, p.data_id) AS data_id,
  CASE WHEN a.has_m THEN a.m1 ELSE coalesce(p.main_info1, '') END AS main_info1,
  CASE WHEN a.has_m THEN a.m2 ELSE coalesce(p.main_info2, '') END AS main_info2,
  CASE WHEN a.has_a THEN a.s1 ELSE coalesce(p.satellite_info1, '') END AS satellite_info1,
  CASE WHEN a.has_b THEN a.s2 ELSE coalesce(p.satellite_info2, '') END AS satellite_info2,
  CASE WHEN a.has_c THEN a.s3 ELSE coalesce(p.satellite_info3, '') END AS satellite_info3,
  coalesce(a.last_seq, p.last_seq) AS last_seq,
  CASE WHEN a.last_seq IS NOT NULL THEN a.last_ts ELSE p.updated_at END AS updated_at
FROM agg a FULL JOIN prior_state p ON a.data_id = p.data_id"""
)

RESUME_FROM_PRIOR_STATE_SQL = (
    "WITH "
    + _APPLIED_SQL
    + """,
running AS (
  SELECT a.seq, a.data_id, a.feed, a.ts, a.headers,
    coalesce(a.main_info1, last_value(a.main_info1 IGNORE NULLS) OVER wb, p.main_info1, '') AS main_info1,
    coalesce(a.main_info2, last_value(a.main_info2 IGNORE NULLS) OVER wb, p.main_info2, '') AS main_info2,
    coalesce(a.satellite_info1, last_value(a.satellite_info1 IGNORE NULLS) OVER wb, p.satellite_info1, '') AS satellite_info1,
    coalesce(a.satellite_info2, last_value(a.satellite_info2 IGNORE NULLS) OVER wb, p.satellite_info2, '') AS satellite_info2,
    coalesce(a.satellite_info3, last_value(a.satellite_info3 IGNORE NULLS) OVER wb, p.satellite_info3, '') AS satellite_info3
  FROM applied a LEFT JOIN prior_state p USING (data_id)
  WINDOW wb AS (PARTITION BY a.data_id ORDER BY a.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, data_id, feed, main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3, ts, headers
FROM running
WHERE feed = 'main' OR (regexp_matches(main_info1, '[^\\x00-\\x20]') AND regexp_matches(main_info2, '[^\\x00-\\x20]'))"""
)

SNAPSHOT_DIFF_VS_PRIOR_SQL = (
    "WITH new AS ("
    + MERGE_INTO_PRIOR_STATE_SQL
    + "), "
    + _APPLIED_SQL
    + """,
cnt AS (SELECT data_id, count(*) AS n FROM applied GROUP BY data_id),
d AS (
  SELECT n.data_id, p.data_id IS NULL AS ins,
    CAST(n.main_info1 <> coalesce(p.main_info1, '') AS INT) + CAST(n.main_info2 <> coalesce(p.main_info2, '') AS INT)
    + CAST(n.satellite_info1 <> coalesce(p.satellite_info1, '') AS INT)
    + CAST(n.satellite_info2 <> coalesce(p.satellite_info2, '') AS INT)
    + CAST(n.satellite_info3 <> coalesce(p.satellite_info3, '') AS INT) AS changed_fields
  FROM new n LEFT JOIN prior_state p USING (data_id)
)
SELECT d.data_id, CASE WHEN ins THEN 'inserted' WHEN changed_fields > 0 THEN 'changed' ELSE 'unchanged' END AS change,
  changed_fields, coalesce(cnt.n, 0) AS updates_applied
FROM d LEFT JOIN cnt USING (data_id)"""
)
