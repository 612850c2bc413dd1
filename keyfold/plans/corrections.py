"""Jobs that find and mend records the plain reconciliation leaves stale, split or untyped."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.errors import wrap_result
from keyfold.functions.text import entity_norm
from keyfold.operators.fold import fold, prev, snapshot, strict_gate
from keyfold.operators.unify import dedupe_seq
from keyfold.plans.inputs import RUNNING_STATE_SQL, VALID_UPDATES_SQL, load_valid
from keyfold.schema import FEEDS, FIELD_DEFAULT, STATE_FIELDS
from keyfold.sources.feeds import read_feeds

SCORE_TEXT = r"\Ascore=([0-9]+);band=([^;]+);model=([^;]+)\z"


def repair_stale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of entities for which an update older in event time overwrote a newer value, rebuilt
    from the newest part of each feed."""
    aggs, stale, newest = [], [], []
    for f in FEEDS:
        own, part = F.col("feed") == F.lit(f.name), F.struct(*f.targets)
        aggs.append(F.max_by(part, F.when(own, F.col("seq"))).alias(f"current_{f.name}"))
        aggs.append(F.max_by(part, F.when(own, F.struct("ts", "seq"))).alias(f"newest_{f.name}"))
        for t in f.targets:
            new = F.col(f"newest_{f.name}.{t}")
            newest.append(F.coalesce(new, F.lit(FIELD_DEFAULT)).alias(t))
            stale.append((~new.eqNullSafe(F.col(f"current_{f.name}.{t}"))).cast("int"))
    found = load_valid(spark, data_dir).groupBy("data_id").agg(*aggs)
    return found.select("data_id", *newest, reduce(add, stale).alias("stale_fields")).where("stale_fields > 0")


def merge_split_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One combined record for each entity whose updates came under several spellings of its id."""
    valid = load_valid(spark, data_dir).withColumn("norm", entity_norm("data_id"))
    split = valid.groupBy("norm").agg(F.countDistinct("data_id").alias("variants")).where("variants >= 2")
    merged = snapshot(valid.withColumn("data_id", F.col("norm"))).withColumnRenamed("data_id", "norm")
    return merged.join(split, "norm").select("norm", "variants", *STATE_FIELDS, "last_seq")


def changelog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities whose strict changelog misses a change of state, as the update that made it was held back."""
    changed = F.lit(False)
    for f in FEEDS:
        if not f.is_main:
            (t,) = f.targets
            changed = changed | ((F.col("feed") == F.lit(f.name)) & (F.col(t) != F.col(prev(t))))
    skipped = F.when(changed & ~strict_gate(), F.col("seq"))
    found = fold(load_valid(spark, data_dir)).groupBy("data_id").agg(
        F.count(skipped).alias("skipped_changes"),
        F.min(skipped).alias("first_skipped_seq"),
        F.max(skipped).alias("last_skipped_seq"),
        F.max(F.when(strict_gate(), F.col("seq"))).alias("published"),
    )
    behind = (F.col("last_skipped_seq") > F.col("published")).alias("behind")
    found = found.where("skipped_changes > 0 AND published IS NOT NULL")
    return found.select("data_id", "skipped_changes", "first_skipped_seq", "last_skipped_seq", behind)


def score_result(data_id: Column, text: Column) -> Column:
    """A score text's typed parts, or why it has none (see ``wrap_result``)."""
    score, band, model = [F.regexp_extract(text, SCORE_TEXT, i) for i in (1, 2, 3)]
    number = score.try_cast("int")
    error = (
        F.when(data_id.isNull(), F.lit("null data_id"))
        .when(text.isNull(), F.lit("null satellite_info_c"))
        .when(band == "", F.lit("not a score text"))
        .when(number.isNull(), F.lit("score out of range"))
    )
    return wrap_result(F.struct(number.alias("score"), band.alias("band"), model.alias("model")), error, text)


def typed_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The third satellite's score texts as typed columns, each row with its values or its error."""
    rows = dedupe_seq(read_feeds(spark, data_dir)["c"].select("seq", "data_id", "satellite_info_c"))
    found = rows.select("seq", "data_id", score_result(F.col("data_id"), F.col("satellite_info_c")).alias("r"))
    return found.select(
        "seq",
        "data_id",
        F.col("r.error").isNull().alias("ok"),
        "r.value.score",
        "r.value.band",
        "r.value.model",
        F.col("r.error.message").alias("error"),
        "r.error.failing_value",
    )


# Reference SQL (DuckDB).
REPAIR_STALE_RECORDS_SQL = (
    "WITH "
    + VALID_UPDATES_SQL
    + """,
part AS (
  SELECT data_id, feed, arg_max(p, seq) AS current, arg_max(p, (ts, seq)) AS newest
  FROM (SELECT *, [main_info1, main_info2, satellite_info1, satellite_info2, satellite_info3] AS p FROM updates)
  GROUP BY data_id, feed
),
field AS (
  SELECT data_id, i, current[i] AS current, newest[i] AS newest FROM part, range(1, 6) r(i) WHERE current[i] IS NOT NULL
)
SELECT data_id, coalesce(max(newest) FILTER (WHERE i = 1), '') AS main_info1,
  coalesce(max(newest) FILTER (WHERE i = 2), '') AS main_info2,
  coalesce(max(newest) FILTER (WHERE i = 3), '') AS satellite_info1,
  coalesce(max(newest) FILTER (WHERE i = 4), '') AS satellite_info2,
  coalesce(max(newest) FILTER (WHERE i = 5), '') AS satellite_info3,
  CAST(count(*) FILTER (WHERE current <> newest) AS INT) AS stale_fields
FROM field GROUP BY data_id HAVING stale_fields > 0"""
)

CHANGELOG_GAPS_SQL = (
    "WITH "
    + RUNNING_STATE_SQL
    + """,
skipped AS (
  SELECT data_id, seq FROM running
  WHERE seq NOT IN (SELECT seq FROM strict_rows) AND (satellite_info1, satellite_info2, satellite_info3)
    <> (prev_satellite_info1, prev_satellite_info2, prev_satellite_info3)
),
published AS (SELECT data_id, max(seq) AS last FROM strict_rows GROUP BY data_id)
SELECT data_id, count(*) AS skipped_changes, min(seq) AS first_skipped_seq, max(seq) AS last_skipped_seq,
  max(seq) > any_value(last) AS behind
FROM skipped JOIN published USING (data_id) GROUP BY data_id"""
)

TYPED_SCORES_SQL = """
WITH c AS (
  SELECT DISTINCT seq, data_id, satellite_info_c AS t,
    regexp_extract(satellite_info_c, '\\Ascore=([0-9]+);band=([^;]+);model=([^;]+)\\z', ['score', 'band', 'model']) AS p
  FROM satellite_c
),
tried AS (SELECT *, data_id IS NOT NULL AND TRY_CAST(p.score AS INT) IS NOT NULL AS ok FROM c)
SELECT seq, data_id, ok, CASE WHEN ok THEN TRY_CAST(p.score AS INT) END AS score, CASE WHEN ok THEN p.band END AS band,
  CASE WHEN ok THEN p.model END AS model, CASE WHEN NOT ok THEN t END AS failing_value
FROM tried"""
