"""Corrections, bucketed folds and state changes against full recomputation."""

import random

import pytest
from pyspark.sql import functions as F

from keyfold.operators.fold import reconcile
from keyfold.operators.scan import HOT_KEY_ROWS_CONF
from keyfold.plans import changelog, repairs, routing, state
from keyfold.plans.inputs import load_valid
from tests.conftest import data_dir, spark_rows
from tests.frames import encode_frame
from tests.test_plan_shape import exchanges, physical


def test_corrections_after_random_late_updates(spark):
    valid = load_valid(spark, data_dir("odd"))
    seqs = sorted(r.seq for r in valid.select("seq").distinct().collect())
    chosen = random.Random(5).sample(seqs, len(seqs) // 50)
    late = valid.where(F.col("seq").isin(chosen))
    published = reconcile(valid.where(~F.col("seq").isin(chosen)))
    fixes = repairs.changelog_corrections(published, valid, late)
    right = reconcile(valid)
    assert {r.action for r in fixes.select("action").distinct().collect()} == set(repairs.ACTIONS)
    assert spark_rows(repairs.corrected(published, fixes).select(*right.columns)) == spark_rows(right)


def test_corrections_leave_other_entities_out_before_the_shuffle(spark):
    valid = load_valid(spark, data_dir("odd"))
    late = valid.where("seq % 50 = 0")
    plan = physical(repairs.changelog_corrections(reconcile(valid), valid, late))
    assert plan.count("LeftSemi, BuildRight") >= 2


@pytest.mark.parametrize("hot_rows", [None, "300"])
def test_bucketed_updates_fold_without_a_shuffle(spark, hot_rows):
    if hot_rows:
        spark.conf.set(HOT_KEY_ROWS_CONF, hot_rows)
    try:
        got = routing.reconcile_bucketed_updates(spark, data_dir("odd"), buckets=8)
        plan, rows = physical(got), spark_rows(got)
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert rows == spark_rows(changelog.reconcile_strict(spark, data_dir("odd")))
    assert hot_rows or exchanges(plan) == 0


def test_only_foreign_schema_ids_are_mended(spark):
    registry = {"t": {1: ["data_id"], 2: ["data_id", "main_info1"]}, "u": {3: ["data_id"]}}
    # Made up: values with known, foreign and misplaced ids.
    values = {
        encode_frame(9, ["a", "b"]): encode_frame(2, ["a", "b"]),
        encode_frame(9, ["a"]): encode_frame(1, ["a"]),
        encode_frame(9, ["a", "b", "c"]): None,
        encode_frame(3, ["a"]): None,
        encode_frame(1, ["a", "b"]): None,
        b"\x00": None,
    }
    columns = {"topic": F.lit("t"), "partition": F.lit(0), "offset": F.lit(0), "timestamp": F.current_timestamp()}
    wire = spark.createDataFrame([(v,) for v in values], "value binary")
    wire = wire.withColumns(columns | {"key": F.lit(None).cast("binary"), "headers": F.lit(None).cast("string")})
    got = {bytes(r.given): r.value and bytes(r.value) for r in repairs.redriven_records(wire, registry).collect()}
    assert got == values
