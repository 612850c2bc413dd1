"""Physical plan checks: the batch jobs keep one exchange and stay on the JVM."""

from pyspark.sql import functions as F

from keyfold.operators.scan import HOT_KEY_ROWS_CONF
from keyfold.plans import changelog, history, state
from keyfold.plans.inputs import load_valid
from keyfold.sources.feeds import read_prior_state
from keyfold.streaming.entities import entity_fold, saved_records
from keyfold.streaming.steps import LATE
from tests.conftest import data_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchanges(plan: str) -> int:
    return sum(1 for line in plan.splitlines() if "Exchange " in line and "Broadcast" not in line and "Reused" not in line)


def test_changelog_is_one_exchange_without_python(spark):
    plan = physical(changelog.reconcile_strict(spark, data_dir("sf0.01")))
    assert exchanges(plan) == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "PushedFilters: [IsNotNull(data_id)" in plan


def test_follow_up_scans_reuse_the_exchange(spark):
    for job in (changelog.held_updates, history.state_history_scd2):
        assert exchanges(physical(job(spark, data_dir("sf0.01")))) == 1


def test_snapshot_combines_before_the_shuffle(spark):
    plan = physical(state.snapshot_state(spark, data_dir("sf0.01")))
    assert exchanges(plan) == 1
    assert "partial_max_by" in plan


def test_chunked_changelog_broadcasts_only_the_chunk_summary(spark):
    spark.conf.set(HOT_KEY_ROWS_CONF, "2000")
    try:
        plan = physical(changelog.reconcile_strict(spark, data_dir("sf0.1")))
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert "_chunk" in plan and "BroadcastHashJoin" in plan


def test_no_frame_ends_at_unbounded_following(spark):
    from keyfold.plans import prior

    for job in (changelog.held_updates, history.state_history_scd2, prior.resume_from_prior_state):
        plan = physical(job(spark, data_dir("sf0.01"))).lower()
        assert "unboundedfollowing" not in plan, job.__name__


def test_history_sorts_once(spark):
    plan = physical(history.state_history_scd2(spark, data_dir("sf0.01")))
    assert sum("- Sort [" in line or " Sort [" in line for line in plan.splitlines()) == 1


def test_resumed_stream_looks_records_up_by_chunk(spark):
    updates = load_valid(spark, data_dir("odd")).withColumn(LATE, F.lit(False))
    stored = saved_records(read_prior_state(spark, data_dir("odd")))
    spark.conf.set(HOT_KEY_ROWS_CONF, "40")
    try:
        plan = physical(entity_fold(lambda rows, number, earlier: rows, resumed=True).apply(updates, stored, False))
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert any("ShuffledHashJoin" in line and line.count("_chunk") == 2 for line in plan.splitlines())
