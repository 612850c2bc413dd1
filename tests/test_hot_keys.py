"""Every fold-based job gives the same result when hot entities are cut into chunks."""

import pytest

from keyfold.operators.scan import HOT_KEY_ROWS_CONF
from keyfold.plans import changelog, history, prior, profile, state, windows
from tests.conftest import assert_same_rows, data_dir, spark_rows

WITH_SQL = [
    (changelog.reconcile_strict, changelog.STRICT_CHANGELOG_SQL),
    (changelog.reconcile_main_present, changelog.MAIN_PRESENT_CHANGELOG_SQL),
    (changelog.held_updates, changelog.HELD_UPDATES_SQL),
    (changelog.gate_reclosed, changelog.GATE_RECLOSED_SQL),
    (history.state_history_scd2, history.STATE_HISTORY_SCD2_SQL),
    (history.field_change_log, history.FIELD_CHANGE_LOG_SQL),
    (prior.resume_from_prior_state, prior.RESUME_FROM_PRIOR_STATE_SQL),
    (state.pending_main_ids, state.PENDING_MAIN_IDS_SQL),
    (profile.out_of_order_updates, profile.OUT_OF_ORDER_UPDATES_SQL),
]


@pytest.fixture
def small_chunks(spark):
    spark.conf.set(HOT_KEY_ROWS_CONF, "40")
    yield
    spark.conf.unset(HOT_KEY_ROWS_CONF)


@pytest.mark.parametrize("job,sql", WITH_SQL, ids=[c[0].__name__ for c in WITH_SQL])
def test_chunked_jobs_match_sql(spark, small_chunks, job, sql):
    assert_same_rows(job(spark, data_dir("odd")), data_dir("odd"), sql)


def test_chunked_windows_match_unchunked(spark):
    folder = data_dir("odd")
    plain = spark_rows(windows.sliding_window_reconcile(spark, folder))
    spark.conf.set(HOT_KEY_ROWS_CONF, "40")
    try:
        chunked = spark_rows(windows.sliding_window_reconcile(spark, folder))
    finally:
        spark.conf.unset(HOT_KEY_ROWS_CONF)
    assert chunked == plain
