import pytest

from keyfold.plans import state
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (state.snapshot_state, state.SNAPSHOT_STATE_SQL),
    (state.state_scan, state.STATE_SCAN_SQL),
    (state.publishable_snapshot, state.PUBLISHABLE_SNAPSHOT_SQL),
    (state.completeness_by_id, state.COMPLETENESS_BY_ID_SQL),
    (state.completeness_summary, state.COMPLETENESS_SUMMARY_SQL),
    (state.pending_main_ids, state.PENDING_MAIN_IDS_SQL),
    (state.latest_published_record, state.LATEST_PUBLISHED_RECORD_SQL),
    (state.expire_idle_state, state.EXPIRE_IDLE_STATE_SQL),
    (state.state_as_of, state.STATE_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_state_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_as_of_beyond_last_seq_is_snapshot(spark):
    folder = data_dir("sf0.001")
    full = state.snapshot_state(spark, folder).drop("has_main")
    as_of = state.state_as_of(spark, folder, cutoff=2**62).drop("gate_open")
    assert sorted(full.collect()) == sorted(as_of.collect())
