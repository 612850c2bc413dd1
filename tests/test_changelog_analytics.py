import pytest

from keyfold.plans import changelog, history
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (changelog.policy_divergence, changelog.POLICY_DIVERGENCE_SQL),
    (changelog.held_updates, changelog.HELD_UPDATES_SQL),
    (changelog.gate_reclosed, changelog.GATE_RECLOSED_SQL),
    (changelog.time_to_main, changelog.TIME_TO_MAIN_SQL),
    (changelog.emission_stats_by_feed, changelog.EMISSION_STATS_BY_FEED_SQL),
    (history.state_history_scd2, history.STATE_HISTORY_SCD2_SQL),
    (history.field_change_log, history.FIELD_CHANGE_LOG_SQL),
    (history.noop_updates, history.NOOP_UPDATES_SQL),
    (history.blanked_fields, history.BLANKED_FIELDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)
