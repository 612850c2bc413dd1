import pytest

from keyfold.plans import prior
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (prior.merge_into_prior_state, prior.MERGE_INTO_PRIOR_STATE_SQL),
    (prior.resume_from_prior_state, prior.RESUME_FROM_PRIOR_STATE_SQL),
    (prior.snapshot_diff_vs_prior, prior.SNAPSHOT_DIFF_VS_PRIOR_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_prior_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


def test_updates_at_or_before_saved_seq_are_skipped(spark):
    import datetime as dt

    from keyfold.operators.unify import unify_valid
    from keyfold.schema import PRIOR_STATE_SCHEMA
    from tests.feeds_fixture import feeds_from_updates

    ups = [
        (1, "a", "x", ("old-a",)),
        (5, "b", "x", ("at-saved",)),
        (6, "a", "x", ("new-a",)),
        (7, "c", "y", ("c1",)),
        (8, "main", "z", ("", "")),
    ]
    saved = spark.createDataFrame(
        [("x", "m1", "m2", "sa", "sb", "sc", 5, dt.datetime(2026, 1, 1)), ("w", "", "", "", "", "", 3, dt.datetime(2026, 1, 2))],
        PRIOR_STATE_SCHEMA,
    )
    valid = unify_valid(feeds_from_updates(spark, ups))
    log = sorted((r.seq, r.data_id, r.main_info1, r.satellite_info1, r.satellite_info2) for r in prior.resume(valid, saved).collect())
    assert log == [(6, "x", "m1", "new-a", "sb"), (8, "z", "", "", "")]
    snap = {r.data_id: (r.main_info1, r.satellite_info1, r.satellite_info2, r.last_seq) for r in prior.merge(valid, saved).collect()}
    assert snap == {
        "x": ("m1", "new-a", "sb", 6),
        "w": ("", "", "", 3),
        "y": ("", "", "", 7),
        "z": ("", "", "", 8),
    }
