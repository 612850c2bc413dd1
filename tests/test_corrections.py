import pytest

from keyfold.operators.fold import snapshot
from keyfold.plans import corrections, profile
from keyfold.plans.inputs import load_valid
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, folder):
    folder = data_dir(folder)
    assert_same_rows(corrections.repair_stale_records(spark, folder), folder, corrections.REPAIR_STALE_RECORDS_SQL)
    assert_same_rows(corrections.changelog_gaps(spark, folder), folder, corrections.CHANGELOG_GAPS_SQL)
    scores = corrections.typed_scores(spark, folder)
    assert scores.where("ok = (error IS NOT NULL)").count() == 0
    assert_same_rows(scores.drop("error"), folder, corrections.TYPED_SCORES_SQL)


def test_split_entities_take_the_latest_part_of_any_spelling(spark):
    folder = data_dir("sf0.01")
    merged = {r.norm: r for r in corrections.merge_split_entities(spark, folder).collect()}
    variants = {r.norm for r in profile.id_variant_groups(spark, folder).collect()}
    assert merged and merged.keys() <= variants
    last = {}
    for r in snapshot(load_valid(spark, folder)).collect():
        norm = r.data_id.strip().upper()
        last[norm] = max(last.get(norm, 0), r.last_seq)
    assert all(r.last_seq == last[n] and r.variants > 1 for n, r in merged.items())
