import pytest

from keyfold.plans.changelog import (
    MAIN_PRESENT_CHANGELOG_SQL,
    STRICT_CHANGELOG_SQL,
    reconcile_main_present,
    reconcile_strict,
)
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_matches_sql(spark, folder):
    assert_same_rows(reconcile_strict(spark, data_dir(folder)), data_dir(folder), STRICT_CHANGELOG_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_main_present_matches_sql(spark, folder):
    assert_same_rows(reconcile_main_present(spark, data_dir(folder)), data_dir(folder), MAIN_PRESENT_CHANGELOG_SQL)
