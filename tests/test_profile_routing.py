import pytest
from pyspark.sql import functions as F

from keyfold.plans import profile, routing
from tests.conftest import assert_same_rows, data_dir, duck_rows

CASES = [
    (profile.updates_per_id, profile.UPDATES_PER_ID_SQL),
    (profile.top_ids_by_updates, profile.TOP_IDS_BY_UPDATES_SQL),
    (profile.feed_volume_hourly, profile.FEED_VOLUME_HOURLY_SQL),
    (profile.exact_copy_rows, profile.EXACT_COPY_ROWS_SQL),
    (profile.out_of_order_updates, profile.OUT_OF_ORDER_UPDATES_SQL),
    (profile.id_variant_groups, profile.ID_VARIANT_GROUPS_SQL),
    (profile.shared_transport_keys, profile.SHARED_TRANSPORT_KEYS_SQL),
    (profile.replayed_updates, profile.REPLAYED_UPDATES_SQL),
    (profile.empty_field_profile, profile.EMPTY_FIELD_PROFILE_SQL),
    (routing.split_valid_invalid, routing.SPLIT_VALID_INVALID_SQL),
    (routing.rekey_by_data_id, routing.REKEY_BY_DATA_ID_SQL),
    (routing.unified_updates, routing.UNIFIED_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, job, sql, folder):
    assert_same_rows(job(spark, data_dir(folder)), data_dir(folder), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dead_letters(spark, folder):
    df = routing.reconcile_dead_letters(spark, data_dir(folder))
    assert_same_rows(df.select("seq", "feed", "key", "reason"), data_dir(folder), routing.DEAD_LETTER_KEYS_SQL)
    bad = df.where(
        ~F.col("value").startswith(F.concat(F.lit("StreamException{innerException="), F.col("reason"), F.lit(", failingValue=")))
    )
    assert bad.count() == 0


def test_split_counts_add_up(spark):
    folder = data_dir("odd")
    split = routing.split_valid_invalid(spark, folder)
    total = duck_rows(folder, "SELECT (SELECT count(*) FROM main_data) + (SELECT count(*) FROM satellite_a) + "
                              "(SELECT count(*) FROM satellite_b) + (SELECT count(*) FROM satellite_c)")[0][0]
    assert split.count() == total


def test_buckets_hold_whole_entities(spark):
    df = routing.bucket_updates_by_id(spark, data_dir("odd"))
    per_id = df.groupBy("data_id").agg(F.countDistinct("bucket").alias("n"), F.min("bucket").alias("lo"), F.max("bucket").alias("hi"))
    assert per_id.where((F.col("n") != 1) | (F.col("lo") < 0) | (F.col("hi") > 63)).count() == 0
