import os
import tempfile

from keyfold import sinks
from keyfold.plans import changelog, prior, routing, state
from keyfold.operators.fold import reconcile
from keyfold.schema import FEEDS
from keyfold.streaming.tables import latest_version, read_upserted
from tests.conftest import data_dir, spark_rows


def test_outputs_round_trip(spark):
    folder = data_dir("odd")
    out = tempfile.mkdtemp(prefix="keyfold-sinks-")
    sinks.run_reconcile(spark, folder, out)
    assert spark_rows(spark.read.parquet(os.path.join(out, "changelog"))) == spark_rows(changelog.reconcile_strict(spark, folder))
    dead = spark.read.parquet(os.path.join(out, "dead_letters"))
    assert dead.count() == routing.reconcile_dead_letters(spark, folder).count()

    sinks.run_split(spark, folder, out)
    split = sinks.read_table(spark, os.path.join(out, "split"))
    assert split.count() == routing.split_valid_invalid(spark, folder).count()
    assert {str(v).lower() for v in split.select("ok").distinct().toPandas()["ok"]} == {"true", "false"}

    sinks.run_expiry(spark, folder, out)
    sinks.run_expiry(spark, folder, out)
    versions = [d for d in os.listdir(os.path.join(out, "state")) if d.startswith("version=")]
    assert len(versions) == 2
    kept = spark.read.parquet(os.path.join(latest_version(spark, os.path.join(out, "state")), "expired=false"))
    assert kept.count() == state.expire_idle_state(spark, folder).where("NOT expired").count()


def test_merge_into_table_is_an_upsert(spark):
    folder = data_dir("odd")
    table = os.path.join(tempfile.mkdtemp(prefix="keyfold-merge-"), "snapshot")
    want = spark_rows(prior.merge_into_prior_state(spark, folder))
    sinks.run_merge(spark, folder, table)
    sinks.run_merge(spark, folder, table)
    got = read_upserted(spark, table, "last_seq").select(*prior.merge_into_prior_state(spark, folder).columns)
    assert spark_rows(got) == want


def test_bucketed_table(spark):
    folder = data_dir("sf0.001")
    path = os.path.join(tempfile.mkdtemp(prefix="keyfold-buckets-"), "t")
    sinks.run_bucketed_updates(spark, folder, "keyfold_bucketed_updates", path)
    t = spark.table("keyfold_bucketed_updates")
    assert t.count() == routing.bucket_updates_by_id(spark, folder).count()
    whole = " OR ".join(f"(feed = '{f.name}' AND {' AND '.join(x + ' IS NOT NULL' for x in f.targets)})" for f in FEEDS)
    assert spark_rows(reconcile(t.where(whole).drop("bucket"))) == spark_rows(changelog.reconcile_strict(spark, folder))
