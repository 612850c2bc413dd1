"""Writers for the jobs' outputs: appended changelogs, replaced snapshots,
two-way splits, bucketed tables and upserts by entity id.

A table that is "replaced" gets a new ``version=<n>`` folder under its path
and readers take the newest committed one (``read_table``); nothing under a
caller's path is deleted.  Where a job has two outputs (good rows and
failures, kept and purged state) they are written in one pass as two
partition folders of one version, so the input is read once.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ensure_checkpoint_dir
from keyfold.operators.unify import dead_letters
from keyfold.plans import changelog, corrections, history, prior, repairs, routing, state, wire
from keyfold.plans.inputs import load_valid
from keyfold.sources.feeds import read_feeds, read_wire_records
from keyfold.streaming.tables import latest_version, upsert_by_id


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def new_version(path: str) -> str:
    """A new version folder under a table path (milliseconds since the epoch)."""
    return os.path.join(path, f"version={int(time.time() * 1000):015d}")


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the table's new current version; returns its folder."""
    out = new_version(path)
    df.write.mode("errorifexists").parquet(out)
    return out


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a table written by ``replace_table``."""
    latest = latest_version(spark, path)
    if latest is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(latest)


def write_two_way(df: DataFrame, path: str, flag: str) -> str:
    """Write a new version with rows in ``<flag>=true`` and ``<flag>=false`` folders, in one pass."""
    out = new_version(path)
    df.write.mode("errorifexists").partitionBy(flag).parquet(out)
    return out


def run_reconcile(spark: SparkSession, data_dir: str, out_dir: str, policy: str = "strict") -> None:
    """Append the changelog to ``<out>/changelog`` and dead letters to ``<out>/dead_letters``."""
    job = changelog.reconcile_strict if policy == "strict" else changelog.reconcile_main_present
    append_table(job(spark, data_dir), os.path.join(out_dir, "changelog"))
    append_table(dead_letters(read_feeds(spark, data_dir)), os.path.join(out_dir, "dead_letters"))


def run_resume(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append the changelog continued from the saved snapshot."""
    append_table(prior.resume_from_prior_state(spark, data_dir), os.path.join(out_dir, "changelog"))


def run_snapshot(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replace the snapshot table with the current state."""
    replace_table(state.snapshot_state(spark, data_dir), os.path.join(out_dir, "snapshot"))


def run_merge(spark: SparkSession, data_dir: str, table: str) -> None:
    """Merge the new state into a snapshot table by data_id (update or insert)."""
    upsert_by_id(prior.merge_into_prior_state(spark, data_dir), table, "last_seq")


def run_split(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Valid rows and failures as two outputs: ``ok=true`` and ``ok=false``."""
    write_two_way(routing.split_valid_invalid(spark, data_dir), os.path.join(out_dir, "split"), "ok")


def run_expiry(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Kept state (``expired=false``) and purged ids (``expired=true``) as two outputs."""
    write_two_way(state.expire_idle_state(spark, data_dir), os.path.join(out_dir, "state"), "expired")


def run_history(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    replace_table(history.state_history_scd2(spark, data_dir), os.path.join(out_dir, "history"))


def run_bucketed_updates(
    spark: SparkSession, data_dir: str, table: str, path: str, buckets: int = routing.BUCKETS
) -> None:
    """Write all updates with an id as a table bucketed by data_id, in seq order within each bucket.

    A new folder each time: replacing the table's definition leaves the files of earlier versions where they are.
    """
    routing.write_buckets(routing.unified_updates(spark, data_dir), table, new_version(path), buckets)


def run_wire_reconcile(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append the strict changelog of the raw topic records, and the records that do not decode."""
    append_table(wire.wire_reconcile_strict(spark, data_dir), os.path.join(out_dir, "changelog"))
    append_table(wire.wire_dead_letters(spark, data_dir), os.path.join(out_dir, "dead_letters"))


def run_corrections(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Replace the tables of rebuilt stale records and of merged split entities."""
    replace_table(corrections.repair_stale_records(spark, data_dir), os.path.join(out_dir, "repaired"))
    replace_table(corrections.merge_split_entities(spark, data_dir), os.path.join(out_dir, "merged"))


def repair_changelog_table(spark: SparkSession, data_dir: str, table: str, late: DataFrame) -> None:
    """Write a new version of a published changelog table with the corrections that ``late`` updates need."""
    published = read_table(spark, table)
    fixes = repairs.changelog_corrections(published, load_valid(spark, data_dir), late)
    replace_table(repairs.corrected(published, fixes), table)


def run_redrive(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Append records with a mended schema id to ``repaired=true/topic=<topic>``, and the others that do not decode,
    as they came, to ``repaired=false``."""
    rows = repairs.redriven_records(read_wire_records(spark, data_dir), wire.load_registry(spark, data_dir))
    rows = rows.withColumn("value", F.coalesce("value", "given")).drop("given")
    rows.write.mode("append").partitionBy("repaired", "topic").parquet(os.path.join(out_dir, "redriven"))


def run_scores(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Typed scores and failures as two outputs: ``ok=true`` and ``ok=false``."""
    write_two_way(corrections.typed_scores(spark, data_dir), os.path.join(out_dir, "scores"), "ok")


def run_encode(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write framed changelog records (key, value, headers) to a folder."""
    append_table(wire.encode_changelog_avro(spark, data_dir), os.path.join(out_dir, "records"))


def run_wire_decode(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """One typed table per feed and a dead-letter table from the raw topic records."""
    ensure_checkpoint_dir(spark)
    registry = wire.load_registry(spark, data_dir)
    # Decode once; both outputs read the checkpointed result.
    rows = wire.decode(read_wire_records(spark, data_dir), registry).checkpoint()
    ok = wire.decoded_rows(rows)
    ok.write.mode("append").partitionBy("feed").parquet(os.path.join(out_dir, "updates"))
    append_table(wire.dead_letter_rows(rows), os.path.join(out_dir, "dead_letters"))
