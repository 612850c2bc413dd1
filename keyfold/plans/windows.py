"""Reconciliation within sliding windows of event time.

Every update closes a window that reaches two hours back from its event time.  The window's record
holds the newest value of each part in it and is published once it has main data.  There
is no grace period: an update that arrives when its entity has already seen an event time more than two hours
later is dropped, as every window that it belongs to has closed.

Values are carried forward in event-time order with the time they are from, so each row costs
the same however many updates a window holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.fold import main_present_gate
from keyfold.operators.scan import CHUNK, ordered_scan, plan_scan, with_chunks
from keyfold.plans.inputs import load_valid
from keyfold.schema import FIELD_DEFAULT, STATE_FIELDS

WINDOW = "2 hours"


def reconcile_windows(valid: DataFrame, window: str = WINDOW) -> DataFrame:
    """The combined record of the window that each valid update closes."""
    length = F.expr(f"INTERVAL {window}")
    plan = plan_scan(valid, "data_id", "seq")
    arrived = ordered_scan(
        with_chunks(valid, plan),
        plan,
        max_before={"_newest": F.col("ts")},
        local={"_copy": lambda w: F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False))},
    )
    on_time = F.col("_newest").isNull() | (F.col("_newest") <= F.col("ts") + length)
    kept = arrived.where(~F.col("_copy") & on_time).drop("_copy", "_newest", CHUNK)
    by_time = plan_scan(valid, "data_id", ("ts", "seq"))
    parts = {f"_{t}": F.when(F.col(t).isNotNull(), F.struct("ts", F.col(t).alias("value"))) for t in STATE_FIELDS}
    scanned = ordered_scan(with_chunks(kept, by_time), by_time, last_upto=parts)
    start = F.col("ts") - length
    inside = [F.when(F.col(f"_{t}.ts") >= start, F.col(f"_{t}.value")) for t in STATE_FIELDS]
    found = scanned.select(
        "seq",
        "data_id",
        "feed",
        start.alias("window_start"),
        F.col("ts").alias("window_end"),
        *[F.coalesce(v, F.lit(FIELD_DEFAULT)).alias(t) for v, t in zip(inside, STATE_FIELDS)],
    )
    return found.where(main_present_gate())


def sliding_window_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined records per entity over the two hours up to each update, with no grace for late ones."""
    return reconcile_windows(load_valid(spark, data_dir))
