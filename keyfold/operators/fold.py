"""The per-entity fold: apply each valid update in seq order to the entity's state.

State per entity is the five stored fields, each starting as "".  The main feed
overwrites both main fields together; satellite a, b and c overwrite
satellite_info1, 2 and 3.  Any value, "" included, overwrites; the producer
timestamp never decides, only arrival order (``seq``).

``fold`` gives every valid update with the state just before and just after
it.  It is one ordered scan per entity (see ``keyfold.operators.scan``): a
window carrying the last value of each stored field forward, with copies of an
update (equal seq) dropped inside the same window.  Emission gates are plain
column predicates on the result, so the same fold serves every policy.

``snapshot`` is the final state only; it needs no order-preserving window and
is a grouped ``max_by`` per field, which Spark combines map-side, so a hot
entity costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.text import gate_main_present, gate_strict, has_content
from keyfold.operators.scan import CHUNK, ScanPlan, ordered_scan, plan_scan, with_chunks
from keyfold.schema import CHANGELOG_COLUMNS, FEEDS, FIELD_DEFAULT, MAIN, STATE_FIELDS

KEY = "data_id"
ORDER = "seq"


def prev(field: str) -> str:
    """Name of the column holding a stored field's value just before an update."""
    return f"prev_{field}"


def fold(
    valid: DataFrame, hot_key_rows: int | None = None, order: tuple[str, ...] = (ORDER,)
) -> DataFrame:
    """Each distinct valid update with the state before and after it.

    Input: valid updates in the unified layout (copies allowed).  Output adds
    ``prev_<field>`` and overwrites the five stored fields with the state after
    the update; ``prev_seq`` is the previous update of the entity,
    ``prev_main_seq`` its last earlier main update.
    """
    folded, plan = fold_planned(valid, hot_key_rows, order)
    return folded.drop(CHUNK) if plan.chunked else folded


def fold_planned(
    valid: DataFrame, hot_key_rows: int | None = None, order: tuple[str, ...] = (ORDER,), plan: ScanPlan | None = None
) -> tuple[DataFrame, ScanPlan]:
    """``fold`` that keeps the chunk column and returns its scan plan, so that a
    further ordered scan over the result reuses the same partitioning and order
    (Spark then adds no exchange and no sort for it).

    ``order`` is the apply order (default: seq); rows equal in all order
    columns are copies of one update.  ``prev_seq`` and ``prev_main_seq`` refer
    to the first order column.  With ``plan``, ``valid`` has the chunk column of that plan already.
    """
    df = valid
    if plan is None:
        plan = plan_scan(valid, KEY, order, hot_key_rows)
        df = with_chunks(valid, plan)
    first = order[0]
    before = {f"_b_{f}": F.col(f) for f in STATE_FIELDS}
    before["prev_seq"] = F.col(first)
    before["prev_main_seq"] = F.when(F.col("feed") == F.lit(MAIN), F.col(first))
    ov = plan.order_value
    local = {"_copy": lambda w: F.coalesce(F.lag(ov).over(w) == ov, F.lit(False))}
    scanned = ordered_scan(df, plan, last_before=before, local=local).where(~F.col("_copy"))

    keep = [c for c in df.columns if c not in STATE_FIELDS]
    cols = [F.col(c) for c in keep]
    for f in STATE_FIELDS:
        cols.append(F.coalesce(F.col(f"_b_{f}"), F.lit(FIELD_DEFAULT)).alias(prev(f)))
    for f in STATE_FIELDS:
        cols.append(F.coalesce(F.col(f), F.col(f"_b_{f}"), F.lit(FIELD_DEFAULT)).alias(f))
    cols += [F.col("prev_seq"), F.col("prev_main_seq")]
    return scanned.select(*cols), plan


Gate = Callable[[], Column]


def strict_gate() -> Column:
    return gate_strict("feed", "main_info1", "main_info2")


def main_present_gate() -> Column:
    return gate_main_present("main_info1")


POLICIES: dict[str, Gate] = {"strict": strict_gate, "main_present": main_present_gate}


def changelog(folded: DataFrame, gate: Column) -> DataFrame:
    """Rows of the fold that the gate lets through, in the changelog layout."""
    return folded.where(gate).select(*CHANGELOG_COLUMNS)


def reconcile(
    valid: DataFrame,
    policy: str | Column = "strict",
    hot_key_rows: int | None = None,
    order: tuple[str, ...] = (ORDER,),
) -> DataFrame:
    """Changelog of valid updates under an emission policy ('strict', 'main_present' or a Column)."""
    gate = POLICIES[policy]() if isinstance(policy, str) else policy
    return changelog(fold(valid, hot_key_rows, order), gate)


def snapshot(valid: DataFrame) -> DataFrame:
    """Final state per entity: the five fields, last_seq and has_main."""
    aggs = []
    for f in FEEDS:
        pick = F.when(F.col("feed") == F.lit(f.name), F.col(ORDER))
        if len(f.targets) == 1:
            aggs.append(F.max_by(F.col(f.targets[0]), pick).alias(f.targets[0]))
        else:
            aggs.append(F.max_by(F.struct(*[F.col(t) for t in f.targets]), pick).alias(f"_{f.name}"))
    aggs += [
        F.max(ORDER).alias("last_seq"),
        F.max(F.col("feed") == F.lit(MAIN)).alias("has_main"),
        F.min(ORDER).alias("first_seq"),
        F.max("ts").alias("last_ts"),
    ]
    g = valid.groupBy(KEY).agg(*aggs)
    cols = [F.col(KEY)]
    for f in FEEDS:
        for t in f.targets:
            src = F.col(t) if len(f.targets) == 1 else F.col(f"_{f.name}.{t}")
            cols.append(F.coalesce(src, F.lit(FIELD_DEFAULT)).alias(t))
    cols += [F.col("last_seq"), F.col("has_main"), F.col("first_seq"), F.col("last_ts")]
    return g.select(*cols)


def gate_open(main_info1: str = "main_info1", main_info2: str = "main_info2") -> Column:
    """The strict gate of a stored state: both main fields have content."""
    return has_content(main_info1) & has_content(main_info2)


__all__ = [
    "CHUNK",
    "POLICIES",
    "changelog",
    "fold",
    "fold_planned",
    "gate_open",
    "prev",
    "reconcile",
    "snapshot",
]
