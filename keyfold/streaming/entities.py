"""The entity fold as steps of a stream: published changes, entity records, late arrivals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.operators.fold import fold_planned
from keyfold.operators.scan import CHUNK, plan_scan, ordered_scan, with_chunks
from keyfold.schema import FEEDS, MAIN, STATE_FIELDS
from keyfold.streaming.steps import LATE, Fold

# Feed of the rows that bring a stored record into a step, and their place in the order: before all others.
STORED = "stored"
FIRST = {"bigint": f"{-(1 << 62)}L", "timestamp": "timestamp '0001-01-01 00:00:00'"}
NEWEST = {f.name: f"newest_{f.name}" for f in FEEDS}
RECORD_COLUMNS = ("data_id", *STATE_FIELDS, "has_main", "last_seq", "skip_to", *NEWEST.values())


def saved_records(prior: DataFrame) -> DataFrame:
    """A saved snapshot as entity records; updates up to its ``last_seq`` are skipped."""
    given = {"has_main": F.lit(True), "last_seq": F.col("last_seq"), "skip_to": F.col("last_seq")}
    given |= {n: F.lit(None).cast("long") for n in NEWEST.values()}
    return prior.select("data_id", *[F.coalesce(f, F.lit("")).alias(f) for f in STATE_FIELDS], *[c.alias(n) for n, c in given.items()])


def entity_fold(
    result: Callable[[DataFrame, int, Sequence[str]], DataFrame], order: tuple[str, ...] = ("seq",), resumed: bool = False
) -> Fold:
    """Fold updates into one record per entity.

    ``result`` gets the updates with the state before and after each, as ``fold`` gives them, and ``is_new`` for
    the first one of an entity.  With ``resumed``, stored records can say up to which ``seq`` updates are skipped.
    An update that a newer one of its feed has overtaken leaves the newer values as they are.
    """

    def apply(ready: DataFrame, stored: DataFrame | None, late: bool) -> DataFrame:
        seq = F.col("seq") if "seq" in ready.columns else F.lit(None).cast("long")
        plan = plan_scan(ready, "data_id", order)
        rows = with_chunks(ready, plan)
        columns = rows.columns
        if stored is not None and (late or resumed):
            known = stored.select("data_id", "skip_to", *NEWEST.values())
            if plan.chunked:
                # Every chunk of a hot entity gets the record, so no task has to take all its updates.
                hot, every = F.col("data_id").isin(list(plan.hot_keys)), F.sequence(F.lit(1), F.lit(plan.chunks + 1))
                known = known.withColumn(CHUNK, F.explode(F.when(hot, every).otherwise(F.array(F.lit(0)))))
            # Hashing the records, one per entity, spares sorting the updates for the join.
            rows = rows.join(known.hint("shuffle_hash"), plan.partition_cols, "left")
            rows = rows.where(F.col("skip_to").isNull() | (seq > F.col("skip_to")))
            newest = F.coalesce(*[F.when(F.col("feed") == f, F.col(c)) for f, c in NEWEST.items()])
            overtaken = F.col(LATE) & F.coalesce(seq < newest, F.lit(False))
            rows = rows.withColumns({f: F.when(~overtaken, F.col(f)) for f in STATE_FIELDS})
        own = {"has_main": F.col("feed") == MAIN, "last_seq": seq, "skip_to": F.lit(None).cast("long")}
        own |= {c: F.when(F.col("feed") == f, seq) for f, c in NEWEST.items()}
        rows = rows.select(*columns, *[c.alias(n) for n, c in own.items()])
        if stored is not None:
            place = F.expr(FIRST[rows.schema[order[0]].dataType.simpleString()])
            first = stored.withColumns({"feed": F.lit(STORED), order[0]: place})
            rows = rows.unionByName(with_chunks(first, plan), allowMissingColumns=True)
        folded, _ = fold_planned(rows, order=order, plan=plan)
        return folded.drop(CHUNK).withColumn("is_new", F.col("prev_seq").isNull())

    def records(rows: DataFrame) -> DataFrame:
        at = F.struct(*order)
        after = F.max_by(F.struct(*STATE_FIELDS), at).alias("after")
        kept = [F.max(c).alias(c) for c in RECORD_COLUMNS if c not in ("data_id", *STATE_FIELDS)]
        return rows.groupBy("data_id").agg(after, *kept).select("data_id", "after.*", *[c for c in RECORD_COLUMNS if c not in ("data_id", *STATE_FIELDS)])

    def published(rows: DataFrame, number: int, earlier: Sequence[str]) -> DataFrame:
        return result(rows.where(F.col("feed") != STORED), number, earlier)

    return Fold(("data_id",), apply, records, published)


def lateness_fold() -> Fold:
    """Find updates whose event time is behind that of an earlier one of their entity and feed."""
    both, before_all = "_feed_and_id", F.expr(FIRST["bigint"])

    def apply(ready: DataFrame, stored: DataFrame | None, late: bool) -> DataFrame:
        rows = ready.select("seq", "feed", "data_id", "ts")
        if stored is not None:
            rows = rows.unionByName(stored.withColumn("seq", before_all))
        rows = rows.withColumn(both, F.to_json(F.struct("feed", "data_id")))
        plan = plan_scan(rows, both, "seq")
        copy = {"_copy": lambda w: F.coalesce(F.lag("seq").over(w) == F.col("seq"), F.lit(False))}
        scanned = ordered_scan(with_chunks(rows, plan), plan, max_before={"prior_max_ts": F.col("ts")}, local=copy)
        return scanned.where("NOT _copy").drop("_copy", both, CHUNK)

    def records(rows: DataFrame) -> DataFrame:
        return rows.groupBy("feed", "data_id").agg(F.max("ts").alias("ts"))

    def result(rows: DataFrame, number: int, earlier: Sequence[str]) -> DataFrame:
        lag = (F.unix_micros("prior_max_ts") - F.unix_micros("ts")) / F.lit(1_000_000.0)
        late = rows.where((F.col("seq") > before_all) & (F.col("ts") < F.col("prior_max_ts")))
        return late.select("seq", "data_id", "feed", "ts", "prior_max_ts", lag.cast("double").alias("lag_seconds"))

    return Fold(("feed", "data_id"), apply, records, result)
