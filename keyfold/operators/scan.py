"""Per-key ordered scans whose tasks stay bounded when one key is hot.

A scan carries values along each key's rows in order: "the last non-null value
before this row" or "the first non-null value after it".  Written as a window
partitioned by key, a key holding a third of all rows would land in one task.

``plan_scan`` finds the keys with more than ``hot_key_rows`` rows: candidates
from a grouped count over a Bernoulli sample, then an exact count of the
candidates only (both combined map-side).  There can be at most
``rows / hot_key_rows`` hot keys, so the list is bounded.  Rows of hot keys
are cut into chunks at global quantiles of the order column, so every
(key, chunk) window group holds at most about ``hot_key_rows`` rows; other
keys keep one group each.  The scan
then runs as a window over (key, chunk) groups, and the value each chunk
inherits from the chunks before (or after) it comes from a per-chunk summary
of the hot rows only, scanned once more over chunks and joined back.  That
summary has at most (hot keys x chunks) rows, which is checked before it is
broadcast.

Scan plans are remembered per input (Spark's canonical plan hash) for the
session, so repeated jobs over the same tables run the detection once.
"""

from __future__ import annotations

import math
from collections import OrderedDict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one key may bring to one window task before it is cut into chunks; the
# session setting HOT_KEY_ROWS_CONF overrides it.
DEFAULT_HOT_KEY_ROWS = 250_000
HOT_KEY_ROWS_CONF = "keyfold.scan.hotKeyRows"

# Expected sampled rows of a key at the threshold when looking for hot keys.
SAMPLED_ROWS_AT_THRESHOLD = 2_000

# Largest per-chunk summary (rows) that is broadcast to the scan; above it the
# summary is joined with a shuffle.
BROADCAST_SUMMARY_ROWS = 200_000

CHUNK = "_chunk"

# Scan plans by (application, canonical plan hash, key, order, threshold).  A
# plan only decides how rows are grouped into window tasks, never the result,
# so an out-of-date entry costs balance, not correctness.
_PLANS: OrderedDict = OrderedDict()
_PLANS_KEPT = 64


@dataclass(frozen=True)
class ScanPlan:
    """How rows of each key are grouped for an ordered scan."""

    key: str
    order: tuple[str, ...]
    hot_keys: tuple = ()
    chunks: int = 1
    splits: tuple = field(default=())

    @property
    def chunked(self) -> bool:
        return bool(self.hot_keys) and self.chunks > 1

    @property
    def partition_cols(self) -> list[str]:
        return [self.key, CHUNK] if self.chunked else [self.key]

    def summary_rows_bound(self) -> int:
        return len(self.hot_keys) * self.chunks

    @property
    def order_value(self) -> Column:
        """The order as one comparable value (a struct when it has several columns)."""
        if len(self.order) == 1:
            return F.col(self.order[0])
        return F.struct(*[F.col(c) for c in self.order])


def hot_key_rows_setting(df: DataFrame) -> int:
    """The hot-key threshold from the session (``keyfold.scan.hotKeyRows``) or the default."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))


def plan_scan(
    df: DataFrame, key: str, order: str | tuple[str, ...], hot_key_rows: int | None = None
) -> ScanPlan:
    """Find hot keys and, if there are any, the order values that cut them into chunks.

    ``order`` is one column or several (compared left to right); chunks are cut
    on the first one, which must be numeric or a timestamp.
    """
    order = (order,) if isinstance(order, str) else tuple(order)
    if hot_key_rows is None:
        hot_key_rows = hot_key_rows_setting(df)
    cache_key = (df.sparkSession.sparkContext.applicationId, df.semanticHash(), key, order, hot_key_rows)
    if cache_key in _PLANS:
        _PLANS.move_to_end(cache_key)
        return _PLANS[cache_key]
    plan = _find_hot_keys(df, key, order, hot_key_rows)
    _PLANS[cache_key] = plan
    while len(_PLANS) > _PLANS_KEPT:
        _PLANS.popitem(last=False)
    return plan


def _find_hot_keys(df: DataFrame, key: str, order: tuple[str, ...], hot_key_rows: int) -> ScanPlan:
    keyed = df.where(F.col(key).isNotNull())
    fraction = min(1.0, SAMPLED_ROWS_AT_THRESHOLD / hot_key_rows)
    if fraction < 1.0:
        # Candidates from a Bernoulli sample: a key at the threshold expects
        # SAMPLED_ROWS_AT_THRESHOLD sampled rows, so one far above it is never
        # missed, and the shuffle carries a fraction of the distinct keys.  At
        # most 2 / (fraction * hot_key_rows) of the sample's rows can qualify.
        sampled = keyed.select(key).sample(fraction=fraction, seed=17).groupBy(key).count()
        floor = fraction * hot_key_rows / 2
        candidates = [r[0] for r in sampled.where(F.col("count") >= floor).select(key).collect()]
        if not candidates:
            return ScanPlan(key, order)
        keyed = keyed.where(F.col(key).isin(candidates))
    counts = keyed.groupBy(key).count().where(F.col("count") > hot_key_rows)
    # At most rows / hot_key_rows keys can pass the filter.
    hot = counts.collect()
    if not hot:
        return ScanPlan(key, order)
    hot_keys = tuple(r[0] for r in hot)
    hot_rows = sum(r[1] for r in hot)
    chunks = max(2, math.ceil(hot_rows / hot_key_rows))
    probs = [i / chunks for i in range(1, chunks)]
    rel_err = 1.0 / (4 * chunks)
    first = "_order_d"
    q = (
        df.where(F.col(key).isin(list(hot_keys)))
        .select(_as_double(F.col(order[0])).alias(first))
        .approxQuantile(first, probs, rel_err)
    )
    splits = tuple(sorted(set(q)))
    return ScanPlan(key, order, hot_keys, len(splits) + 1, splits)


def _as_double(c: Column) -> Column:
    """A monotone numeric view of an order column (timestamps become epoch seconds)."""
    return c.cast("double")


def with_chunks(df: DataFrame, plan: ScanPlan) -> DataFrame:
    """Add the chunk column: 0 for ordinary keys, 1.. for the seq ranges of hot keys."""
    if not plan.chunked:
        return df
    from pyspark.ml.feature import Bucketizer

    tmp = "_order_d"
    bucketizer = Bucketizer(
        splits=[-math.inf, *plan.splits, math.inf], inputCol=tmp, outputCol="_bucket", handleInvalid="keep"
    )
    out = bucketizer.transform(df.withColumn(tmp, _as_double(F.col(plan.order[0]))))
    chunk = F.when(F.col(plan.key).isin(list(plan.hot_keys)), F.col("_bucket").cast("int") + 1).otherwise(F.lit(0))
    return out.withColumn(CHUNK, chunk).drop(tmp, "_bucket")


def ordered_scan(
    df: DataFrame,
    plan: ScanPlan,
    last_before: Mapping[str, Column] | None = None,
    last_upto: Mapping[str, Column] | None = None,
    next_after: Mapping[str, Column] | None = None,
    local: Mapping[str, Callable[[Window], Column]] | None = None,
    max_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add scan columns to ``df`` (which must carry the plan's chunk column).

    ``last_before``: per name, the last non-null value of the expression on an
    earlier row of the key; ``last_upto`` also looks at the row itself;
    ``next_after``: the first non-null value on a later row.  ``local`` maps
    names to functions of the (key, chunk) window spec for functions that only
    need neighbouring rows of equal order, such as spotting copies.
    ``max_before``: the largest value of the expression on earlier rows.
    """
    last_before = dict(last_before or {})
    last_upto = dict(last_upto or {})
    next_after = dict(next_after or {})
    local = dict(local or {})
    max_before = dict(max_before or {})

    w = Window.partitionBy(*plan.partition_cols).orderBy(*plan.order)
    w_before = w.rowsBetween(Window.unboundedPreceding, -1)
    w_upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    cols = [F.col(c) for c in df.columns]
    cols += [F.last(e, ignorenulls=True).over(w_before).alias(n) for n, e in last_before.items()]
    cols += [F.last(e, ignorenulls=True).over(w_upto).alias(n) for n, e in last_upto.items()]
    cols += [F.max(e).over(w_before).alias(n) for n, e in max_before.items()]
    cols += [fn(w).alias(n) for n, fn in local.items()]
    # Linear in the group size and in the same order, so rows are sorted once (a frame
    # ending at UNBOUNDED FOLLOWING is recomputed per row).
    cols += [F.expr(f"lead(`_next_{n}`) ignore nulls").over(w).alias(n) for n in next_after]
    out = df.select("*", *[e.alias(f"_next_{n}") for n, e in next_after.items()]).select(*cols)
    if not plan.chunked:
        return out

    # Per hot (key, chunk): the last / first non-null value of each expression.
    backward = {**last_before, **last_upto}
    aggs = [
        F.max_by(e, F.when(e.isNotNull(), plan.order_value)).alias(f"_s_{n}") for n, e in backward.items()
    ] + [F.min_by(e, F.when(e.isNotNull(), plan.order_value)).alias(f"_s_{n}") for n, e in next_after.items()]
    aggs += [F.max(e).alias(f"_s_{n}") for n, e in max_before.items()]
    if not aggs:
        return out
    # Hot rows only; the key filter reaches the scan as an IN filter.
    summary = df.where(F.col(plan.key).isin(list(plan.hot_keys))).groupBy(plan.key, CHUNK).agg(*aggs)
    wc = Window.partitionBy(plan.key).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    wc_rev = Window.partitionBy(plan.key).orderBy(F.col(CHUNK).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(
        plan.key,
        CHUNK,
        *[F.last(f"_s_{n}", ignorenulls=True).over(wc).alias(f"_in_{n}") for n in backward],
        *[F.last(f"_s_{n}", ignorenulls=True).over(wc_rev).alias(f"_in_{n}") for n in next_after],
        *[F.max(f"_s_{n}").over(wc).alias(f"_in_{n}") for n in max_before],
    )
    if plan.summary_rows_bound() <= BROADCAST_SUMMARY_ROWS:
        carried = F.broadcast(carried)
    joined = out.join(carried, [plan.key, CHUNK], "left")
    final = [F.col(c) for c in df.columns]
    for n in [*last_before, *last_upto, *next_after]:
        final.append(F.coalesce(F.col(n), F.col(f"_in_{n}")).alias(n))
    for n in max_before:
        final.append(F.greatest(F.col(n), F.col(f"_in_{n}")).alias(n))
    final += [F.col(n) for n in local]
    return joined.select(*final)


def scan(
    df: DataFrame,
    key: str,
    order: str,
    hot_key_rows: int | None = None,
    **exprs,
) -> DataFrame:
    """Plan and run one ordered scan; the chunk column is dropped from the result."""
    plan = plan_scan(df, key, order, hot_key_rows)
    out = ordered_scan(with_chunks(df, plan), plan, **exprs)
    return out.drop(CHUNK) if plan.chunked else out
