"""Exact order statistics without gathering a column in one task or on the driver.

The value of a given rank is found by counting: each pass groups the values by their
leading bits, at most about a thousand groups, and keeps the group that holds the rank.  Ten
bits are settled per pass, so a 64-bit column takes seven passes at most, however skewed
or widely spaced its values are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.config import ensure_checkpoint_dir

GROUP_BITS = 10


def value_of_rank(df: DataFrame, column: str, rank: int) -> int | None:
    """The value at 0-based ``rank`` in ascending order of an integer column, nulls left out; null past the end."""
    inside = df.select(F.col(column).cast("long").alias("v")).where(F.col("v").isNotNull())
    low, high = inside.agg(F.min("v"), F.max("v")).first()
    if low is None:
        return None
    found, bits = low, (high - low).bit_length()
    while bits > 0:
        bits = max(0, bits - GROUP_BITS)
        group = F.shiftright("v", bits)
        for found, n in sorted(inside.groupBy(group).count().collect()):
            if rank < n:
                break
            rank -= n
        else:
            return None
        inside = inside.where(group == F.lit(found))
    return found


def lower_median(df: DataFrame, column: str) -> int | None:
    """The lower median of the non-null values of an integer column.

    The selection reads the values several times; they are written once
    to the checkpoint folder so that whatever produced them (a de-duplicating
    shuffle, say) runs once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = df.select(column).where(F.col(column).isNotNull()).checkpoint(eager=True)
    total = df.count()
    return value_of_rank(df, column, (total - 1) // 2) if total else None
