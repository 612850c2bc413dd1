"""Result-or-error wrapping and dead-letter texts.

A row either carries a value or an error with the input that caused it.  Rows
are checked with column expressions (no exceptions are thrown per row), split
into a good and a failed branch, and failures are rendered as a string key and
a text holding the error message and the failing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_null_error(columns: Sequence[str]) -> Column:
    """'null <column>' for the first null column in the given order, else null."""
    expr = F.lit(None).cast("string")
    for c in reversed(columns):
        expr = F.when(F.col(c).isNull(), F.lit(f"null {c}")).otherwise(expr)
    return expr


def wrap_result(value: Column, error: Column, failing_value: Column) -> Column:
    """One struct per row: the value when ``error`` is null, else the error and failing input."""
    return F.struct(
        F.when(error.isNull(), value).alias("value"),
        F.when(error.isNotNull(), F.struct(error.alias("message"), failing_value.alias("failing_value"))).alias(
            "error"
        ),
    )


def split_errors(df: DataFrame, result: str = "result") -> tuple[DataFrame, DataFrame]:
    """Send each row to exactly one branch: (successes, failures)."""
    ok = df.where(F.col(f"{result}.error").isNull())
    failed = df.where(F.col(f"{result}.error").isNotNull())
    return ok, failed


def unwrap_success(df: DataFrame, key: str = "key", result: str = "result") -> DataFrame:
    """Plain values of good rows, keeping the key."""
    return df.select(F.col(key), F.col(f"{result}.value").alias("value"))


def dead_letter_text(message: Column, failing_value: Column) -> Column:
    """Text of a dead letter: the error message and the failing value."""
    return F.concat(
        F.lit("StreamException{innerException="),
        F.coalesce(message, F.lit("null")),
        F.lit(", failingValue="),
        F.coalesce(failing_value, F.lit("null")),
        F.lit("}"),
    )


def format_dead_letter(key: Column, message: Column, failing_value: Column) -> list[Column]:
    """(key, value) string pair of a dead letter; a null key is kept as null."""
    return [key.cast("string").alias("key"), dead_letter_text(message, failing_value).alias("value")]
