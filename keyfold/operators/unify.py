"""Map the feeds onto the combined record layout as one stream of tagged updates.

After the union, a null stored field means "another feed's field"; the feed
tag, not nullness, tells which fields an update carries.  Validity is checked
per feed: the entity id and every payload field of the feed must be non-null.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyfold.functions.errors import dead_letter_text, first_null_error
from keyfold.schema import FEEDS, STATE_FIELDS, UNIFIED_COLUMNS, Feed


def is_valid(feed: Feed) -> Column:
    """True when the row's id and every payload field of its feed are non-null."""
    cond = F.col("data_id").isNotNull()
    for c in feed.payload_columns:
        cond = cond & F.col(c).isNotNull()
    return cond


def feed_error(feed: Feed) -> Column:
    """Why a row of ``feed`` is invalid: 'null data_id' or 'null <payload column>'; null when valid."""
    return first_null_error(["data_id", *feed.payload_columns])


def row_text(feed: Feed) -> Column:
    """Text form of a feed row, used as the failing value of a dead letter."""
    return F.to_json(F.struct(*[F.col(c) for c in feed.schema().fieldNames()]))


def tag_feed(df: DataFrame, feed: Feed, with_error: bool = True, with_row_text: bool = False) -> DataFrame:
    """One feed's rows in the unified layout, tagged with the feed name."""
    cols = [
        F.col("seq"),
        F.lit(feed.name).alias("feed"),
        F.col("data_id"),
        F.col("key"),
        F.col("ts"),
    ]
    mapping = dict((dst, src) for src, dst in feed.payload)
    for field in STATE_FIELDS:
        src = mapping.get(field)
        cols.append((F.col(src) if src else F.lit(None).cast("string")).alias(field))
    cols.append(F.col("headers"))
    if with_error:
        cols.append(feed_error(feed).alias("error"))
    if with_row_text:
        cols.append(row_text(feed).alias("row_text"))
    return df.select(*cols)


def unify(
    feeds: Mapping[str, DataFrame], with_error: bool = True, with_row_text: bool = False
) -> DataFrame:
    """Union of all feeds in the unified layout (copies kept; see ``dedupe_seq``)."""
    parts = [tag_feed(feeds[f.name], f, with_error, with_row_text) for f in FEEDS if f.name in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def copartition(df: DataFrame, key: str = "data_id") -> DataFrame:
    """Bring all rows of an entity into one partition (hash exchange on the key).

    The fold and the snapshot get this exchange from Spark on their own; use it
    only to lay out data for later per-entity work.
    """
    return df.repartition(key)


def valid_updates(unified: DataFrame) -> DataFrame:
    """Rows that may change state: non-null id and payload."""
    return unified.where(F.col("error").isNull()).drop("error")


def unify_valid(feeds: Mapping[str, DataFrame], on_invalid: str = "route") -> DataFrame:
    """Valid rows of all feeds (copies kept) in the unified layout.

    ``on_invalid="route"`` leaves invalid rows out (``dead_letters`` lists
    them); ``"fail"`` stops the job at the first invalid row instead.  The
    validity test is applied per feed before the union, as plain IS NOT NULL
    conjunctions that reach the parquet scan.
    """
    if on_invalid not in ("route", "fail"):
        raise ValueError("on_invalid must be 'route' or 'fail'")
    parts = []
    for f in FEEDS:
        if f.name not in feeds:
            continue
        df = feeds[f.name]
        if on_invalid == "fail":
            err = feed_error(f)
            check = F.when(err.isNotNull(), F.raise_error(F.concat(F.lit(f"invalid {f.name} update: "), err)))
            df = df.where(check.isNull())
        else:
            df = df.where(is_valid(f))
        parts.append(tag_feed(df, f, with_error=False))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_seq(df: DataFrame) -> DataFrame:
    """Rows with equal seq are copies of one update: keep one.

    The exchange is on ``seq``, which has at most a few rows per value, so it
    cannot skew.
    """
    return df.dropDuplicates(["seq"])


def unified_updates(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct seq, valid or not, in the unified layout."""
    return dedupe_seq(unify(feeds, with_error=False)).select(*UNIFIED_COLUMNS)


def dead_letters(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every rejected update once: seq, feed, transport key, reason and error text."""
    parts = []
    for f in FEEDS:
        if f.name not in feeds:
            continue
        df = feeds[f.name]
        err = feed_error(f)
        parts.append(
            df.where(err.isNotNull()).select(
                F.col("seq"),
                F.lit(f.name).alias("feed"),
                F.col("key"),
                err.alias("reason"),
                dead_letter_text(err, row_text(f)).alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.dropDuplicates(["seq"])


def split_valid_invalid(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every feed row (copies included) tagged ok or failed, with error and failing value."""
    parts = []
    for f in FEEDS:
        if f.name not in feeds:
            continue
        err = feed_error(f)
        parts.append(
            feeds[f.name].select(
                F.col("seq"),
                F.lit(f.name).alias("feed"),
                err.isNull().alias("ok"),
                err.alias("error"),
                F.when(err.isNotNull(), F.col("data_id")).alias("failing_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rekey(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Every feed row re-keyed by its payload id, keeping the transport key."""
    parts = []
    for f in FEEDS:
        if f.name not in feeds:
            continue
        parts.append(
            feeds[f.name].select(
                F.col("seq"),
                F.lit(f.name).alias("feed"),
                F.col("key").alias("transport_key"),
                F.col("data_id").alias("key"),
                (~F.col("key").eqNullSafe(F.col("data_id"))).alias("key_changed"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
