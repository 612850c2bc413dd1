"""Mend what has gone out wrongly: a published changelog after late updates, and records with a wrong schema id."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.functions.codec import UNKNOWN_SCHEMA, decoded, frame_header
from keyfold.operators.fold import POLICIES, fold
from keyfold.plans.wire import decode
from keyfold.schema import CHANGELOG_COLUMNS, STATE_FIELDS

ACTIONS = ("insert", "delete", "replace")
# Groups of entity ids by hash; those with a late update go to every task.
ID_GROUPS = 1 << 22


def _of_entities(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of the entities in ``touched``, with its columns.

    Most others are dropped by the hash of their id before anything is shuffled.
    """
    group = F.pmod(F.xxhash64("data_id"), F.lit(ID_GROUPS))
    groups = F.broadcast(touched.select(group.alias("_group")).distinct())
    return rows.join(groups, group == F.col("_group"), "left_semi").join(touched, "data_id")


def changelog_corrections(published: DataFrame, valid: DataFrame, late: DataFrame, policy: str = "strict") -> DataFrame:
    """What to insert, replace or delete in a published changelog once ``late`` updates have arrived.

    ``valid`` holds all updates, the late ones too.  Only entities with a late update are folded again, and of
    these only rows from the first late ``seq`` on are compared: earlier ones can't have changed.
    """
    touched = late.where("data_id IS NOT NULL").groupBy("data_id").agg(F.min("seq").alias("_from"))
    right = fold(_of_entities(valid, touched)).where(POLICIES[policy]() & (F.col("seq") >= F.col("_from")))
    given = _of_entities(published, touched).where("seq >= _from")
    sides = [df.select("data_id", "seq", F.struct(*CHANGELOG_COLUMNS).alias(n)) for df, n in ((right, "right"), (given, "given"))]
    both = sides[0].join(sides[1], ["data_id", "seq"], "full")
    differs = reduce(or_, [F.col(f"right.{f}") != F.col(f"given.{f}") for f in STATE_FIELDS])
    insert, delete, replace = [F.lit(a) for a in ACTIONS]
    action = F.when(F.col("given").isNull(), insert).when(F.col("right").isNull(), delete).when(differs, replace)
    rows = both.select(action.alias("action"), F.coalesce("right", "given").alias("row")).where("action IS NOT NULL")
    return rows.select("row.seq", "action", *[f"row.{c}" for c in CHANGELOG_COLUMNS if c != "seq"])


def corrected(published: DataFrame, corrections: DataFrame) -> DataFrame:
    """The published changelog with its corrections applied."""
    kept = published.join(corrections.select("seq"), "seq", "left_anti")
    return kept.unionByName(corrections.where(F.col("action") != ACTIONS[1]).drop("action"))


def redriven_records(wire: DataFrame, registry: Mapping[str, Mapping[int, Sequence[str]]]) -> DataFrame:
    """Records that do not decode, with a repaired ``value`` where only the schema id is wrong.

    That is so if the id is registered for no topic at all and the other bytes fit a schema of the record's
    own topic (the newest that fits is taken).  An id of another topic may mean that the record is on the wrong one.
    ``given`` is the value as it came.
    """
    known = {number for schemas in registry.values() for number in schemas}
    versions = F.lit(None).cast("array<binary>")
    for topic, schemas in registry.items():
        bodies = [F.concat(frame_header(n), F.expr("substring(value, 6)")) for n in sorted(schemas, reverse=True)]
        versions = F.when(F.col("topic") == F.lit(topic), F.array(*bodies)).otherwise(versions)
    fitting = F.filter(versions, lambda v: decoded(F.col("topic"), v, registry)["reason"].isNull())
    wrong_id = (F.col("d.reason") == F.lit(UNKNOWN_SCHEMA)) & ~F.col("d.schema_id").isin(*known)
    dead = decode(wire, registry).where("d.reason IS NOT NULL")
    repaired = dead.select("*", F.explode(F.array(F.when(wrong_id, F.get(fitting, F.lit(0))))).alias("repaired_value"))
    return repaired.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        F.col("d.reason").alias("reason"),
        F.col("repaired_value").isNotNull().alias("repaired"),
        "key",
        F.col("repaired_value").alias("value"),
        "headers",
        F.col("value").alias("given"),
    )
