"""Record layouts of the feeds, the combined record and the outputs.

An entity is described by one main feed and three satellite feeds that share
an entity id (``data_id``).  Each feed carries its own payload fields; the
combined record holds five stored fields, each defaulting to ``""``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

HEADERS_TYPE = T.ArrayType(
    T.StructType(
        [
            T.StructField("key", T.StringType(), True),
            T.StructField("value", T.BinaryType(), True),
        ]
    ),
    True,
)

# Stored fields of the combined record, in record order.
STATE_FIELDS = (
    "main_info1",
    "main_info2",
    "satellite_info1",
    "satellite_info2",
    "satellite_info3",
)

# Default of every stored field before any part has arrived.
FIELD_DEFAULT = ""


@dataclass(frozen=True)
class Feed:
    """One input feed.

    ``name`` is the tag used in outputs, ``table`` the table it is read from,
    ``payload`` maps the feed's payload columns (in schema order) to the
    stored fields they overwrite, and ``topic`` is the transport topic that
    carries it on the wire.
    """

    name: str
    table: str
    payload: tuple[tuple[str, str], ...]
    topic: str

    @property
    def payload_columns(self) -> tuple[str, ...]:
        return tuple(src for src, _ in self.payload)

    @property
    def targets(self) -> tuple[str, ...]:
        return tuple(dst for _, dst in self.payload)

    @property
    def is_main(self) -> bool:
        return self.name == MAIN

    def schema(self) -> T.StructType:
        """Declared schema of the feed table (envelope plus payload)."""
        fields = [
            T.StructField("seq", T.LongType(), True),
            T.StructField("key", T.StringType(), True),
            T.StructField("ts", T.TimestampType(), True),
            T.StructField("headers", HEADERS_TYPE, True),
            T.StructField("data_id", T.StringType(), True),
        ]
        fields += [T.StructField(c, T.StringType(), True) for c in self.payload_columns]
        return T.StructType(fields)


MAIN = "main"

# The four feeds, in the order used for tie-breaking and reporting.
FEEDS = (
    Feed("main", "main_data", (("main_info1", "main_info1"), ("main_info2", "main_info2")), "entity.main"),
    Feed("a", "satellite_a", (("satellite_info_a", "satellite_info1"),), "entity.part-a"),
    Feed("b", "satellite_b", (("satellite_info_b", "satellite_info2"),), "entity.part-b"),
    Feed("c", "satellite_c", (("satellite_info_c", "satellite_info3"),), "entity.part-c"),
)

FEED_BY_NAME = {f.name: f for f in FEEDS}
FEED_BY_TOPIC = {f.topic: f for f in FEEDS}
FEED_RANK = {f.name: i for i, f in enumerate(FEEDS)}

# Layout of one tagged update after the feeds are mapped onto the combined record.
UNIFIED_COLUMNS = (
    "seq",
    "feed",
    "data_id",
    "key",
    "ts",
    *STATE_FIELDS,
    "headers",
)

CHANGELOG_COLUMNS = ("seq", "data_id", "feed", *STATE_FIELDS, "ts", "headers")

CHANGELOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("data_id", T.StringType(), True),
        T.StructField("feed", T.StringType(), True),
        *[T.StructField(c, T.StringType(), True) for c in STATE_FIELDS],
        T.StructField("ts", T.TimestampType(), True),
        T.StructField("headers", HEADERS_TYPE, True),
    ]
)

SNAPSHOT_COLUMNS = ("data_id", *STATE_FIELDS, "last_seq", "has_main")

DEAD_LETTER_COLUMNS = ("seq", "feed", "key", "reason", "value")

PRIOR_STATE_SCHEMA = T.StructType(
    [
        T.StructField("data_id", T.StringType(), True),
        *[T.StructField(c, T.StringType(), True) for c in STATE_FIELDS],
        T.StructField("last_seq", T.LongType(), True),
        T.StructField("updated_at", T.TimestampType(), True),
    ]
)

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestamp_type", T.IntegerType(), True),
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("headers", HEADERS_TYPE, True),
    ]
)

SCHEMA_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("schema_id", T.IntegerType(), True),
        T.StructField("subject", T.StringType(), True),
        T.StructField("version", T.IntegerType(), True),
        T.StructField("schema_json", T.StringType(), True),
        T.StructField("registered_at", T.TimestampType(), True),
    ]
)
