"""Jobs on raw topic records: decode, dead letters, schema and offset reports,
reconciliation straight from bytes, and encoding of the published changelog."""

from __future__ import annotations

import json
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import work_dir
from keyfold.functions.codec import REASONS, decoded, encode_record, schema_fields, schema_id_of
from keyfold.functions.errors import dead_letter_text
from keyfold.operators.fold import fold, strict_gate
from keyfold.operators.unify import dedupe_seq, is_valid
from keyfold.plans.changelog import reconcile_strict
from keyfold.schema import FEED_BY_TOPIC, FEED_RANK, FEEDS, STATE_FIELDS
from keyfold.sources.avro import read_avro, write_avro
from keyfold.sources.feeds import read_feeds, read_schema_versions, read_wire_records

SUBJECT_SUFFIX = "-value"
# Subject of the combined record published on the output topic.
OUTPUT_SUBJECT = "entity.full-value"

DECODED_COLUMNS = (
    "topic",
    "partition",
    "offset",
    "timestamp",
    "feed",
    "key",
    "data_id",
    "main_info1",
    "main_info2",
    "satellite_info",
    "headers",
)


def load_registry(spark: SparkSession, data_dir: str) -> dict[str, dict[int, list[str]]]:
    """Registered schemas by topic: schema id -> field names.

    The registry has one row per registered schema version; it is collected
    (it is small and does not grow with the traffic).
    """
    reg: dict[str, dict[int, list[str]]] = {}
    for row in read_schema_versions(spark, data_dir).collect():
        topic = row.subject[: -len(SUBJECT_SUFFIX)] if row.subject.endswith(SUBJECT_SUFFIX) else row.subject
        reg.setdefault(topic, {})[row.schema_id] = schema_fields(row.schema_json)
    return reg


def feed_of_topic() -> Column:
    expr = F.lit(None).cast("string")
    for topic, feed in FEED_BY_TOPIC.items():
        expr = F.when(F.col("topic") == F.lit(topic), F.lit(feed.name)).otherwise(expr)
    return expr


def decode(wire: DataFrame, registry: dict[str, dict[int, list[str]]]) -> DataFrame:
    """Wire records with their decode outcome (``d.reason`` null when decoded)."""
    outcome = decoded(F.col("topic"), F.col("value"), registry)
    # As a generated column it is computed once: filters on it would repeat a projected one.
    return wire.select("*", F.explode(F.array(outcome)).alias("d"))


def decoded_rows(records: DataFrame, *others: Column) -> DataFrame:
    return records.where(F.col("d.reason").isNull()).select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        feed_of_topic().alias("feed"),
        F.col("key").cast("string").alias("key"),
        F.col("d.data_id").alias("data_id"),
        F.col("d.main_info1").alias("main_info1"),
        F.col("d.main_info2").alias("main_info2"),
        F.col("d.satellite_info").alias("satellite_info"),
        "headers",
        *others,
    )


def versioned_rows(records: DataFrame) -> DataFrame:
    """Decoded rows with the ``schema_id`` that each record was written with.

    Producers may already write a newer schema of their topic: fields are found by name, new ones are left out.
    """
    rows = decoded_rows(records, F.col("d.schema_id").alias("schema_id"))
    return rows.select(*DECODED_COLUMNS[:3], "schema_id", *DECODED_COLUMNS[3:])


def dead_letter_rows(records: DataFrame) -> DataFrame:
    failing = F.when(F.col("value").isNotNull(), F.hex(F.col("value")))
    return records.where(F.col("d.reason").isNotNull()).select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("d.reason").alias("reason"),
        dead_letter_text(F.col("d.reason"), failing).alias("value"),
    )


def decode_wire_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records decoded into typed main and satellite updates."""
    wire = read_wire_records(spark, data_dir)
    return decoded_rows(decode(wire, load_registry(spark, data_dir)))


def wire_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw topic records that do not decode, with the first reason that applies."""
    wire = read_wire_records(spark, data_dir)
    return dead_letter_rows(decode(wire, load_registry(spark, data_dir)))


def wire_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per topic and framed schema id, decoded or failed by reason."""
    wire = read_wire_records(spark, data_dir)
    records = decode(wire, load_registry(spark, data_dir))
    reason = F.col("d.reason")
    return records.groupBy("topic", schema_id_of(F.col("value")).alias("schema_id")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(reason.isNull(), F.lit(1))).alias("decoded"),
        *[F.count(F.when(reason == F.lit(r), F.lit(1))).alias(r.replace(" ", "_")) for r in REASONS],
    )


def wire_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, offset range, missing and repeated offsets."""
    wire = read_wire_records(spark, data_dir).select("topic", "partition", "offset")
    g = wire.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct("offset").alias("_distinct"),
    )
    return g.select(
        "topic",
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing"),
        (F.col("records") - F.col("_distinct")).alias("repeated"),
    )


WIRE_ORDER = ("timestamp", "_feed_rank", "partition", "offset")


def wire_updates(rows: DataFrame) -> DataFrame:
    """Decoded records in the unified update layout, with their apply order."""
    rank = F.lit(None).cast("int")
    for name, r in FEED_RANK.items():
        rank = F.when(F.col("feed") == F.lit(name), F.lit(r)).otherwise(rank)
    cols = [
        F.col("topic"),
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp"),
        rank.alias("_feed_rank"),
        F.col("feed"),
        F.col("data_id"),
        F.col("key"),
        F.col("timestamp").alias("ts"),
        F.col("headers"),
    ]
    for f in FEEDS:
        for src, dst in f.payload:
            value = F.col("satellite_info") if not f.is_main else F.col(src)
            cols.append(F.when(F.col("feed") == F.lit(f.name), value).alias(dst))
    return rows.select(*cols)


def wire_reconcile_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict changelog straight from raw topic records: decode, then fold in
    (timestamp, feed, partition, offset) order."""
    folded = fold(wire_updates(decode_wire_records(spark, data_dir)), order=WIRE_ORDER)
    return folded.where(strict_gate()).select(
        "topic", "partition", "offset", "timestamp", "data_id", *STATE_FIELDS, "headers"
    )


def framed_record(registry: dict[str, dict[int, list[str]]]) -> Column:
    """The combined record as a framed value, with the newest registered schema that has exactly its fields."""
    fields = ["data_id", *STATE_FIELDS]
    schemas = registry[OUTPUT_SUBJECT[: -len(SUBJECT_SUFFIX)]]
    fitting = [schema_id for schema_id, names in schemas.items() if names == fields]
    if not fitting:
        raise ValueError(f"no schema of {OUTPUT_SUBJECT} has the fields {fields}")
    return encode_record(max(fitting), [F.col(f) for f in fields])


def encode_changelog_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict changelog rows as framed binary records keyed by entity id."""
    value = framed_record(load_registry(spark, data_dir))
    log = reconcile_strict(spark, data_dir)
    return log.select("seq", F.encode(F.col("data_id"), "UTF-8").alias("key"), value.alias("value"), "headers")


def _avro_schema(name: str, registered_json: str) -> str:
    schema = json.loads(registered_json)
    fields = [
        {"name": "seq", "type": "long"},
        {"name": "key", "type": ["null", "string"], "default": None},
        {"name": "ts", "type": {"type": "long", "logicalType": "timestamp-micros"}},
        *schema["fields"],
    ]
    return json.dumps({"type": "record", "name": name, "namespace": schema.get("namespace", "keyfold"), "fields": fields})


def feed_avro_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's valid updates written as Avro container files with the feed's
    registered schema (plus seq, key, ts), then read back."""
    versions = read_schema_versions(spark, data_dir).collect()
    by_subject = {}
    for row in versions:
        if row.subject not in by_subject or row.version > by_subject[row.subject].version:
            by_subject[row.subject] = row
    base = work_dir(spark, "feed-avro")
    feeds = read_feeds(spark, data_dir)
    parts = []
    for f in FEEDS:
        reg = by_subject[f.topic + SUBJECT_SUFFIX]
        schema = _avro_schema(f"{f.name}_update", reg.schema_json)
        names = schema_fields(reg.schema_json)
        valid = dedupe_seq(feeds[f.name].where(is_valid(f)).select("seq", "key", "ts", *names))
        path = os.path.join(base, f.name)
        write_avro(valid, path, schema)
        back = read_avro(spark, path, schema)
        sat = [n for n in names if n.startswith("satellite_info")]
        parts.append(
            back.select(
                F.lit(f.name).alias("feed"),
                "seq",
                "key",
                "ts",
                "data_id",
                (F.col("main_info1") if f.is_main else F.lit(None).cast("string")).alias("main_info1"),
                (F.col("main_info2") if f.is_main else F.lit(None).cast("string")).alias("main_info2"),
                (F.col(sat[0]) if sat else F.lit(None).cast("string")).alias("satellite_info"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB) for the wire reports that need no decoding.
WIRE_OFFSET_GAPS_SQL = """
SELECT topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing, count(*) - count(DISTINCT "offset") AS repeated
FROM wire_records GROUP BY topic, partition"""
