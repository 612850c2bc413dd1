"""Streaming decode and reconciliation of raw topic records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.operators.fold import strict_gate
from keyfold.plans.wire import WIRE_ORDER, dead_letter_rows, decode, decoded_rows, framed_record, wire_updates
from keyfold.schema import STATE_FIELDS
from keyfold.streaming.entities import entity_fold
from keyfold.streaming.jobs import AVAILABLE_NOW, FILES_PER_TRIGGER, file_sink, read_wire_stream
from keyfold.streaming.steps import Steps


def start_wire_decode(
    spark: SparkSession,
    source: str,
    registry: dict,
    decoded_dir: str,
    dead_dir: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> list[StreamingQuery]:
    """Two queries over the record stream: typed updates, and dead letters (own checkpoints)."""
    decoded = decode(read_wire_stream(spark, source, max_files_per_trigger), registry)
    ok = file_sink(decoded_rows(decoded), decoded_dir, checkpoint + "/decoded", trigger)
    return [ok, start_wire_dead_letters(spark, source, registry, dead_dir, checkpoint + "/dead", trigger, max_files_per_trigger)]


def wire_stream_updates(
    spark: SparkSession, source: str, registry: dict, max_files_per_trigger: int | None = FILES_PER_TRIGGER
) -> DataFrame:
    """The updates of a record stream that decode."""
    return wire_updates(decoded_rows(decode(read_wire_stream(spark, source, max_files_per_trigger), registry)))


def wire_changelog_steps(spark: SparkSession, out_dir: str, checkpoint: str) -> Steps:
    """Append the strict changelog of topic records to ``out_dir``.

    Updates apply in (timestamp, feed, partition, offset) order within a micro-batch, and across
    micro-batches as they arrive.
    """

    def result(rows: DataFrame, number: int, earlier: Sequence[str]) -> DataFrame:
        return rows.where(strict_gate()).select("topic", "partition", "offset", "timestamp", "data_id", *STATE_FIELDS, "headers")

    return Steps(spark, out_dir, checkpoint, entity_fold(result, WIRE_ORDER), feeds=())


def topic_steps(spark: SparkSession, out_dir: str, checkpoint: str, registry: dict) -> Steps:
    """Append framed records for the output topic to ``out_dir``, one for each published update.

    ``source_topic``, ``source_partition`` and ``source_offset`` name the record that triggered it.
    """
    framed = framed_record(registry)

    def result(rows: DataFrame, number: int, earlier: Sequence[str]) -> DataFrame:
        return rows.where(strict_gate()).select(
            *[F.col(c).alias(f"source_{c}") for c in ("topic", "partition", "offset")],
            F.encode("data_id", "UTF-8").alias("key"),
            framed.alias("value"),
            "timestamp",
            "headers",
        )

    return Steps(spark, out_dir, checkpoint, entity_fold(result, WIRE_ORDER), feeds=())


def start_wire_dead_letters(
    spark: SparkSession,
    source: str,
    registry: dict,
    out_dir: str,
    checkpoint: str,
    trigger: Mapping = AVAILABLE_NOW,
    max_files_per_trigger: int | None = FILES_PER_TRIGGER,
) -> StreamingQuery:
    """Append records that do not decode to ``out_dir`` (its own checkpoint)."""
    decoded = decode(read_wire_stream(spark, source, max_files_per_trigger), registry)
    return file_sink(dead_letter_rows(decoded), out_dir, checkpoint, trigger)
