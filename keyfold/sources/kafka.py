"""Topics as streams and as the changelog's destination (Spark's Kafka connector).

Spark's Kafka source yields key, value, topic, partition, offset, timestamp,
timestampType and, with ``includeHeaders``, headers: the layout of the raw
topic records, so decoding and reconciliation run on it unchanged.  The
connector is a separate package that must be on the cluster's classpath.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyfold.schema import WIRE_SCHEMA


def as_wire_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka source rows in the raw topic record layout."""
    return kafka_rows.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("offset"),
        F.col("timestamp"),
        F.col("timestampType").cast("int").alias("timestamp_type"),
        F.col("key"),
        F.col("value"),
        F.col("headers"),
    ).select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WIRE_SCHEMA.fields])


def read_topics_stream(
    spark: SparkSession, bootstrap_servers: str, topics: Sequence[str], options: Mapping[str, str] | None = None
) -> DataFrame:
    """The topics as a stream of raw topic records (headers included)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("includeHeaders", "true")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_wire_records(reader.load())


def write_records_stream(
    records: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, trigger: Mapping | None = None
) -> StreamingQuery:
    """Publish (key, value, headers) rows, such as the framed changelog, to a topic."""
    writer = (
        records.select("key", "value", "headers")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
