"""Avro container files read and written against a declared schema.

Spark's Avro data source is addressed by its class name here; the declared
schema (``avroSchema``) fixes field names, types and defaults on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, schema_json: str, mode: str = "errorifexists") -> None:
    df.write.format(AVRO_FORMAT).option("avroSchema", schema_json).mode(mode).save(path)


def read_avro(spark: SparkSession, path: str, schema_json: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).option("avroSchema", schema_json).load(path)


def read_avro_stream(spark: SparkSession, path: str, schema_json: str, spark_schema) -> DataFrame:
    """A folder of Avro files as a stream (new files are new input)."""
    return spark.readStream.format(AVRO_FORMAT).schema(spark_schema).option("avroSchema", schema_json).load(path)
