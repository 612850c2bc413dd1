import json
import os
import tempfile

from keyfold.sources.avro import read_avro, read_avro_stream, write_avro
from tests.conftest import spark_rows

SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "part_a",
        "fields": [
            {"name": "seq", "type": "long"},
            {"name": "data_id", "type": "string"},
            {"name": "satellite_info_a", "type": "string", "default": ""},
        ],
    }
)


def test_avro_batch_and_stream_round_trip(spark):
    root = tempfile.mkdtemp(prefix="keyfold-avro-")
    df = spark.createDataFrame([(1, "E1", "x"), (2, "E2", ""), (3, "E3", "日本 ✓")], "seq long, data_id string, satellite_info_a string")
    write_avro(df, os.path.join(root, "in"), SCHEMA)
    assert spark_rows(read_avro(spark, os.path.join(root, "in"), SCHEMA)) == spark_rows(df)
    stream = read_avro_stream(spark, os.path.join(root, "in"), SCHEMA, df.schema)
    q = (
        stream.writeStream.format("parquet")
        .option("path", os.path.join(root, "out"))
        .option("checkpointLocation", os.path.join(root, "ck"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert spark_rows(spark.read.parquet(os.path.join(root, "out"))) == spark_rows(df)
