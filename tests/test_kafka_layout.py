import datetime as dt

from keyfold.schema import WIRE_SCHEMA
from keyfold.sources.kafka import as_wire_records


def test_kafka_rows_map_to_the_wire_layout(spark):
    # Made-up rows shaped like the Kafka source's output.
    rows = [(b"k1", b"\x00\x00\x00\x00e", "entity.main", 3, 42, dt.datetime(2026, 3, 2, 10), 0, [("trace-id", b"t")])]
    schema = (
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
        "timestampType int, headers array<struct<key:string,value:binary>>"
    )
    out = as_wire_records(spark.createDataFrame(rows, schema))
    assert out.schema == WIRE_SCHEMA
    r = out.collect()[0]
    assert (r.topic, r.partition, r.offset, r.timestamp_type, bytes(r.key)) == ("entity.main", 3, 42, 0, b"k1")
