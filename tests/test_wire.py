import pytest
from pyspark.sql import functions as F

from keyfold.functions import codec
from keyfold.plans import wire
from tests.conftest import assert_same_rows, data_dir, duck
from tests.frames import decode_frame, encode_frame

REGISTRY = {101: ["data_id", "main_info1", "main_info2"]}


def test_codec_round_trip_and_failures():
    texts = ["E0000000001", "x" * 300, "Ünïcödé ✓"]
    v = encode_frame(101, texts)
    assert decode_frame(v, REGISTRY) == (None, 101, dict(zip(REGISTRY[101], texts)))
    assert decode_frame(None, REGISTRY)[0] == "tombstone"
    assert decode_frame(b"\x00\x00", REGISTRY)[0] == "not framed"
    assert decode_frame(b"{json}", REGISTRY)[0] == "not framed"
    assert decode_frame(encode_frame(999, texts), REGISTRY)[0] == "unknown schema"
    assert decode_frame(v[:-1], REGISTRY)[0] == "corrupt"
    assert decode_frame(v + b"\x00", REGISTRY)[0] == "corrupt"
    # Deliberately broken UTF-8 inside an otherwise well-formed frame.
    bad = encode_frame(101, ["a", "b", "c"])[:-1] + b"\xff"
    assert decode_frame(bad, REGISTRY)[0] == "corrupt"


# Literal bytes for every outcome; deliberately damaged ones are made up here.
FRAMES = {
    b"\x00\x00\x00\x00\x65\x04E1\x02a\x00": None,
    b"\x00\x00\x00\x00\x65\x84\x80\x00E1\x02a\x00": None,  # a length with needless digits
    b"\x00\x00\x00\x00\x65\x84\x80\x80\x80\x80\x80\x80\x80\x80\x00E1\x02a\x00": None,
    b"\x00\x00\x00\x00\x65\x84\x80\x80\x80\x80\x80\x80\x80\x80\x02E1\x02a\x00": "corrupt",
    b"\x00\x00\x00\x00\x65\x84\x80\x80\x80\x80\x80\x80\x80\x80\x80\x00E1\x02a\x00": "corrupt",
    None: "tombstone",
    b"": "not framed",
    b"\x00\x00\x00\x65": "not framed",
    b'{"data_id": "E1"}': "not framed",
    b"\x00\x00\x00\x03\xe7\x04E1\x02a\x00": "unknown schema",
    b"\x00\xff\xff\xff\xff\x04E1\x02a\x00": "unknown schema",
    b"\x00\x00\x00\x00\x65": "corrupt",
    b"\x00\x00\x00\x00\x65\x04E1\x02a": "corrupt",
    b"\x00\x00\x00\x00\x65\x04E1\x02a\x80": "corrupt",
    b"\x00\x00\x00\x00\x65\x04E1\x02a\x00\x00": "corrupt",
    b"\x00\x00\x00\x00\x65\x03E1\x02a\x00": "corrupt",  # a negative length
    b"\x00\x00\x00\x00\x65\xfe\xff\xff\xff\x0fE1\x02a\x00": "corrupt",
    b"\x00\x00\x00\x00\x65\x04E1\x02\xff\x00": "corrupt",  # no UTF-8
    b"\x00\x00\x00\x00\x65\x04E1\x06\xed\xa0\x80\x00": "corrupt",  # half of a surrogate pair
    b"\x00\x00\x00\x00\x65\x04E1\x04\xc0\x80\x00": "corrupt",  # an overlong form
}


def test_every_outcome_of_decoding(spark):
    rows = spark.createDataFrame([("t", v) for v in FRAMES], "topic string, value binary")
    got = wire.decode(rows, {"t": REGISTRY}).collect()
    assert [(r.value, r.d.reason) for r in got] == list(FRAMES.items())
    for r in got:
        reason, sid, fields = decode_frame(r.value, REGISTRY)
        assert (r.d.reason, r.d.schema_id) == (reason, sid)
        assert [r.d[n] for n in REGISTRY[101]] == [(fields or {}).get(n) for n in REGISTRY[101]]


def test_decoding_runs_no_python(spark):
    for job in (wire.decode_wire_records, wire.wire_dead_letters, wire.wire_schema_report):
        plan = job(spark, data_dir("odd"))._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "Arrow" not in plan


def python_decode(folder):
    con = duck(folder)
    reg = {}
    for sid, subject, schema_json in con.execute("SELECT schema_id, subject, schema_json FROM schema_versions").fetchall():
        reg.setdefault(subject.removesuffix("-value"), {})[sid] = codec.schema_fields(schema_json)
    rows = con.execute('SELECT topic, partition, "offset", key, value FROM wire_records').fetchall()
    return {(t, p, o): (k, decode_frame(v, reg.get(t, {}))) for t, p, o, k, v in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_and_dead_letters_partition_the_input(spark, folder):
    want = python_decode(data_dir(folder))
    ok = {(r.topic, r.partition, r.offset): r for r in wire.decode_wire_records(spark, data_dir(folder)).collect()}
    dead = {(r.topic, r.partition, r.offset): r for r in wire.wire_dead_letters(spark, data_dir(folder)).collect()}
    assert not ok.keys() & dead.keys()
    assert ok.keys() | dead.keys() == want.keys()
    for k, (key, (reason, sid, fields)) in want.items():
        if reason is None:
            r = ok[k]
            assert r.data_id == fields["data_id"]
            assert (r.main_info1, r.main_info2) == (fields.get("main_info1"), fields.get("main_info2"))
            sat = [v for n, v in fields.items() if n.startswith("satellite_info")]
            assert r.satellite_info == (sat[0] if sat else None)
            assert r.key == (None if key is None else bytes(key).decode("utf-8", "replace"))
        else:
            assert dead[k].reason == reason
            assert dead[k].value.startswith("StreamException{innerException=" + reason + ", failingValue=")


def test_schema_report_adds_up(spark):
    rows = wire.wire_schema_report(spark, data_dir("odd")).collect()
    assert sum(r.records for r in rows) == duck(data_dir("odd")).execute("SELECT count(*) FROM wire_records").fetchall()[0][0]
    for r in rows:
        assert r.decoded + r.tombstone + r.not_framed + r.unknown_schema + r.corrupt == r.records


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_offset_gaps(spark, folder):
    assert_same_rows(wire.wire_offset_gaps(spark, data_dir(folder)), data_dir(folder), wire.WIRE_OFFSET_GAPS_SQL)


def test_encoded_changelog_decodes_back(spark):
    from keyfold.plans.changelog import reconcile_strict

    folder = data_dir("sf0.001")
    log = {r.seq: r for r in reconcile_strict(spark, folder).collect()}
    fields = ["data_id", "main_info1", "main_info2", "satellite_info1", "satellite_info2", "satellite_info3"]
    enc = wire.encode_changelog_avro(spark, folder).collect()
    assert len(enc) == len(log)
    for r in enc:
        reason, sid, got = decode_frame(bytes(r.value), {105: fields})
        assert reason is None and sid == 105
        assert [got[f] for f in fields] == [log[r.seq][f] for f in fields]
        assert bytes(r.key).decode() == log[r.seq].data_id


def test_wire_reconcile_matches_sequential_model(spark):
    from tests import model

    folder = data_dir("odd")
    dec = wire.decode_wire_records(spark, folder).collect()
    rank = {"main": 0, "a": 1, "b": 2, "c": 3}
    dec.sort(key=lambda r: (r.timestamp, rank[r.feed], r.partition, r.offset))
    ups = []
    for i, r in enumerate(dec):
        vals = (r.main_info1, r.main_info2) if r.feed == "main" else (r.satellite_info,)
        ups.append((i, r.feed, r.data_id, vals))
    want, _, _ = model.run(ups)
    ident = {i: (r.topic, r.partition, r.offset) for i, r in enumerate(dec)}
    want = sorted((ident[w[0]], *w[1:]) for w in want)
    got = sorted(
        ((r.topic, r.partition, r.offset), r.data_id,
         {"entity.main": "main", "entity.part-a": "a", "entity.part-b": "b", "entity.part-c": "c"}[r.topic], r.main_info1, r.main_info2, r.satellite_info1, r.satellite_info2, r.satellite_info3)
        for r in wire.wire_reconcile_strict(spark, folder).collect()
    )
    assert got == want


def test_feed_avro_files_round_trip(spark):
    folder = data_dir("odd")
    back = wire.feed_avro_files(spark, folder)
    con = duck(folder)
    n = con.execute(
        """SELECT (SELECT count(DISTINCT seq) FROM main_data WHERE data_id IS NOT NULL AND main_info1 IS NOT NULL AND main_info2 IS NOT NULL)
         + (SELECT count(DISTINCT seq) FROM satellite_a WHERE data_id IS NOT NULL AND satellite_info_a IS NOT NULL)
         + (SELECT count(DISTINCT seq) FROM satellite_b WHERE data_id IS NOT NULL AND satellite_info_b IS NOT NULL)
         + (SELECT count(DISTINCT seq) FROM satellite_c WHERE data_id IS NOT NULL AND satellite_info_c IS NOT NULL)"""
    ).fetchall()[0][0]
    assert back.count() == n
    from keyfold.sources.feeds import read_feeds

    a = read_feeds(spark, folder)["a"].where("data_id IS NOT NULL AND satellite_info_a IS NOT NULL").select(
        "seq", "key", "ts", "data_id", F.col("satellite_info_a").alias("satellite_info")).distinct()
    b = back.where("feed = 'a'").select("seq", "key", "ts", "data_id", "satellite_info")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_jvm_encoder_matches_codec_at_varint_boundaries(spark):
    lengths = [0, 1, 63, 64, 65, 127, 128, 8191, 8192, 8193, 20000]
    texts = ["x" * n for n in lengths] + ["é" * 40, "語" * 3000, "\t  　"]
    rows = [(t, "m") for t in texts]
    df = spark.createDataFrame(rows, "a string, b string")
    got = [bytes(r[0]) for r in df.select(codec.encode_record(105, [F.col("a"), F.col("b")])).collect()]
    assert got == [encode_frame(105, [a, b]) for a, b in rows]
