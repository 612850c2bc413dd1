"""Framed binary records: a zero byte, a 4-byte big-endian schema id, then the
record in Avro binary encoding.  All record fields here are strings, each
written as a zig-zag varint byte length followed by that many UTF-8 bytes.

Encoding and decoding are column expressions, so no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC = 0

# Why a record does not decode, in the order the checks apply.
TOMBSTONE = "tombstone"
NOT_FRAMED = "not framed"
UNKNOWN_SCHEMA = "unknown schema"
CORRUPT = "corrupt"
REASONS = (TOMBSTONE, NOT_FRAMED, UNKNOWN_SCHEMA, CORRUPT)


def schema_fields(schema_json: str) -> list[str]:
    """Field names of a registered record schema, in order."""
    return [f["name"] for f in json.loads(schema_json)["fields"]]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _varint(value: Column, at: Column) -> Column:
    """The number that a varint at the 1-based position ``at`` holds, and the position after it; null fields if there is none."""

    def read(text: Column) -> Column:
        size = F.length(F.regexp_substr(text, F.lit(r"^[\x80-\xff]{0,9}[\x00-\x7f]")))
        digit = lambda i: F.ascii(F.substr(text, i, F.lit(1))).cast("long")
        add = lambda total, i: F.shiftleft(total, 7).bitwiseOR(digit(i).bitwiseAND(F.lit(0x7F)))
        long = F.aggregate(F.sequence(size, F.lit(1), F.lit(-1)), F.lit(0).cast("long"), add)
        # The tenth byte would shift digits out of a long.
        number = F.when(size == 1, digit(F.lit(1))).when((size < 10) | (digit(F.lit(10)) == 0), long)
        return F.struct(number.alias("number"), (at + size).alias("next"))

    # As Latin-1 text, every byte is one character.
    return _let(F.decode(F.substr(value, at, F.lit(10)), "ISO-8859-1"), read)


def _fields(value: Column, names: Column) -> Column:
    """The texts of a record's fields as binary, and ``at``, the position after the last one; null if the bytes don't fit."""
    start = F.struct(F.lit(6).alias("at"), F.array().cast("array<binary>").alias("texts"))

    def step(read: Column, name: Column) -> Column:
        def add(v: Column) -> Column:
            # Lengths are zig-zag numbers: odd ones are negative.
            length = F.when(v["number"].bitwiseAND(F.lit(1)) == 0, F.shiftright(v["number"], 1))
            fits = length <= F.length(value) + 1 - v["next"]
            end = F.when(fits, (v["next"] + length).cast("int"))
            text = F.substr(value, v["next"], end - v["next"])
            return F.struct(end.alias("at"), F.concat(read["texts"], F.array(text)).alias("texts"))

        return _let(_varint(value, read["at"]), add)

    return F.aggregate(names, start, step)


def decoded(topic: Column, value: Column, registry: Mapping[str, Mapping[int, Sequence[str]]]) -> Column:
    """What a framed value holds: ``reason`` (null if it decodes), ``schema_id``, ``data_id``, ``main_info1``,
    ``main_info2`` and ``satellite_info``.

    ``registry`` maps a topic to its registered schema ids and their field names; it has one entry per
    registered schema.  Each record is read by the schema that its own id names.  Fields go by name: their order
    doesn't matter, and others are left out.
    """
    schema_id = schema_id_of(value)
    names = F.lit(None).cast("array<string>")
    for name, schemas in registry.items():
        for number, fields in schemas.items():
            known = (topic == F.lit(name)) & (schema_id == F.lit(number))
            names = F.when(known, F.array(*[F.lit(f) for f in fields])).otherwise(names)

    def result(names: Column) -> Column:
        def outcome(read: Column) -> Column:
            texts = F.transform(read["texts"], lambda t: t.cast("string"))
            whole = (read["at"] == F.length(value) + 1) & F.forall(texts, F.is_valid_utf8)
            reason = (
                F.when(value.isNull(), F.lit(TOMBSTONE))
                .when(schema_id.isNull(), F.lit(NOT_FRAMED))
                .when(names.isNull(), F.lit(UNKNOWN_SCHEMA))
                .when(~F.coalesce(whole, F.lit(False)), F.lit(CORRUPT))
            )
            part = lambda at: F.when(reason.isNull() & (at > 0), F.get(texts, (at - 1).cast("int")))
            satellite = F.filter(names, lambda n: n.startswith("satellite_info"))
            return F.struct(
                reason.alias("reason"),
                schema_id.alias("schema_id"),
                *[part(F.array_position(names, F.lit(n))).alias(n) for n in ("data_id", "main_info1", "main_info2")],
                part(F.array_position(names, F.get(satellite, F.lit(0)))).alias("satellite_info"),
            )

        return _let(_fields(value, names), outcome)

    return _let(names, result)


def schema_id_of(value: Column) -> Column:
    """The 4-byte big-endian schema id after a leading zero byte, as a column
    expression; null when the value is null, shorter than five bytes or not framed."""
    unsigned = F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long")
    signed = F.when(unsigned >= F.lit(2**31), unsigned - F.lit(2**32)).otherwise(unsigned).cast("int")
    framed = (F.length(value) >= 5) & (F.hex(F.substring(value, 1, 1)) == F.lit("00"))
    return F.when(value.isNotNull() & framed, signed)


def _byte(v: Column) -> Column:
    return F.unhex(F.lpad(F.hex(v), 2, "0"))


def varint_bytes(n: Column) -> Column:
    """Zig-zag varint of a non-negative length, as binary (up to 5 bytes: lengths below 2^34)."""
    z = n.cast("long") * F.lit(2)
    parts = []
    for i in range(5):
        group = F.call_function("shiftright", z, F.lit(7 * i)).bitwiseAND(F.lit(0x7F))
        more = z >= F.lit(1 << (7 * (i + 1)))
        byte = F.when(more, group.bitwiseOR(F.lit(0x80))).otherwise(group)
        present = z >= F.lit(1 << (7 * i)) if i else F.lit(True)
        parts.append(F.when(present, _byte(byte)).otherwise(F.unhex(F.lit(""))))
    return F.concat(*parts)


def frame_header(schema_id: int) -> Column:
    """The five bytes in front of a record."""
    return F.unhex(F.lit("00" + (schema_id & 0xFFFFFFFF).to_bytes(4, "big").hex()))


def encode_record(schema_id: int, fields: Sequence[Column]) -> Column:
    """Framed value of a record of string fields, as a column expression."""
    parts = [frame_header(schema_id)]
    for c in fields:
        b = F.encode(c, "UTF-8")
        parts += [varint_bytes(F.length(b)), b]
    return F.concat(*parts)
