"""A plain decoder and encoder of framed records, one at a time, as a model for the column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from keyfold.functions.codec import CORRUPT, MAGIC, NOT_FRAMED, TOMBSTONE, UNKNOWN_SCHEMA


def frame_schema_id(value: bytes | None) -> int | None:
    """The schema id of a framed value, or None when it is not framed."""
    if value is None or len(value) < 5 or value[0] != MAGIC:
        return None
    return int.from_bytes(value[1:5], "big", signed=True)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int] | None:
    result, shift = 0, 0
    while True:
        if pos >= len(buf) or shift > 63:
            return None
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7


def decode_frame(value: bytes | None, registered: dict[int, Sequence[str]]):
    """Decode one framed value against the schemas registered for its topic.

    Returns (reason, schema_id, fields): reason is None and fields maps names to
    texts when the value decodes.
    """
    if value is None:
        return TOMBSTONE, None, None
    sid = frame_schema_id(value)
    if sid is None:
        return NOT_FRAMED, None, None
    names = registered.get(sid)
    if names is None:
        return UNKNOWN_SCHEMA, sid, None
    pos, out = 5, {}
    for name in names:
        v = _read_varint(value, pos)
        if v is None:
            return CORRUPT, sid, None
        raw, pos = v
        length = (raw >> 1) ^ -(raw & 1)
        if length < 0 or pos + length > len(value):
            return CORRUPT, sid, None
        try:
            out[name] = value[pos : pos + length].decode("utf-8", errors="strict")
        except UnicodeDecodeError:
            return CORRUPT, sid, None
        pos += length
    if pos != len(value):
        return CORRUPT, sid, None
    return None, sid, out


def encode_frame(schema_id: int, texts: Sequence[str]) -> bytes:
    """Framed value of a record of string fields (the inverse of ``decode_frame``)."""
    out = bytearray([MAGIC]) + schema_id.to_bytes(4, "big", signed=True)
    for t in texts:
        b = t.encode("utf-8")
        z = len(b) << 1
        while z >= 0x80:
            out.append((z & 0x7F) | 0x80)
            z >>= 7
        out.append(z)
        out += b
    return bytes(out)
