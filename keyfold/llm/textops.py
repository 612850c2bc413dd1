"""Vectorised text helpers for Arrow tasks: byte buffers, words, hashes, shingles.

A word is a maximal run of bytes outside space and 0x09-0x0D, compared with A-Z
lower-cased.  Everything works on whole Arrow batches, cut by bytes so that one
task's memory does not depend on how long the documents are on average.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 << 20

_BYTES = np.arange(256)
SPACE = (_BYTES == 0x20) | ((_BYTES >= 0x09) & (_BYTES <= 0x0D))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finaliser: spreads every input bit over the word."""
    h = h ^ (h >> np.uint64(30))
    h *= np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        grown = np.full(max(n, 4096), base, np.uint64)
        grown[0] = 1
        known = _powers[base] = np.multiply.accumulate(grown)
    return known[:n]


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base modulo 2**64."""
    return _powers_of(_BASE, n)


def inverse_powers(n: int) -> np.ndarray:
    """The first n powers of the base's inverse: they take a substring's hash back to position 0."""
    return _powers_of(_INVERSE, n)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offsets of its values in them; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def release_memory() -> None:
    """Give freed memory back to the system: Python workers outlive their tasks and share the executor's memory."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only in glibc
    if trim:
        trim(0)


def by_bytes(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(at, at[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    release_memory()


@dataclass
class Words:
    """Words of a batch: hash, start and length in bytes; ``at`` holds each document's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    at: np.ndarray

    def documents(self) -> np.ndarray:
        """The row of each word's document."""
        return np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))


def runs(data: np.ndarray, at: np.ndarray, inside: np.ndarray, first: np.ndarray) -> Words:
    """Hashes of the runs of bytes that are ``inside`` and begin where ``first`` holds, with A-Z lower-cased."""
    starts = np.flatnonzero(first)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint64), none, none, np.zeros(len(at), np.int64))
    owner = np.cumsum(first[inside]) - 1
    lengths = np.bincount(owner, minlength=len(starts))
    packed = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(len(owner)) - packed[owner]
    codes = BYTE_CODES[LOWER[data[inside]]]
    codes *= powers(int(lengths.max()))[place]
    return Words(mix(np.add.reduceat(codes, packed)), starts, lengths, np.searchsorted(starts, at))


def first_bytes(inside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Where a run of ``inside`` begins; none crosses the start of a text."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[(at > 0) & (at < len(inside))]
    first[edges] = inside[edges]
    return first


def words(column: pa.Array) -> Words:
    """Words of every value of a string column."""
    data, at = utf8(column)
    inside = ~SPACE[data]
    return runs(data, at, inside, first_bytes(inside, at))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``size`` words inside one document."""
    n = len(found.hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    left = np.repeat(found.at[1:], np.diff(found.at)) - np.arange(len(found.hashes))
    first = np.flatnonzero(left[:n] >= size)
    out = np.zeros(len(first), np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + found.hashes[first + i]
    return mix(out), first


def prefixes(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Hash of the first ``size`` bytes, lower-cased, of words that are at least that long."""
    out = np.full(len(starts), size, np.uint64)
    for i in range(size):
        out += BYTE_CODES[LOWER[data[starts + i]]] * powers(size)[i]
    return mix(out)
