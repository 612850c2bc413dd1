"""Drop lines that other documents hold too, with an index of all repeated lines.

The index is cut into shards by line hash.  A shard numbers its lines with a minimal perfect hash
function, which takes about three bits a line and no keys, and holds three arrays in
that order: fingerprints that tell the lines from all others, in how many documents each line is, and the
smallest id of these.  Documents, packed into blocks, ask each shard once for all their
distinct lines, so a line that is everywhere costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.exchange import text_blocks, unpacked
from keyfold.llm.storage import persisted
from keyfold.llm.textops import mix, release_memory
from keyfold.sources.feeds import table_path

LEAST_CHARS = 10
LEAST_DOCUMENTS = 2
SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 8 << 20
LEAST_SHARDS = 64
SHARD_LINES = 1 << 21


def line_key(line: bytes, least_chars: int) -> bytes | None:
    """A 128-bit hash of the line without outer white space, A-Z lower-cased; None if too few characters are left."""
    bare = line.strip(SPACES)
    if len(bare) < least_chars or (len(bare) < 4 * least_chars and len(bare.decode()) < least_chars):
        return None
    return xxhash.xxh3_128_digest(bare.lower())


def as_keys(high: list | np.ndarray, low: list | np.ndarray) -> np.ndarray:
    """One row of two unsigned 64-bit numbers for each key."""
    return np.stack([np.asarray(high, np.int64), np.asarray(low, np.int64)], axis=1).view(np.uint64)


@dataclass
class PerfectHash:
    """Numbers n known keys from 0 to n - 1.

    Level by level, keys that are alone in their slot take it, and the others go on to
    the next level.  A key's number is that of the taken slots before its own.
    """

    sizes: list[int]
    taken: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray) -> PerfectHash:
        """The function for distinct ``keys``."""
        sizes, levels = [], []
        while len(keys):
            size = -(-len(keys) // 64) * 64
            slot = cls.slots(keys, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            keys = keys[~alone[slot]]
        return cls(sizes, np.concatenate([np.zeros(0, np.uint64), *levels]))

    @staticmethod
    def slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level)))
        return (mixed % np.uint64(size)).astype(np.int64)

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; -1 or any number for keys that the function was not made for."""
        before = np.concatenate(([0], np.cumsum(np.bitwise_count(self.taken), dtype=np.int64)))
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            slot = self.slots(keys[left], level, size) + start
            word, bit = self.taken[slot >> 6], (slot & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (before[slot >> 6] + lower)[hit]
            left, start = left[~hit], start + size
        return out


@dataclass
class Shard:
    """The arrays of one part of the index, in the order of its perfect hash."""

    places: PerfectHash
    fingerprints: np.ndarray
    documents: np.ndarray
    firsts: np.ndarray

    @classmethod
    def over(cls, keys: np.ndarray, documents: np.ndarray, firsts: np.ndarray) -> Shard:
        places = PerfectHash.over(keys)
        order = np.argsort(places.numbers(keys))
        return cls(places, keys[order, 1], documents[order], firsts[order])

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are in the index, and their numbers."""
        number = self.places.numbers(keys)
        known = np.flatnonzero(number >= 0)
        known = known[self.fingerprints[number[known]] == keys[known, 1]]
        return known, number[known]


SHARD_SCHEMA = "shard long, sizes array<long>, taken binary, fingerprints binary, documents binary, firsts binary"


def line_index(lines: DataFrame) -> DataFrame:
    """One row of arrays for each ``shard`` of the distinct keys ``high``, ``low`` with ``documents`` and ``first``."""

    def build(table: pa.Table) -> pa.Table:
        high, low, documents, firsts = (table.column(c).to_numpy() for c in ("high", "low", "documents", "first"))
        made = Shard.over(as_keys(high, low), documents, firsts)
        parts = [made.places.taken, made.fingerprints, made.documents, made.firsts]
        columns = [table.column("shard")[:1].combine_chunks(), pa.array([made.places.sizes], pa.list_(pa.int64()))]
        columns += [pa.array([p.tobytes()], pa.binary()) for p in parts]
        return pa.table(columns, ["shard", "sizes", "taken", "fingerprints", "documents", "firsts"])

    return lines.groupBy("shard").applyInArrow(build, SHARD_SCHEMA)


def drop_repeated_lines(
    docs: DataFrame,
    least_chars: int = LEAST_CHARS,
    least_documents: int = LEAST_DOCUMENTS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the lines that at least ``least_documents`` documents hold, except in the one with the
    smallest id, and with ``n_lines`` (before) and ``n_dropped``.

    Lines are compared without outer white space and with A-Z lower-cased; those of fewer than
    ``least_chars`` characters always stay.  Ids are integers.  Rows with one id are one document, and its
    lines stay in all of them if they stay in one.  A row without an id never is the one that keeps a line,
    unless no row with an id has it.  Null texts stay null and count as one empty line.
    Columns of the input with the names of the two counts are replaced.
    """
    ship_package(docs.sparkSession)
    names = [c for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
    other = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    rows = docs.select(other.alias("other"), F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    blocks = text_blocks(rows, BLOCK_BYTES)

    def keys_of(part: pa.RecordBatch) -> Iterator[tuple[int | None, list[bytes], list[bytes | None]]]:
        """Id, lines and keys of each document."""
        for i in range(part.num_rows):
            lines = (part.column("text")[i].as_py() or "").encode().split(b"\n")
            yield part.column("id")[i].as_py(), lines, [line_key(x, least_chars) for x in lines]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body in batch.column(0):
                holders: dict[bytes, tuple[int, int | None]] = {}
                for own, _, keys in keys_of(unpacked(body.as_py())):
                    for key in {k for k in keys if k}:
                        n, first = holders.get(key, (0, None))
                        holders[key] = (n + 1, own if first is None else first if own is None else min(own, first))
                high, low = np.frombuffer(b"".join(holders), np.int64).reshape(-1, 2).T
                documents, firsts = zip(*holders.values()) if holders else ([], [])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high), pa.array(low), pa.array(documents, pa.int64()), pa.array(firsts, pa.int64())],
                    ["high", "low", "documents", "first"],
                )
        release_memory()

    held = blocks.select("body").mapInArrow(count, "high long, low long, documents long, first long")
    lines = held.groupBy("high", "low").agg(F.sum("documents").alias("documents"), F.min("first").alias("first"))
    lines = persisted(lines.where((F.col("documents") >= least_documents) & F.col("first").isNotNull()), "repeated-lines")
    bits = max(LEAST_SHARDS, lines.count() // SHARD_LINES).bit_length()
    lines = lines.withColumn("shard", F.shiftrightunsigned("high", 64 - bits))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                wanted = {k for _, _, keys in keys_of(unpacked(body.as_py())) for k in keys if k}
                keys = np.frombuffer(b"".join(wanted), np.uint64).reshape(-1, 2)
                shard = (keys[:, 0] >> np.uint64(64 - bits)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                full, at = np.unique(shard[order], return_index=True)
                parts = [p.tobytes() for p in np.split(keys[order], at[1:])] if len(full) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full), pa.array(np.full(len(full), block)), pa.array(parts, pa.binary())], ["shard", "block", "asked"]
                )
        release_memory()

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["asked"] is None:
                    arrays = [np.frombuffer(row[c], np.int64) for c in ("documents", "firsts")]
                    places = PerfectHash(row["sizes"], np.frombuffer(row["taken"], np.uint64))
                    at, shard = row["shard"], Shard(places, np.frombuffer(row["fingerprints"], np.uint64), *arrays)
                elif row["shard"] == at:
                    asked = np.frombuffer(row["asked"], np.uint64).reshape(-1, 2)
                    known, number = shard.find(asked)
                    if len(known):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row["block"]])] + [pa.array([x.tobytes()]) for x in (asked[known], shard.firsts[number])],
                            ["block", "keys", "firsts"],
                        )
        release_memory()

    questions = blocks.select("block", "body").mapInArrow(ask, "shard long, block long, asked binary")
    # In each shard the index comes first, as it has no block, then the questions pass by one at a time.
    met = line_index(lines).unionByName(questions, allowMissingColumns=True)
    dealt = met.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("block"))
    answers = dealt.mapInArrow(answer, "block long, keys binary, firsts binary")
    answers = persisted(answers.groupBy("block").agg(F.collect_list(F.struct("keys", "firsts")).alias("answers")), "line-answers")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for body, found in zip(batch.column(0), batch.column(1).to_pylist()):
                part, first = unpacked(body.as_py()), {}
                for a in found or []:
                    keys = [a["keys"][i : i + 16] for i in range(0, len(a["keys"]), 16)]
                    first.update(zip(keys, np.frombuffer(a["firsts"], np.int64).tolist()))
                texts, counts = [], []
                for own, lines, keys in keys_of(part):
                    kept = [x for x, k in zip(lines, keys) if first.get(k, own) == own]
                    texts.append(b"\n".join(kept).decode())
                    counts.append((len(lines), len(lines) - len(kept)))
                n_lines, n_dropped = np.array(counts, np.int64).reshape(-1, 2).T
                texts = pa.array(texts, pa.string(), mask=part.column("text").is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays(
                    [part.column("other"), texts, pa.array(n_lines), pa.array(n_dropped)], ["other", "text", "n_lines", "n_dropped"]
                )
        release_memory()

    schema = f"other {rows.schema['other'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    done = blocks.join(answers, "block", "left").select("body", "answers").mapInArrow(cut, schema)
    back = {c: F.col(f"other.c{i}") for i, c in enumerate(names)} | {text_column: F.col("text")}
    return done.select(*[back[c].alias(c) for c in docs.columns if c in back], "n_lines", "n_dropped")


def dropped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines each document has and loses, with a digest of the text that is left."""
    done = drop_repeated_lines(spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text"))
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return done.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))
