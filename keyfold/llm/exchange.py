"""Corpus-wide totals for the many small keys of packed text blocks.

Some statistics need a key for every word or position of a corpus.  A row for each would
cost far more than the keys themselves, so texts are packed into blocks of a few MB and a
block asks for all its keys at once: sorted 64-bit numbers, cut into ranges.  Each range
is summed over all blocks in one small task, and the totals go back to the blocks that asked.
A key that is everywhere is still one number per block, so no range outgrows the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.storage import persisted
from keyfold.llm.textops import BATCH_BYTES, by_bytes, release_memory, utf8

LEAST_RANGES = 512
RANGE_TEXT_BYTES = 8 << 20

Keys = tuple[np.ndarray, np.ndarray]


def text_blocks(rows: DataFrame, block_bytes: int = BATCH_BYTES) -> DataFrame:
    """Pack rows with a ``text`` column into compressed blocks, written to the work folder.

    Returns ``block``, ``bytes`` (of text) and ``body`` (see ``unpacked``).
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def block() -> pa.RecordBatch:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_table(pa.Table.from_batches(held).combine_chunks())
            return pa.RecordBatch.from_arrays([pa.array([size]), pa.array([sink.getvalue().to_pybytes()])], ["bytes", "body"])

        for batch in by_bytes(batches, "text", block_bytes):
            own = len(utf8(batch.column(batch.schema.get_field_index("text")))[0])
            if held and size + own > block_bytes:
                yield block()
                held, size = [], 0
            held.append(batch)
            size += own
        if held:
            yield block()

    packed = rows.mapInArrow(pack, "bytes long, body binary").withColumn("block", F.monotonically_increasing_id())
    return persisted(packed, "text-blocks")


def unpacked(body: bytes) -> pa.RecordBatch:
    """The rows of one block."""
    table = pa.ipc.open_stream(body).read_all().combine_chunks()
    return table.to_batches()[0]


def ranges_for(blocks: DataFrame) -> int:
    """A power of two of key ranges, so many that a range stays small however large the corpus is."""
    total = blocks.agg(F.sum("bytes")).first()[0] or 0
    return 1 << max(LEAST_RANGES, total // RANGE_TEXT_BYTES).bit_length() - 1


def counted(keys: np.ndarray, counts: np.ndarray | None = None) -> Keys:
    """Distinct keys in ascending order with their counts."""
    if counts is None:
        found, times = np.unique(keys, return_counts=True)
        return found, times.astype(np.int64)
    found, place = np.unique(keys, return_inverse=True)
    return found, np.bincount(place, counts, len(found)).astype(np.int64)


def corpus_totals(
    blocks: DataFrame, ask: Callable[..., Keys], ranges: int, least: int, totals_too: bool = False
) -> DataFrame:
    """Which keys of each block reach a total of ``least`` over all blocks.

    ``ask`` gets a block's rows, then the values of any further columns of ``blocks``, and
    returns distinct ascending keys with counts.  The result, written to the work folder, has a row
    for each ``block`` with ``answers``.  They hold a bit or a number for each key but not the keys
    themselves, which the block can name again: see ``aligned``.
    """
    columns = ["block", "body"] + [c for c in blocks.columns if c not in ("block", "body", "bytes")]
    shift = np.uint64(64 - (ranges.bit_length() - 1))

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block, body, *earlier = [batch.column(k)[i].as_py() for k in range(batch.num_columns)]
                keys, counts = ask(unpacked(body), *earlier)
                if not len(keys):
                    continue
                cuts = np.searchsorted(keys >> shift, np.arange(ranges + 1, dtype=np.uint64))
                full = np.flatnonzero(np.diff(cuts))
                spans = list(zip(cuts[full].tolist(), cuts[full + 1].tolist()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int64()), pa.array(np.full(len(full), block))]
                    + [pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (keys, counts)],
                    ["range", "block", "keys", "counts"],
                )
        release_memory()

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def answer() -> pa.RecordBatch:
            keys = [np.frombuffer(r[2], np.uint64) for r in held]
            found, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
            total = np.bincount(place, np.concatenate([np.frombuffer(r[3], np.int64) for r in held]), len(found)).astype(np.int64)
            owner = np.zeros(len(place), bool)
            owner[first] = True
            enough, ends = total[place] >= least, np.cumsum([len(k) for k in keys]).tolist()
            spans = [slice(a, b) for a, b in zip([0, *ends], ends)]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[1] for r in held]), pa.array([r[0] for r in held]), pa.array([len(k) for k in keys])]
                + [pa.array([np.packbits(x[a]).tobytes() for a in spans], pa.binary()) for x in (enough, owner)]
                + [pa.array([total[place[a]].tobytes() if totals_too else b"" for a in spans], pa.binary())],
                ["block", "range", "size", "enough", "first", "totals"],
            )

        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                if held and row[0] != held[0][0]:
                    yield answer()
                    held = []
                held.append(row)
        if held:
            yield answer()
            held = []
        release_memory()

    asked = blocks.select(*columns).mapInArrow(requests, "range long, block long, keys binary, counts binary")
    dealt = asked.repartition("range").sortWithinPartitions("range", "block")
    found = dealt.mapInArrow(totals, "block long, range long, size long, enough binary, first binary, totals binary")
    answer = F.struct("range", "size", "enough", "first", "totals")
    return persisted(found.groupBy("block").agg(F.collect_list(answer).alias("answers")), "answers")


def aligned(answers: list[dict] | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each key that the block asked for, in ascending order: whether its total is enough, whether this is
    the first block that has it, and the total (if it was asked for)."""
    parts = sorted(answers or [], key=lambda a: a["range"])
    bits = [
        np.concatenate([np.zeros(0, np.uint8), *[np.unpackbits(np.frombuffer(a[k], np.uint8), count=a["size"]) for a in parts]])
        for k in ("enough", "first")
    ]
    return bits[0].astype(bool), bits[1].astype(bool), np.frombuffer(b"".join([a["totals"] for a in parts]), np.int64)


def among(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which of ``keys`` are in the ascending array ``known``."""
    if not len(known):
        return np.zeros(len(keys), bool)
    return known[np.minimum(np.searchsorted(known, keys), len(known) - 1)] == keys
