"""Find and cut byte strings that occur more than once in a corpus, exactly.

The suffixes at the positions of a difference cover are named first: for any two positions
there is a shift, smaller than the cover's period, that takes both to sampled positions.
So two equal windows always hold equal names at sampled positions, and windows
around names that occur once cannot repeat.  The remaining suffixes, those next to a
repeated name, are then named by their whole window.  Equal names meet in one
place of the sorted order, and neighbours there are the repeats.

The same search also runs over words in place of bytes: a passage of so many words repeats
whatever its length in bytes, its case and the space between its words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.exchange import Keys, aligned, among, corpus_totals, counted, ranges_for, text_blocks, unpacked
from keyfold.llm.textops import BATCH_BYTES, BYTE_CODES, inverse_powers, mix, powers, release_memory, utf8, words
from keyfold.sources.feeds import table_path

WINDOW_BYTES = 400
COVER_STEP = 2
WORD_COVER_STEP = 0  # a period of 13, well below the words of a passage


def difference_cover(r: int = COVER_STEP) -> tuple[int, np.ndarray]:
    """A period and 6r + 4 residues whose differences give every residue (Colbourn and Ling)."""
    steps = [1] * r + [r + 1] + [2 * r + 1] * r + [4 * r + 3] * (2 * r + 1) + [2 * r + 2] * (r + 1) + [1] * r
    return 24 * r * r + 36 * r + 13, np.cumsum([0, *steps])


class Block:
    """The texts of one block with names for any of their substrings.

    The sums behind the names take eight bytes a symbol: ``forget`` them while another index is at work.
    """

    cover_step = COVER_STEP

    def __init__(self, texts: pa.Array, window: int):
        self.data, self.at = utf8(texts)
        self.size, self.window, self.sums = len(self.data), window, None
        self.period, self.cover = difference_cover(self.cover_step)

    def codes(self) -> np.ndarray:
        """A random number for each symbol."""
        return BYTE_CODES[self.data]

    def prepare(self) -> None:
        """Sum up the codes of the texts' symbols; a window is a number of symbols."""
        if self.sums is None:
            self.sums = np.zeros(self.size + 1, np.uint64)
            codes = self.codes()
            np.multiply(codes, powers(self.size), out=self.sums[1:])
            del codes
            np.cumsum(self.sums, out=self.sums)

    def forget(self) -> None:
        self.sums = None

    def names(self, start: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Equal for equal substrings of one length, different otherwise."""
        self.prepare()
        found = (self.sums[start + length] - self.sums[start]) * inverse_powers(self.size + 1)[start]
        return mix(found ^ (np.asarray(length, np.uint64) << np.uint64(1)))

    def whole(self) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the texts that are long enough to hold a window, and names of these whole texts."""
        rows = np.flatnonzero(np.diff(self.at) >= self.window)
        return rows, self.names(self.at[rows], np.diff(self.at)[rows]) ^ np.uint64(1)

    def sampled(self) -> np.ndarray:
        """Positions of the cover whose name fits into their text."""
        there = (np.arange(0, self.size, self.period)[:, None] + self.cover[None, :]).ravel()
        there = there[there < self.size]
        ends = self.at[np.searchsorted(self.at, there, "right")]
        return there[there + self.window - self.period + 1 <= ends]

    def suspects(self, repeated: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Starts of windows, in the texts ``rows``, that hold a sampled position with a repeated name."""
        near = np.zeros(self.size + 1, np.int32)
        there = self.sampled()
        there = there[among(self.names(there, self.window - self.period + 1), repeated)]
        np.add.at(near, np.maximum(there - self.period + 1, 0), 1)
        np.add.at(near, there + 1, -1)
        possible = np.zeros(self.size, bool)
        for a, b in zip(self.at[rows].tolist(), self.at[rows + 1].tolist()):
            possible[a : b - self.window + 1] = True
        return np.flatnonzero(possible & (np.cumsum(near[:-1], out=near[:-1]) > 0))

    def removed(self, starts: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """Which bytes the windows at ``starts`` and the whole texts ``copies`` cover."""
        edge = np.zeros(self.size + 1, np.int32)
        edge[starts] += 1
        np.subtract.at(edge, starts + self.window, 1)
        out = np.cumsum(edge[:-1], out=edge[:-1]) > 0
        for a, b in zip(self.at[copies].tolist(), self.at[copies + 1].tolist()):
            out[a:b] = True
        return out


class WordBlock(Block):
    """The same for the texts' words: a substring is a run of words."""

    cover_step = WORD_COVER_STEP

    def __init__(self, texts: pa.Array, window: int):
        found = words(texts)
        self.at, self.starts, self.ends, self.hashes = found.at, found.starts, found.starts + found.lengths, found.hashes
        self.size, self.window, self.sums = len(found.hashes), window, None
        self.period, self.cover = difference_cover(self.cover_step)

    def codes(self) -> np.ndarray:
        return self.hashes

    def removed_bytes(self, starts: np.ndarray, copies: np.ndarray, size: int) -> np.ndarray:
        """Which of the texts' ``size`` bytes ``removed`` words cover, with the space between two of them."""
        gone = self.removed(starts, copies)
        ends = self.ends.copy()
        joined = np.flatnonzero(gone[:-1] & gone[1:])
        joined = joined[~np.isin(joined + 1, self.at)]
        ends[joined] = self.starts[joined + 1]
        edge = np.zeros(size + 1, np.int32)
        np.add.at(edge, self.starts[gone], 1)
        np.subtract.at(edge, ends[gone], 1)
        return np.cumsum(edge[:-1]) > 0


def _first_names(rows: pa.RecordBatch, window: int, passage: int | None) -> tuple[list[Block], Keys]:
    """A block by bytes, and by words if ``passage`` is given, with the names at its sampled positions and of its whole texts."""
    blocks, names = [], []
    for kind, size in ((Block, window), (WordBlock, passage)):
        if size:
            block = kind(rows.column("text"), size)
            names += [block.names(block.sampled(), block.window - block.period + 1), block.whole()[1]]
            if passage:
                block.forget()
            blocks.append(block)
    return blocks, counted(np.concatenate(names))


@dataclass
class Suspects:
    """What may repeat in a block: windows, by ``starts`` and ``names``, and the rows of texts that have a copy."""

    block: Block
    starts: np.ndarray
    names: np.ndarray
    copies: np.ndarray


def _suspects(rows: pa.RecordBatch, answers: list[dict], window: int, passage: int | None) -> list[Suspects]:
    """Suspects by bytes and by words.

    Of a group of copies only the first text has suspects, for other texts to be compared with.
    """
    blocks, (keys, _) = _first_names(rows, window, passage)
    enough, first, _ = aligned(answers)
    found = []
    for block in blocks:
        texts, names = block.whole()
        copied = among(names, keys[enough])
        leading = np.zeros(len(texts), bool)
        leading[np.unique(names, return_index=True)[1]] = True
        leading &= among(names, keys[enough & first])
        starts = block.suspects(keys[enough], texts[~copied | leading])
        found.append(Suspects(block, starts, block.names(starts, block.window), texts[copied]))
        block.forget()
    return found


def repeated_bytes(rows: DataFrame, window: int, cut, schema: str, passage: int | None = None) -> DataFrame:
    """Map ``cut(batch, removed, offsets)`` over all rows, with the repeated bytes marked.

    ``rows`` needs a ``text`` column.  A byte is marked if a string of ``window`` bytes that covers it
    also starts at another place of any text, or, with ``passage``, if a run of so many words does.
    """
    ship_package(rows.sparkSession)
    # Two indexes of a block need the memory of one twice as large.
    blocks = text_blocks(rows, BATCH_BYTES // 2 if passage else BATCH_BYTES)
    ranges = ranges_for(blocks)
    first = corpus_totals(blocks, lambda part: _first_names(part, window, passage)[1], ranges, least=2)

    def window_names(part: pa.RecordBatch, answers: list[dict]) -> Keys:
        return counted(np.concatenate([s.names for s in _suspects(part, answers, window, passage)]))

    second = corpus_totals(blocks.join(first, "block"), window_names, ranges, least=2)
    both = blocks.join(first, "block", "left").join(second.withColumnRenamed("answers", "windows"), "block", "left")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                body, answers, windows = [batch.column(k)[i].as_py() for k in range(3)]
                part = unpacked(body)
                found = _suspects(part, answers, window, passage)
                repeated = np.unique(np.concatenate([s.names for s in found]))[aligned(windows)[0]]
                again = [s.starts[among(s.names, repeated)] for s in found]
                block = found[0].block
                removed = block.removed(again[0], found[0].copies)
                for by_words, starts in zip(found[1:], again[1:]):
                    removed |= by_words.block.removed_bytes(starts, by_words.copies, block.size)
                yield cut(part, removed, block)
        release_memory()

    return both.select("body", "answers", "windows").mapInArrow(finish, schema)


def span_counts(removed: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Removed bytes and maximal removed runs of each text."""
    total = np.concatenate(([0], np.cumsum(removed)))
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    edges = at[:-1][np.diff(at) > 0]
    begins[edges] = removed[edges]
    runs = np.concatenate(([0], np.cumsum(begins)))
    return total[at[1:]] - total[at[:-1]], runs[at[1:]] - runs[at[:-1]]


def cut_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, text_column: str = "text", passage: int | None = None
) -> DataFrame:
    """``docs`` with the repeated strings cut out of the text, and ``n_removed`` (bytes), which replaces a column of that name.

    With ``passage``, runs of so many words that repeat are cut as well, however short they are in bytes.

    Every occurrence goes, the first one too.  A character that is cut through stays whole.
    Null texts stay null; repeated rows are copies of each other.
    """
    names = [c for c in docs.columns if c not in (text_column, "n_removed")]
    other = F.struct(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)])
    rows = docs.select(other.alias("other"), F.col(text_column).cast("string").alias("text"))

    def cut(part: pa.RecordBatch, removed: np.ndarray, block: Block) -> pa.RecordBatch:
        # A character goes only if all its bytes do.
        lead = np.flatnonzero((block.data & 0xC0) != 0x80)
        if len(lead):
            gone = np.logical_and.reduceat(removed, lead)
            removed = np.repeat(gone, np.diff(np.append(lead, len(removed))))
        counts, _ = span_counts(removed, block.at)
        kept = np.concatenate(([0], np.cumsum(~removed)))[block.at]
        left = block.data[~removed].tobytes()
        texts = [left[a:b].decode() for a, b in zip(kept[:-1].tolist(), kept[1:].tolist())]
        texts = pa.array([t if there else None for t, there in zip(texts, part.column("text").is_valid().to_pylist())], pa.string())
        return pa.RecordBatch.from_arrays([part.column("other"), texts, pa.array(counts)], ["other", "text", "n_removed"])

    schema = f"other {rows.schema['other'].dataType.simpleString()}, text string, n_removed long"
    found = repeated_bytes(rows, window, cut, schema, passage)
    back = {c: F.col(f"other.c{i}") for i, c in enumerate(names)} | {text_column: F.col("text")}
    return found.select(*[back[c].alias(c) for c in docs.columns if c in back], "n_removed")


def repeat_counts(docs: DataFrame, window: int = WINDOW_BYTES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What ``cut_repeats`` would remove byte by byte: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Null texts count as empty.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))

    def cut(part: pa.RecordBatch, removed: np.ndarray, block: Block) -> pa.RecordBatch:
        counts, spans = span_counts(removed, block.at)
        kept = np.concatenate(([0], np.cumsum(~removed)))[block.at].tolist()
        left = memoryview(block.data[~removed])
        digests = [hashlib.sha256(left[a:b]).hexdigest() for a, b in zip(kept[:-1], kept[1:])]
        return pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(np.diff(block.at)), pa.array(counts), pa.array(spans), pa.array(digests)],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return repeated_bytes(rows, window, cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated strings of 400 bytes in all documents."""
    return repeat_counts(spark.read.parquet(table_path(data_dir, "documents")))
