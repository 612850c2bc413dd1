"""Find documents that hold passages of benchmark items, by SimHash over item-sized windows.

A window has as many words as the item it is compared with, or is a whole shorter document.  Its 64-bit SimHash is cut
into blocks, one more than the radius allows bits to differ, so fingerprints within the
radius agree in at least one block: looking each block up finds all of them.  Every hit is
verified by the exact weighted similarity of its five-word shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.textops import by_bytes, shingles, words
from keyfold.sources.feeds import table_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
RADIUS = 20  # bits; items just within the least similarity seldom differ in more
ITEMS_AT_ONCE = 20_000
LOOKUPS_AT_ONCE = 1 << 22
BITS = np.arange(64, dtype=np.uint64)


def simhash(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Bitwise majority of each run of shingle hashes; a repeated shingle votes as often as it occurs."""
    out = np.zeros(len(at) - 1, np.uint64)
    for bit in BITS:
        votes = np.concatenate(([0], np.cumsum((hashes >> bit & np.uint64(1)).astype(np.int32) * 2 - 1)))
        out |= (votes[at[1:]] > votes[at[:-1]]).astype(np.uint64) << bit
    return out


def blocks_of(fingerprints: np.ndarray, radius: int) -> np.ndarray:
    """The radius + 1 blocks of each fingerprint, numbered so that different blocks never look equal."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    parts = [
        (fingerprints >> np.uint64(a) & np.uint64((1 << (b - a)) - 1)) | np.uint64(i << 40) if b - a <= 40 else fingerprints
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
    ]
    return np.stack(parts, axis=1)


def similarity(left: np.ndarray, right: np.ndarray) -> float:
    """Weighted Jaccard similarity of two bags of shingles: shared occurrences over all occurrences."""
    a, n = np.unique(left, return_counts=True)
    b, m = np.unique(right, return_counts=True)
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    both = np.minimum(n[i], m[j]).sum()
    return float(both / max(len(left) + len(right) - both, 1))


@dataclass
class Items:
    """Benchmark items with their shingles and the index of their fingerprints' blocks."""

    ids: list
    lengths: np.ndarray
    bags: list[np.ndarray]
    radius: int

    def __post_init__(self):
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.bags]))
        self.table = np.zeros(1 << 22, bool)
        self.table[self.known >> np.uint64(42)] = True
        at = np.concatenate(([0], np.cumsum([len(b) for b in self.bags]))).astype(np.int64)
        self.prints = simhash(np.concatenate([np.zeros(0, np.uint64), *self.bags]), at)
        blocks = blocks_of(self.prints, self.radius)
        self.index = {}
        for size in np.unique(self.lengths):
            rows = np.flatnonzero(self.lengths == size)
            order = np.argsort(blocks[rows], axis=None, kind="stable")
            self.index[int(size)] = (blocks[rows].ravel()[order], rows[order // blocks.shape[1]])

    def shared(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of shingles that some item has too."""
        near = np.flatnonzero(self.table[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.known, hashes[near]), max(len(self.known) - 1, 0))
        return near[self.known[place] == hashes[near]] if len(self.known) else near[:0]

    def near(self, size: int, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a window and an item of its size whose fingerprints are within the radius."""
        keys, rows = self.index[size]
        step, found = max(1, LOOKUPS_AT_ONCE // len(keys)), [np.zeros((0, 2), np.int64)]
        for start in range(0, len(prints), step):
            blocks = blocks_of(prints[start : start + step], self.radius)
            low, high = (np.searchsorted(keys, blocks.ravel(), side) for side in ("left", "right"))
            counts = high - low
            window = np.repeat(np.arange(blocks.size) // blocks.shape[1], counts) + start
            item = rows[np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(low, counts)]
            close = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
            found.append(np.unique(np.stack([window[close], item[close]], axis=1), axis=0))
        pairs = np.concatenate(found)
        return pairs[:, 0], pairs[:, 1]


def item_windows(shared: np.ndarray, ends: np.ndarray, begins: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First shingles and sizes of the windows that can reach the least similarity with an item of ``size`` shingles.

    A window needs that share of an item's shingles, so only windows that start at a shared
    shingle, up to the allowed misses before it, and hold enough shared ones are worth a fingerprint.
    Leading misses are cheaper to shift away: a window is moved to start at its first shared shingle or
    to end at its last.  One that would leave its document is moved back to the document's edge, and a
    document smaller than the item is one window.
    """
    need = int(np.ceil(LEAST_SIMILARITY * size))
    owner = np.searchsorted(ends, shared, "right")
    first, last = begins[owner], np.maximum(ends[owner] - size, begins[owner])
    starts = np.unique(np.concatenate([np.minimum(shared, last), np.maximum(shared - size + 1, first)]))
    sizes = np.minimum(ends[np.searchsorted(ends, starts, "right")] - starts, size)
    held = np.searchsorted(shared, starts + sizes) - np.searchsorted(shared, starts)
    return starts[held >= need], sizes[held >= need]


def contaminated_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    radius: int = RADIUS,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``similarity`` and
    ``first_word`` (words before the best window).

    The similarity is that of five-word shingles, 0.8 or more, between the item and a window with as many words, or the whole of a shorter document.  An item
    with fewer words than a shingle, or without text or id, is never found; null and empty documents hold
    nothing.  Repeated documents are reported for each row, repeated items for each id.
    Items are looked up ``ITEMS_AT_ONCE`` at a time, which bounds what is broadcast.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    items = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull())
    parts = -(-items.count() // ITEMS_AT_ONCE) * 2 if items.count() > ITEMS_AT_ONCE else 1
    schema = ", ".join(
        ["doc_id " + rows.schema["doc_id"].dataType.simpleString(), "item_id " + items.schema["item_id"].dataType.simpleString()]
        + ["similarity double", "first_word long"]
    )
    found = None
    for part in range(parts):
        chosen = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow()
        some = _passages(rows, chosen, radius, schema)
        found = some if found is None else found.unionByName(some)
    return found


def _passages(rows: DataFrame, chosen: pa.Table, radius: int, schema: str) -> DataFrame:
    texts = chosen.column("text").combine_chunks()
    counted = words(texts) if len(chosen) else None
    hashes, first = shingles(counted, SHINGLE_WORDS) if counted else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    at = np.searchsorted(first, counted.at) if counted else np.zeros(1, np.int64)
    bags = [hashes[a:b] for a, b in zip(at[:-1], at[1:])]
    full = [i for i, b in enumerate(bags) if len(b)]
    ids = chosen.column("item_id").take(pa.array(full, pa.int64())).combine_chunks()
    items = rows.sparkSession.sparkContext.broadcast((ids, [bags[i] for i in full]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, bags = items.value
        known = Items(ids, np.array([len(b) for b in bags], np.int64), bags, radius)
        for batch in by_bytes(batches, "text"):
            found = words(batch.column(1))
            hashes, first = shingles(found, SHINGLE_WORDS)
            at = np.searchsorted(first, found.at)
            shared, best = known.shared(hashes), {}
            begins, ends = at[:-1], at[1:]
            for size in known.index if len(shared) else ():
                starts, sizes = item_windows(shared, ends, begins, size)
                if not len(starts):
                    continue
                edges = np.concatenate(([0], np.cumsum(sizes)))
                bag = hashes[np.arange(edges[-1]) + np.repeat(starts - edges[:-1], sizes)]
                prints = simhash(bag, edges)
                for w, i in zip(*known.near(size, prints)):
                    alike = similarity(bag[edges[w] : edges[w + 1]], known.bags[i])
                    row = int(np.searchsorted(ends, starts[w], "right"))
                    if alike >= LEAST_SIMILARITY and alike > best.get((row, i), (0,))[0]:
                        best[row, i] = (alike, int(first[starts[w]] - found.at[row]))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r for r, _ in best])), ids.take(pa.array([i for _, i in best]))]
                    + [pa.array([v[0] for v in best.values()]), pa.array([v[1] for v in best.values()])],
                    ["doc_id", "item_id", "similarity", "first_word"],
                )

    return rows.mapInArrow(search, schema)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents that hold a benchmark item."""
    docs, benchmark = (spark.read.parquet(table_path(data_dir, t)) for t in ("documents", "benchmark"))
    return contaminated_passages(docs, benchmark)
