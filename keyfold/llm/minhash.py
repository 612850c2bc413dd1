"""Near-duplicate documents: circulant MinHash, banding and exact Jaccard checks.

All coordinates of a signature come from two permutations of 32-bit numbers: the first
shuffles the shingles once, the second is shifted by one more step for every
coordinate.  Texts that share a band fall into a common candidate cluster.  Texts with common
boilerplate can chain unlike ones into a large cluster, so the texts of a large one are tied anew, and
only where they share a band and nearly as many coordinates as linked texts do.  Inside a
cluster the full shingle sets are compared exactly, in blocks of bounded size, and
only links that connect something new are kept, so a group of thousands of near copies
gives thousands of rows and not millions of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.storage import persisted
from keyfold.llm.textops import by_bytes, mix, release_memory, shingles, words
from keyfold.operators.graph import linked_through, star_components
from keyfold.sources.feeds import table_path

BAND_ROWS = 7
MISSED = 1e-5
BLOCK_TEXTS = 64
BLOCK_SIGNATURES = 1024
MARKS = 1 << 20
SHIFT = np.uint32(0x9E3779B1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's set starts.

    A text with fewer words than ``size`` has its whole word sequence as its one shingle, and one
    without words has the empty set.
    """
    found = words(texts)
    hashes, first = shingles(found, size)
    at = np.searchsorted(first, found.at)
    short = np.flatnonzero((np.diff(found.at) < size) & (np.diff(found.at) > 0))
    if len(short):
        own = []
        for row in short:
            h = np.uint64(found.at[row + 1] - found.at[row])
            for w in found.hashes[found.at[row] : found.at[row + 1]]:
                h = mix(np.array([h ^ w]))[0]
            own.append(h)
        hashes = np.insert(hashes, at[short], own)
        at = at + np.concatenate(([0], np.cumsum(np.isin(np.arange(len(texts)), short))))
    hashes = hashes.copy()
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[at[:-1][np.diff(at) > 0]] = True
    return hashes[new], np.concatenate(([0], np.cumsum(new)))[at]


def digests(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets; the empty set gives 0."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    out = mix(total[at[1:]] - total[at[:-1]] + np.diff(at).astype(np.uint64))
    return np.where(np.diff(at) > 0, out, np.uint64(0)).view(np.int64)


def signatures(hashes: np.ndarray, at: np.ndarray, coordinates: int) -> np.ndarray:
    """A row of minima for each non-empty set: coordinate k takes the second permutation shifted by k."""
    starts = at[:-1][np.diff(at) > 0]
    shuffled = (mix(hashes) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((coordinates, len(starts)), np.uint32)
    y, z = np.empty_like(shuffled), np.empty_like(shuffled)
    for k in range(coordinates if len(starts) else 0):
        np.add(shuffled, np.uint32(k * int(SHIFT) & 0xFFFFFFFF), out=y)
        np.right_shift(y, np.uint32(16), out=z)
        np.bitwise_xor(y, z, out=y)
        np.multiply(y, np.uint32(0x7FEB352D), out=y)
        np.right_shift(y, np.uint32(15), out=z)
        np.bitwise_xor(y, z, out=y)
        np.multiply(y, np.uint32(0x846CA68B), out=y)
        out[k] = np.minimum.reduceat(y, starts)
    return out.T


def bands_needed(threshold: float) -> int:
    """So many bands that a pair at the threshold shares none with a chance below ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - threshold**BAND_ROWS))


def least_agreement(threshold: float, coordinates: int) -> int:
    """So many equal coordinates that a pair at the threshold has fewer with a chance of about ``MISSED``."""
    spread = math.sqrt(threshold * (1 - threshold) * coordinates)
    return math.floor(threshold * coordinates + NormalDist().inv_cdf(MISSED) * spread)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One key for each band of each signature."""
    bands = signature.reshape(len(signature), signature.shape[1] // BAND_ROWS, BAND_ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for i in range(BAND_ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return key.view(np.int64)


def linked_sets(sets: list[np.ndarray], share: tuple[int, int]) -> np.ndarray:
    """For each set the index of the first one it is connected to, by links inside the list.

    A link needs share[1] * intersection >= share[0] * union.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times[place] > 1
    shared = np.zeros((n, n), np.float32)
    if common.any():
        column = (np.cumsum(times > 1) - 1)[place[common]]
        order = np.argsort(column, kind="stable")
        column, rows = column[order], owner[common][order]
        for low in range(0, int(column[-1]) + 1, 8192):
            a, b = np.searchsorted(column, [low, low + 8192])
            there = np.zeros((n, 8192), np.float32)
            there[rows[a:b], column[a:b] - low] = 1
            shared += there @ there.T
    both = np.rint(shared).astype(np.int64)
    link = both * share[1] >= share[0] * (sizes[:, None] + sizes[None, :] - both)
    root = np.full(n, -1)
    for first in range(n):
        if root[first] < 0:
            reached, new = np.zeros(n, bool), np.zeros(n, bool)
            new[first] = True
            while new.any():
                reached |= new
                new = link[new].any(axis=0) & ~reached
            root[reached] = first
    return root


def linked_signatures(signatures: np.ndarray, least: int) -> np.ndarray:
    """For each signature the index of the first one it is connected to, by pairs with ``least`` equal coordinates."""
    root, left = np.arange(len(signatures)), np.arange(len(signatures))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            alike = np.count_nonzero(signatures[left] == signatures[reached.pop()], axis=1) >= least
            root[left[alike]] = first
            reached.extend(left[alike])
            left = left[~alike]
    return root


def near_duplicates(
    docs: DataFrame,
    words_per_shingle: int = 5,
    share: tuple[int, int] = (80, 100),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``text_set`` and ``component_id``.

    Two documents are linked when ``share`` (numerator, denominator) of the union of their shingle sets is
    common to both.  ``component_id`` is the smallest id reachable over links, the document's
    own id included.  Null and empty texts have no shingles and are linked with
    nothing.  Repeated rows are copies of each other.  A row without an id gets the component of the
    documents with an equal shingle set, and null if there are none.  ``text_set`` is equal for
    equal shingle sets.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands = bands_needed(share[0] / share[1])
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 1 << 20):
            hashes, at = shingle_sets(batch.column(1), words_per_shingle)
            signature = signatures(hashes, at, bands * BAND_ROWS)
            keys = band_keys(signature)
            ends = np.concatenate(([0], np.cumsum(np.where(np.diff(at) > 0, bands, 0))))
            keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.ravel()))
            # A byte of each coordinate is enough to compare whole signatures.
            short = [(ends * BAND_ROWS).astype(np.int32), signature.astype(np.uint8, order="C")]
            short = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, *map(pa.py_buffer, short)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(at)), pa.array(digests(hashes, at)), keys, short],
                ["doc_id", "n_shingles", "text_set", "bands", "signature"],
            )

    signed = persisted(
        rows.mapInArrow(sign, f"doc_id {kind}, n_shingles long, text_set long, bands array<long>, signature binary"),
        "signatures",
    )
    full = signed.where("n_shingles > 0")
    # One document stands for all with the same set.
    chosen = full.groupBy("text_set").agg(F.min("doc_id").alias("doc_id"))
    standing = full.join(chosen, ["text_set", "doc_id"])
    kept_bands = standing.select("text_set", F.explode("bands").alias("band"))
    candidates = star_components(linked_through(kept_bands, "text_set", "band"))
    candidates = parted_clusters(candidates, standing, least_agreement(share[0] / share[1], bands * BAND_ROWS))
    clusters = persisted(candidates.join(chosen, F.col("node") == F.col("text_set")).select("doc_id", "text_set", "component"), "clusters")
    links = exact_links(rows, clusters, words_per_shingle, share)
    joined = star_components(links)
    tops = chosen.join(joined, F.col("text_set") == F.col("node"), "left")
    tops = tops.select("text_set", F.coalesce("component", "text_set").alias("top"), "doc_id")
    least = tops.groupBy("top").agg(F.min("doc_id").alias("component_id"))
    named = tops.join(least, "top").select(F.col("text_set").alias("set_"), "component_id")
    out = full.join(named, F.col("text_set") == F.col("set_"), "left").select(
        "doc_id", "n_shingles", "text_set", "component_id"
    )
    alone = signed.where("n_shingles = 0").select("doc_id", "n_shingles", "text_set", F.col("doc_id").alias("component_id"))
    return out.unionByName(alone)


def parted_clusters(clusters: DataFrame, standing: DataFrame, least: int) -> DataFrame:
    """``node`` and ``component`` again, with clusters of over ``BLOCK_TEXTS`` texts parted.

    Their texts stay together only over pairs that share a band and ``least`` coordinates.  ``standing`` has
    one document for each set, so that a text with many copies is no hot key.
    """
    large = F.count("*") > BLOCK_TEXTS
    sizes = persisted(clusters.groupBy("component").agg(large.alias("large")), "cluster-sizes")
    if not sizes.where("large").head(1):
        return clusters
    nodes = clusters.join(sizes, "component")
    wide = nodes.where("large").select(F.col("node").alias("text_set"))
    rows = standing.join(wide, "text_set", "left_semi").select("text_set", "signature", "bands")
    rows = persisted(rows, "large-clusters").select("text_set", "signature", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    blocks = shared.select("band", F.ceil(F.col("n") / BLOCK_SIGNATURES).cast("int").alias("blocks"))
    members = rows.join(blocks, "band").select(F.col("band").alias("component"), "blocks", "text_set", F.col("signature").alias("body"))

    def alike(signatures: list[bytes]) -> np.ndarray:
        return linked_signatures(np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1), least)

    return nodes.where("not large").select("node", "component").unionByName(star_components(block_links(members, alike)))


def exact_links(rows: DataFrame, clusters: DataFrame, size: int, share: tuple[int, int]) -> DataFrame:
    """Pairs of ``text_set`` values that hold each cluster's linked texts together.

    Each cluster is dealt into blocks of about ``BLOCK_TEXTS`` texts, and each pair of blocks is one
    small group of rows: however large a cluster is, no task needs all of it.
    """
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("blocks"))
    # Most texts are in no cluster; a fixed number of marks lets the scan drop them before the shuffle.
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS))
    marks = F.broadcast(clusters.select(mark.alias("mark")).distinct())
    rows = rows.withColumn("mark", mark).join(marks, "mark", "left_semi").drop("mark")
    texts = rows.join(clusters.join(sizes, "component"), "doc_id").select("text", "text_set", "component", "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            hashes, at = shingle_sets(batch.column(0), size)
            # A repeated id can bring another text along: only the one that was signed counts.
            same = np.flatnonzero(digests(hashes, at) == batch.column(1).to_numpy())
            found = pa.array([hashes[at[i] : at[i + 1]].tobytes() for i in same], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [found, *[batch.column(k).take(pa.array(same)) for k in (1, 2, 3)]], ["body", "text_set", "component", "blocks"]
            )

    full = texts.mapInArrow(sets, "body binary, text_set long, component long, blocks int")
    return block_links(full, lambda held: linked_sets([np.frombuffer(s, np.uint64) for s in held], share))


def block_links(members: DataFrame, linked: Callable[[list[bytes]], np.ndarray]) -> DataFrame:
    """Pairs of ``text_set`` values that hold the linked members of each ``component`` together.

    A component is dealt into its number of ``blocks``, and ``linked`` gets the ``body`` values of one pair of
    blocks at a time.  It returns for each the index of the first one it is connected to.
    """
    own = F.pmod(F.xxhash64("text_set"), F.col("blocks")).cast("int")
    full = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    dealt = full.select(pair.alias("pair"), "text_set", "body").repartition("pair").sortWithinPartitions("pair", "text_set")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, held = None, {}

        def found() -> pa.RecordBatch:
            ids = np.array(list(held), np.int64)
            first = linked(list(held.values()))
            tied = np.flatnonzero(first != np.arange(len(ids)))
            return pa.RecordBatch.from_arrays([pa.array(ids[tied]), pa.array(ids[first[tied]])], ["left", "right"])

        for batch in batches:
            for p, i, s in zip(*[batch.column(k).to_pylist() for k in range(3)]):
                if p != pair:
                    if len(held) > 1:
                        yield found()
                    pair, held = p, {}
                held[i] = s
        if len(held) > 1:
            yield found()
        held = {}
        release_memory()

    return dealt.mapInArrow(link, "left long, right long")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, 85 of 100 in common."""
    found = near_duplicates(spark.read.parquet(table_path(data_dir, "documents")), 3, (85, 100))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
