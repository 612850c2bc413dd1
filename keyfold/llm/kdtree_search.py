"""Exact top-k inner-product search with one k-d tree per shard of vectors.

A shard is a run of rows of one input partition, so building the trees shuffles
nothing.  Each tree splits its vectors at medians of the widest component down to
small leaves with tight bounding boxes.  A query visits boxes best first, by
the largest inner product that a box allows, and stops when no box can beat its
k-th best score.  That score is handed on from shard to shard within a task, so later
trees are cut sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.llm.storage import persisted
from keyfold.sources.feeds import table_path

SHARD_ROWS = 8192
QUERY_ROWS = 2048
LEAF_ROWS = 256
SHARDS_PER_TASK = 4
SCALE = 256

ARRAYS = ("ids", "vectors", "ends", "low", "high")
TREE_SCHEMA = "shard string, dims int, rows int, " + ", ".join(f"{a} binary" for a in ARRAYS)


def build_tree(ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> dict[str, np.ndarray]:
    """Order the rows by leaf; give each leaf's end and bounding box."""
    order, ends, stack = [], [], [np.arange(len(ids))]
    while stack:
        rows = stack.pop()
        if len(rows) > leaf_rows:
            spread = np.ptp(vectors[rows], axis=0)
            widest = int(spread.argmax())
            if spread[widest] > 0:
                half = len(rows) // 2
                parted = rows[np.argpartition(vectors[rows, widest], half)]
                stack += [parted[half:], parted[:half]]
                continue
        order.append(rows)
        ends.append(len(rows))
    rows, ends = np.concatenate(order), np.cumsum(ends)
    starts = np.concatenate(([0], ends[:-1]))
    ids, vectors = ids[rows], vectors[rows]
    return {
        "ids": ids,
        "vectors": vectors,
        "ends": ends,
        "low": np.minimum.reduceat(vectors, starts),
        "high": np.maximum.reduceat(vectors, starts),
    }


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and floor(scale * x) of the vectors without nulls and non-finite components, padded with zeros."""
    rows = [
        (i, v)
        for i, v in zip(ids.to_pylist(), vectors.to_pylist())
        if i is not None and v is not None and None not in v
    ]
    out = np.zeros((len(rows), max([1, *(len(v) for _, v in rows)])))
    for k, (_, v) in enumerate(rows):
        out[k, : len(v)] = v
    finite = np.isfinite(out).all(axis=1)
    return np.array([i for i, _ in rows], np.int64)[finite], np.floor(scale * out[finite])


def shard_trees(vectors: DataFrame, scale: float = SCALE, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard of at most ``shard_rows`` vectors, with its tree as packed arrays."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part, made, held, count = TaskContext.get().partitionId(), 0, [], 0

        def tree() -> pa.RecordBatch:
            width = max(v.shape[1] for _, v in held)
            block = np.concatenate([np.pad(v, ((0, 0), (0, width - v.shape[1]))) for _, v in held])
            t = build_tree(np.concatenate([i for i, _ in held]), block)
            columns = [pa.array([f"{part}-{made}"]), pa.array([width], pa.int32()), pa.array([len(block)], pa.int32())]
            columns += [pa.array([t[a].tobytes()]) for a in ARRAYS]
            return pa.RecordBatch.from_arrays(columns, ["shard", "dims", "rows", *ARRAYS])

        for batch in batches:
            for at in range(0, batch.num_rows, shard_rows):
                piece = batch.slice(at, shard_rows)
                found = whole_vectors(piece.column(0), piece.column(1), scale)
                if not len(found[0]):
                    continue
                if count + len(found[0]) > shard_rows:
                    yield tree()
                    made, held, count = made + 1, [], 0
                held.append(found)
                count += len(found[0])
        if held:
            yield tree()

    return vectors.mapInArrow(build, TREE_SCHEMA)


class Shard:
    """A packed tree with the search over it."""

    def __init__(self, row: dict):
        self.ids, self.ends = (np.frombuffer(row[k], np.int64) for k in ("ids", "ends"))
        self.vectors, self.low, self.high = (
            np.frombuffer(row[k]).reshape(-1, row["dims"]) for k in ("vectors", "low", "high")
        )
        self.starts = np.concatenate(([0], self.ends[:-1]))

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The largest inner product that each leaf's box allows each query."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def search(self, own: np.ndarray, queries: np.ndarray, best: np.ndarray, best_ids: np.ndarray) -> None:
        """Bring this shard's results into each query's best scores and ids (both updated in place)."""
        width = min(queries.shape[1], self.vectors.shape[1])
        queries = np.pad(queries[:, :width], ((0, 0), (0, self.vectors.shape[1] - width)))
        k, bounds = best.shape[1], self.bounds(queries)
        order = np.argsort(-bounds, axis=1, kind="stable")
        for nearest in order.T:
            limit = np.take_along_axis(bounds, nearest[:, None], axis=1)[:, 0]
            open_rows = np.flatnonzero(limit >= best[:, -1])
            if not len(open_rows):
                break
            by_leaf = open_rows[np.argsort(nearest[open_rows], kind="stable")]
            for rows in np.split(by_leaf, np.flatnonzero(np.diff(nearest[by_leaf])) + 1):
                span = slice(self.starts[nearest[rows[0]]], self.ends[nearest[rows[0]]])
                ids = self.ids[span]
                scores = queries[rows] @ self.vectors[span].T
                scores[own[rows][:, None] == ids] = -np.inf
                better = (scores >= best[rows, -1:]).any(axis=1)
                rows, scores = rows[better], scores[better]
                scores = np.concatenate([best[rows], scores], axis=1)
                ids = np.concatenate([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
                top = np.lexsort((ids, -scores))[:, :k]
                best[rows] = np.take_along_axis(scores, top, axis=1)
                best_ids[rows] = np.take_along_axis(ids, top, axis=1)


def query_blocks(queries: DataFrame, scale: float) -> DataFrame:
    """Queries packed into rows of at most ``QUERY_ROWS``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                piece = batch.slice(at, QUERY_ROWS)
                ids, found = whole_vectors(piece.column(0), piece.column(1), scale)
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([ids.tobytes()]), pa.array([found.tobytes()])], ["own", "asked"]
                    )

    return queries.mapInArrow(pack, "own binary, asked binary").withColumn("block", F.monotonically_increasing_id())


def search_pairs(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of each query over the shards that a task holds next to its block."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = own = asked = best = best_ids = None

        def found() -> pa.RecordBatch:
            row, place = np.nonzero(best > -np.inf)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(row), block)), pa.array(row), pa.array(own[row])]
                + [pa.array(best_ids[row, place]), pa.array(best[row, place].astype(np.int64))],
                ["block", "row", "query_id", "vec_id", "score"],
            )

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i].as_py() for j, name in enumerate(batch.schema.names)}
                if row["block"] != block:
                    if block is not None:
                        yield found()
                    block, own = row["block"], np.frombuffer(row["own"], np.int64)
                    asked = np.frombuffer(row["asked"]).reshape(len(own), -1)
                    best = np.full((len(own), k), -np.inf)
                    best_ids = np.full((len(own), k), np.iinfo(np.int64).max)
                Shard(row).search(own, asked, best, best_ids)
        if block is not None:
            yield found()

    return pairs.mapInArrow(search, "block long, row long, query_id long, vec_id long, score long")


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: float = SCALE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Components are taken as floor(scale * x), so scores are whole numbers (exact
    below 2**53); ties go to the smaller id.  Returns ``query_id``, ``rank``, ``vec_id``
    and ``score``.  Rows whose vector or id is null, or whose vector holds a null
    or non-finite component, take no part.  Shorter vectors count as followed
    by zeros.  Rows with the query's own id are never its results; other repeated
    ids are candidates of their own, and every query row is answered on its own.
    An empty table on either side gives no rows.
    """
    ship_package(vectors.sparkSession)
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    trees = persisted(shard_trees(vectors.select(*columns), scale), "kd-trees")
    groups = -(-trees.select("shard").count() // SHARDS_PER_TASK)
    trees = trees.withColumn("group", F.pmod(F.xxhash64("shard"), F.lit(max(groups, 1))).cast("int"))
    asked = persisted(query_blocks(queries.select(*columns), scale), "kd-queries")
    # Every block of queries visits every group of shards once: the stated query set against all rows.
    visits = asked.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(max(groups, 1) - 1))))
    found = search_pairs(visits.join(trees, "group").drop("group", "shard", "rows"), k)
    best_first = Window.partitionBy("block", "row").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-scoring other vectors of every fiftieth vector."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
