"""Whiten embeddings with a covariance that is exact to the last bit.

Components become integers first: ``x = floor(64 * c) + 1000000``.  Each dimension is shifted
to start at zero, and its binary digits are packed across rows into 64-bit words, one plane per
digit.  The sum of products of two dimensions is then a sum of bit counts: for every pair of
planes, the ones they share, times both planes' weights.  Tasks count, Spark adds the totals, and
the covariance is centred as integers before its eigenvectors are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.config import ship_package
from keyfold.sources.feeds import table_path

STEPS = 64
OFFSET = 1_000_000
COMPONENTS = 16
ROWS_AT_ONCE = 4096
# Larger products of a component and STEPS are no longer exact as doubles.
LARGEST = float(1 << 52)


def as_integers(vectors: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length of the vectors: the length, their rows, and their components as integers.

    Vectors that are null, empty, or hold null, non-finite or too large components are left out.
    """
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        flat = vectors.take(pa.array(rows)).flatten().cast(pa.float64())
        values = pc.fill_null(flat, np.nan).to_numpy(zero_copy_only=False).reshape(-1, length) * STEPS
        fine = (np.abs(values) < LARGEST).all(axis=1)
        if fine.any():
            yield length, rows[fine], np.floor(values[fine]).astype(np.int64) + OFFSET


def bit_counts(values: np.ndarray, dimension: np.ndarray, digit: np.ndarray) -> np.ndarray:
    """Ones that each pair of bit planes shares (upper triangle); plane p is digit ``digit[p]`` of column ``dimension[p]``."""
    bits = (values.T[dimension] >> digit[:, None]).astype(np.uint8) & 1
    packed = np.packbits(bits, axis=1)
    planes = np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)
    counts = np.zeros((len(planes), len(planes)), np.int64)
    for p, plane in enumerate(planes):
        counts[p, p:] = np.bitwise_count(planes[p:] & plane).sum(axis=1, dtype=np.int64)
    return counts


def weighted(counts: np.ndarray, dimension: np.ndarray, digit: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns from the counts of their planes."""
    counts = counts + np.triu(counts, 1).T
    weights = np.array([1 << int(d) for d in digit], object)
    first = np.flatnonzero(np.diff(dimension, prepend=-1))
    products = counts.astype(object) * weights[:, None] * weights[None, :]
    return np.add.reduceat(np.add.reduceat(products, first, axis=0), first, axis=1)


@dataclass
class Whitening:
    """A fitted transformation: ``n`` distinct vectors with ``sums`` above ``low``, and scaled eigenvectors."""

    n: int
    low: np.ndarray
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float | None

    def deviations(self, x: np.ndarray) -> np.ndarray:
        """``n`` times the difference of each vector from the mean, exactly."""
        return self.n * (x - self.low) - self.sums


def _ranges(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray] | None:
    """Least and largest integer of every dimension, over the vectors of the most frequent length."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in as_integers(batch.column(0)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(length, v)) for v in (length, len(rows))]
                    + [pa.array(v) for v in (np.arange(length), x.min(axis=0), x.max(axis=0))],
                    ["length", "rows", "dimension", "low", "high"],
                )

    found = vectors.mapInArrow(ranges, "length long, rows long, dimension long, low long, high long")
    by_length = found.groupBy("length", "dimension").agg(F.sum("rows").alias("rows"), F.min("low").alias("low"), F.max("high").alias("high"))
    usual = by_length.where("dimension = 0").orderBy(F.desc("rows"), F.desc("length")).select("length").first()
    if usual is None:
        return None
    rows = by_length.where(F.col("length") == usual[0]).orderBy("dimension").select("low", "high").collect()
    low, high = np.array(rows, np.int64).T
    return low, high


def fit_whitening(
    embeddings: DataFrame, vector_column: str = "embedding", components: int = COMPONENTS
) -> Whitening | None:
    """Fit on every distinct integer vector once; None if there is no usable vector.

    Vectors of another length than the most frequent one (the longest of equally frequent ones)
    take no part.  A direction in which the vectors don't differ can't be scaled to one: its
    ``scaled`` column is not a number.
    """
    ship_package(embeddings.sparkSession)
    vectors = embeddings.select(F.col(vector_column).alias("vector"))
    found = _ranges(vectors)
    if found is None:
        return None
    low, high = found
    size = len(low)
    width = np.dtype(f"<u{next(b for b in (1, 2, 4, 8) if int((high - low).max()) < 1 << 8 * b)}")
    # One more column that is always 1: its products are the sums of the others and the number of rows.
    digits = [int(d).bit_length() for d in high - low] + [1]
    digits = [max(d, 1) for d in digits]
    dimension = np.repeat(np.arange(size + 1), digits)
    digit = np.concatenate([np.arange(d) for d in digits])

    def shifted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, x in as_integers(batch.column(0)):
                if length == size:
                    packed = (x - low).astype(width).tobytes()
                    step = size * width.itemsize
                    parts = [packed[i : i + step] for i in range(0, len(packed), step)]
                    yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary())], ["packed"])

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(digit), len(digit)), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                packed = b"".join(batch.column(0).slice(at, ROWS_AT_ONCE).to_pylist())
                values = np.frombuffer(packed, width).reshape(-1, size).astype(np.int64)
                counts += bit_counts(np.pad(values, ((0, 0), (0, 1)), constant_values=1), dimension, digit)
        if counts.any():
            i, j = np.triu_indices(size + 1)
            total = [Decimal(v) for v in weighted(counts, dimension, digit)[i, j]]
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total, pa.decimal128(38, 0))], ["i", "j", "total"])

    distinct = vectors.mapInArrow(shifted, "packed binary").distinct()
    totals = distinct.mapInArrow(products, "i long, j long, total decimal(38,0)")
    sums = np.zeros((size + 1, size + 1), object)
    for i, j, total in totals.groupBy("i", "j").agg(F.sum("total")).collect():
        sums[i, j] = sums[j, i] = int(total)
    n, own = sums[size, size], sums[size, :size]
    centred = n * sums[:size, :size] - own[:, None] * own[None, :]
    covariance = np.array([[v / (n * n) for v in row] for row in centred.tolist()], float)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    trace = float(np.trace(covariance))
    flat = values <= trace * size * np.finfo(float).eps
    scaled = directions / np.sqrt(np.where(flat, np.nan, values))
    whitened = scaled[:, ~flat].T @ covariance @ scaled[:, ~flat]
    error = float(np.abs(whitened - np.eye(len(whitened))).max()) if len(whitened) else None
    explained = values / trace if trace else np.full(len(values), np.nan)
    return Whitening(n, low, own.astype(np.int64), scaled, explained, error)


def whitened(
    embeddings: DataFrame, fit: Whitening, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Every usable vector's id, ``whitened`` (its components in the fitted directions) and ``deviation``.

    ``deviation`` is the exact sum of squares of n times the vector's difference from the mean, null where a
    long can't hold it.  A component without variance is null.  Repeated rows and rows without an id stay.
    """
    ship_package(embeddings.sparkSession)
    rows = embeddings.select(F.col(id_column).alias("vec_id"), F.col(vector_column).alias("vector"))
    kind = rows.schema["vec_id"].dataType.simpleString()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, kept, x in as_integers(batch.column(1)):
                if length != len(fit.low):
                    continue
                away = fit.deviations(x)
                squares, fits = (away * away).sum(axis=1), (away.astype(float) ** 2).sum(axis=1) < float(1 << 63) * (1 - 1e-9)
                values = (away / fit.n) @ fit.scaled
                ends = np.arange(len(kept) + 1, dtype=np.int32) * values.shape[1]
                flat = values.ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(kept)), pa.array(squares, mask=~fits)]
                    + [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, mask=np.isnan(flat)))],
                    ["vec_id", "deviation", "whitened"],
                )

    return rows.mapInArrow(project, f"vec_id {kind}, deviation long, whitened array<double>")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings, one row each, with what each component explains."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    fit = fit_whitening(embeddings)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return spark.createDataFrame([], schema)
    explained = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in fit.explained])
    rows = whitened(embeddings, fit).select("*", F.posexplode("whitened").alias("place", "value"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained, "place").alias("explained"),
        F.lit(fit.identity_error).cast("double").alias("identity_error"),
    )
