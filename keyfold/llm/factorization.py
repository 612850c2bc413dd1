"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their first 4, 5 and 6 bytes, hashed
into a fixed number of buckets.  The machine adds a weight per term and, through short
factors, a weight for every pair of terms, so a combination can count for more than its
parts.  It learns from a bounded sample of labelled rows; scoring runs over
all documents in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from keyfold.config import ship_package
from keyfold.llm.textops import by_bytes, prefixes, utf8, words
from keyfold.sources.feeds import table_path

BUCKET_BITS = 18
FACTORS = 4
PREFIXES = (4, 5, 6)
ROWS_PER_CLASS = 6000
LEAST_CHI_SQUARE = 16
# Log odds of every document where all labels are alike.
ALL_ONE = 7.0


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct term buckets of each text, and where each text's terms start."""
    found = words(texts)
    data, _ = utf8(texts)
    owner = found.documents().astype(np.uint64) << np.uint64(BUCKET_BITS)
    top = np.uint64(64 - BUCKET_BITS)
    keys, first = np.unique(owner | (found.hashes >> top), return_index=True)
    parts = [keys]
    for size in PREFIXES:
        long = first[found.lengths[first] >= size]
        parts.append(owner[long] | (prefixes(data, found.starts[long], size) >> top))
    keys = np.unique(np.concatenate(parts))
    at = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(BUCKET_BITS))
    return (keys & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int32), at


@dataclass
class Machine:
    """Bias, a weight per term and the terms' factors."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log odds of each document; one without terms gets the bias."""
        out = np.full(len(at) - 1, self.bias)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            v = self.factors[ids]
            sums = np.add.reduceat(v, at[full])
            pairs = (sums**2 - np.add.reduceat(v**2, at[full])).sum(axis=1) / 2
            out[full] += np.add.reduceat(self.weights[ids], at[full]) + pairs
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def telling_terms(ids: np.ndarray, marks: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which term buckets get a weight, and which get factors.

    A weight needs a share of documents that differs between the classes: without this
    test the many terms of a few documents each would explain the sample by heart.  Terms in a
    twentieth of all documents get factors as well: alone they say nothing, but a pair with
    them can.
    """
    size, n, positive = 1 << BUCKET_BITS, len(labels), labels.sum()
    there = np.bincount(ids, minlength=size)
    both = np.bincount(ids, marks, size)
    expected = there * positive / max(n, 1)
    spread = expected * (1 - positive / max(n, 1)) * (1 - there / max(n, 1)) + 1e-9
    telling = ((both - expected) ** 2 / spread > LEAST_CHI_SQUARE) & (there > 2)
    return telling, telling | (there > max(n / 20, 2))


def fit(
    ids: np.ndarray, at: np.ndarray, labels: np.ndarray, share: float, epochs: int = 15, rate: float = 0.2, batch: int = 128
) -> Machine:
    """Adaptive gradient descent on the log loss.

    ``share`` is the positive share among all labelled rows, to which the bias is set
    after training on a sample with other shares.
    """
    size, rng = 1 << BUCKET_BITS, np.random.default_rng(7)
    if not 0 < labels.sum() < len(labels):
        # One class alone tells nothing about the terms.
        return Machine(ALL_ONE if len(labels) and labels.all() else -ALL_ONE, np.zeros(size, np.float32), np.zeros((size, FACTORS), np.float32))
    telling, known = telling_terms(ids, np.repeat(labels, np.diff(at)), labels)
    at = np.concatenate(([0], np.cumsum(known[ids])))[at]
    ids = ids[known[ids]]
    weights, factors = np.zeros(size), rng.normal(0, 0.01, (size, FACTORS)) * known[:, None]
    seen_w, seen_v, seen_b, bias = np.full(size, 1e-6), np.full((size, FACTORS), 1e-6), 1e-6, 0.0
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            rows = order[k : k + batch]
            lengths = at[rows + 1] - at[rows]
            owner = np.repeat(np.arange(len(rows)), lengths)
            place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(at[rows], lengths)
            used = ids[place]
            v = factors[used]
            sums = np.stack([np.bincount(owner, v[:, f], len(rows)) for f in range(FACTORS)], axis=1)
            squares = np.bincount(owner, (v**2).sum(axis=1), len(rows))
            margin = bias + np.bincount(owner, weights[used], len(rows)) + ((sums**2).sum(axis=1) - squares) / 2
            error = (sigmoid(margin) - labels[rows]) / len(rows)
            seen_b += error.sum() ** 2
            bias -= rate * error.sum() / np.sqrt(seen_b)
            terms_used, inverse = np.unique(used, return_inverse=True)
            slope = np.bincount(inverse, error[owner], len(terms_used)) * telling[terms_used]
            seen_w[terms_used] += slope**2
            weights[terms_used] -= rate * slope / np.sqrt(seen_w[terms_used])
            pull = error[owner, None] * (sums[owner] - v)
            slope = np.stack([np.bincount(inverse, pull[:, f], len(terms_used)) for f in range(FACTORS)], axis=1)
            slope += 1e-4 * factors[terms_used]
            seen_v[terms_used] += slope**2
            factors[terms_used] -= rate / 10 * slope / np.sqrt(seen_v[terms_used])
    positive = min(max(labels.mean(), 1e-6), 1 - 1e-6)
    share = min(max(share, 1e-6), 1 - 1e-6)
    bias += np.log(share / (1 - share)) - np.log(positive / (1 - positive))
    return Machine(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def labelled_terms(docs: DataFrame, labels: DataFrame, rows_per_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Terms and labels of at most ``rows_per_class`` documents of each class, and the positive share of all labels."""
    known = labels.where(F.col("label").isin(0, 1)).where(F.col("doc_id").isNotNull())
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    sample = known.where("label = 0").orderBy(*order).limit(rows_per_class)
    sample = sample.unionByName(known.where("label = 1").orderBy(*order).limit(rows_per_class))
    # At most two classes of rows_per_class ids and labels.
    chosen = docs.join(F.broadcast(sample), "doc_id").select("label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            ids, at = terms(batch.column(1))
            rows = [ids[a:b].tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["label", "terms"])

    found = chosen.mapInArrow(count, "label int, terms binary").toArrow()
    parts = [np.frombuffer(t, np.int32) for t in found.column("terms").to_pylist()]
    at = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *parts])
    return ids, at, found.column("label").to_numpy().astype(float), totals.get(1, 0) / max(sum(totals.values()), 1)


def with_scores(
    docs: DataFrame,
    labels: DataFrame,
    name: str,
    label_column: str = "toxic",
    id_column: str = "doc_id",
    text_column: str = "text",
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """``docs`` with the probability of label 1 as the new column ``name``.

    Learns from the rows of ``labels`` whose documents are in ``docs``, at most
    ``rows_per_class`` of each class, chosen by a hash of the id.  Labels other than 0 and 1
    are left out.  Null and empty texts have no terms and get the bias alone; repeated
    rows are scored alike.  Without any usable labels, or with 0 as the only one, every score is near 0; with 1 as
    the only one, near 1.  A column called ``name`` is replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    marks = labels.select(F.col(id_column).alias("doc_id"), F.col(label_column).cast("int").alias("label"))
    model = spark.sparkContext.broadcast(fit(*labelled_terms(rows, marks, rows_per_class)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = model.value
        for batch in by_bytes(batches, text_column):
            found = sigmoid(machine.margins(*terms(batch.column(batch.schema.get_field_index(text_column)))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, name])

    docs = docs.drop(name)
    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def remainder(doc_id: str, parts: int):
    """The fold of a document: crc32 of its id as text, modulo ``parts`` (null counts as empty text)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % parts


def scored_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth of the ids is held out from learning."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(remainder("doc_id", 5) != 0)
    scored = with_scores(docs.select("doc_id", "text"), labels, "score")
    return scored.select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
