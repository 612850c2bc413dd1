"""Connected components by alternating star steps.

Every round relinks each node's larger neighbours to the smallest node it knows
(large star), then its smaller ones (small star).  A component becomes a star around its
smallest node after a number of rounds that grows with the logarithm of its size, also
for long chains.  A round is grouped minimums, combined before the shuffle, and joins
that adaptive skew handling can split, so a node with a huge number of neighbours does not
land in one task.  Edges are written to the work folder every round, so the plan does not
grow and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.config import work_dir


def _written(df: DataFrame, name: str) -> DataFrame:
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _relinked(edges: DataFrame, large: bool) -> DataFrame:
    """Link neighbours of every node to the smallest node next to it: larger neighbours or smaller ones."""
    if large:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = sides.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = sides.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        # Here a > b always holds, so b are the smaller neighbours; the node itself moves too.
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.where("a > b").distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link to another.

    ``edges`` has two columns of one orderable type; direction, repeats, loops and nulls don't
    matter.  Nodes without any link do not appear.
    """
    left, right = edges.columns
    pairs = edges.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
    pairs = _written(pairs.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b"))).distinct(), "edges")
    digest = None
    while True:
        pairs = _written(_relinked(_relinked(pairs, large=True), large=False), "edges")
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == digest or not now[0]:
            break
        digest = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def linked_through(links: DataFrame, node: str, other: str) -> DataFrame:
    """Edges that tie all nodes sharing a value of ``other`` to the smallest of them."""
    links = links.where(F.col(node).isNotNull() & F.col(other).isNotNull()).select(node, other)
    least = links.groupBy(other).agg(F.min(node).alias("least"), F.max(node).alias("most")).where("least < most")
    return links.join(least, other).select(node, "least").where(F.col(node) != F.col("least"))
