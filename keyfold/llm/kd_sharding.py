"""Split documents into shards of near equal bytes with a k-d tree over their metadata.

Every node is cut at the weighted median (bytes are the weights) of its widest metadata
dimension until the leaves reach the target size.  Medians come from grouped
byte counts over quantised coordinates, so no task or driver holds a node's rows, and
a hash breaks ties inside one coordinate: a source with a third of all rows is cut like any
other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyfold.llm.storage import persisted
from keyfold.sources.feeds import table_path

#: Coordinates and ties are whole numbers below BINS; a cut compares them as one number.
BINS = 4096
SLOT_BUCKET_ROWS = 200_000
LEAST_SLOT_BUCKETS = 64


def text_place(value: Column) -> Column:
    """A categorical value's coordinate."""
    return F.pmod(F.xxhash64(value), F.lit(BINS))


def length_place(size: Column) -> Column:
    """A byte count's coordinate on a logarithmic scale that ends at 2**40 bytes."""
    return F.least(F.floor(F.log2(size) * (BINS / 40)), F.lit(BINS - 1))


def weighted_cuts(nodes: DataFrame, dimensions: int) -> dict[int, tuple[int, int]]:
    """For each node, its widest dimension and the cut that halves its bytes.

    ``nodes`` has ``node``, ``size``, ``tie`` and the coordinates ``place_0``...  A row is
    left of the cut if place * BINS + tie is below it.
    """
    places = F.posexplode(F.array(*[F.col(f"place_{i}") for i in range(dimensions)])).alias("dimension", "place")
    counts: dict[int, dict[int, dict[int, int]]] = {}
    for r in nodes.select("node", "size", places).groupBy("node", "dimension", "place").agg(F.sum("size").alias("bytes")).collect():
        counts.setdefault(r.node, {}).setdefault(r.dimension, {})[r.place] = r.bytes
    chosen = {}
    for node, by_dimension in counts.items():
        widest = min(by_dimension, key=lambda d: (min(by_dimension[d]) - max(by_dimension[d]), d))
        before, half = 0, sum(by_dimension[widest].values()) / 2
        for place in sorted(by_dimension[widest]):
            if before + by_dimension[widest][place] >= half:
                break
            before += by_dimension[widest][place]
        chosen[node] = (widest, place, before, half)
    # Inside the median's coordinate the tie decides.
    inside = F.lit(False)
    for node, (widest, place, _, _) in chosen.items():
        inside |= (F.col("node") == node) & (F.col(f"place_{widest}") == place)
    ties: dict[int, dict[int, int]] = {}
    for r in nodes.where(inside).groupBy("node", "tie").agg(F.sum("size").alias("bytes")).collect():
        ties.setdefault(r.node, {})[r.tie] = r.bytes
    cuts = {}
    for node, (widest, place, before, half) in chosen.items():
        cut = place * BINS
        for tie in sorted(ties[node]):
            if before + ties[node][tie] / 2 >= half:
                break
            before += ties[node][tie]
            cut = place * BINS + tie + 1
        cuts[node] = (widest, cut)
    return cuts


def shard_documents(
    docs: DataFrame,
    shards: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
    categories: tuple[str, ...] = ("lang", "source"),
) -> DataFrame:
    """Assign every row a ``shard`` and a ``slot`` in it (gapless from 0).

    ``shards`` is a power of two; the target size of a leaf is the total divided by it.  A row weighs its text's
    UTF-8 bytes plus 1, so null texts count too.  Dimensions are the text's length and the ``categories``
    that the table has; null is a category of its own.  Returns the id, ``size``,
    ``text_crc32``, ``shard`` and ``slot``.  Repeated rows get slots of their own; an empty table
    gives no rows.
    """
    levels = shards.bit_length() - 1
    if shards != 1 << levels:
        raise ValueError("shards must be a power of two")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    size = F.octet_length(text).cast("long") + 1
    places = [length_place(size), *[text_place(F.col(c)) for c in categories if c in docs.columns]]
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        size.alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
        *[p.cast("int").alias(f"place_{i}") for i, p in enumerate(places)],
    )
    spread = F.xxhash64("doc_id", "text_crc32")
    rows = persisted(
        rows.withColumns({"tie": F.pmod(spread, F.lit(BINS)).cast("int"), "spread": F.shiftrightunsigned(spread, 16)}),
        "shard-metadata",
    )
    node = F.lit(0)
    for _ in range(levels):
        placed = rows.withColumn("node", node)
        step = F.lit(0)
        for at, (dimension, cut) in weighted_cuts(placed, len(places)).items():
            right = F.col(f"place_{dimension}") * BINS + F.col("tie") >= cut
            step = F.when(node == at, right.cast("int")).otherwise(step)
        node = node * 2 + step
    return with_slots(rows.withColumn("shard", node)).select("doc_id", "size", "text_crc32", "shard", "slot")


def with_slots(rows: DataFrame) -> DataFrame:
    """Number each shard's rows from 0, bucket by bucket, so that no task sorts a whole shard."""
    rows = persisted(rows, "shard-rows")
    buckets = max(LEAST_SLOT_BUCKETS, -(-rows.count() // SLOT_BUCKET_ROWS))
    rows = rows.withColumn("bucket", F.pmod("spread", F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "bucket").count()
    # A shard's earlier buckets, one row each.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "bucket").orderBy("spread", "doc_id")
    numbered = rows.withColumn("place", F.row_number().over(order)).join(firsts, ["shard", "bucket"])
    return numbered.withColumn("slot", F.col("first") + F.col("place") - 1)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes."""
    found = shard_documents(spark.read.parquet(table_path(data_dir, "documents")), shards=16)
    return found.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
