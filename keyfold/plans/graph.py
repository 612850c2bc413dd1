"""Entities tied together through shared transport keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.operators.graph import linked_through, star_components
from keyfold.sources.feeds import read_feeds
from keyfold.schema import FEEDS


def transport_key_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of ids linked by transport keys: per id, the smallest id
    of its component and the component's size."""
    feeds = read_feeds(spark, data_dir)
    rows = None
    for f in FEEDS:
        sel = feeds[f.name].select("key", "data_id")
        rows = sel if rows is None else rows.unionByName(sel)
    nodes = rows.where(F.col("data_id").isNotNull()).select("data_id").distinct()
    found = star_components(linked_through(rows.distinct(), "data_id", "key"))
    comp = nodes.join(found, F.col("data_id") == F.col("node"), "left")
    comp = comp.select("data_id", F.coalesce("component", "data_id").alias("component"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("data_id", "component", "size")
