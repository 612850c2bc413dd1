"""Hot-key detection through the sampled path, and the chunked scan it drives."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from keyfold.operators.scan import CHUNK, ordered_scan, plan_scan, with_chunks


def test_sampled_detection_and_chunked_scan_equal_plain_window(spark):
    n = 300_000
    df = spark.range(n).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 5 < 2, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 1000).cast("string"))).alias("k"),
        F.when(F.col("id") % 7 == 0, F.col("id")).alias("v"),
    )
    plan = plan_scan(df, "k", "seq", hot_key_rows=30_000)
    assert plan.hot_keys == ("hot",) and plan.chunked
    chunked = ordered_scan(with_chunks(df, plan), plan, last_before={"prev_v": F.col("v")}, next_after={"next_v": F.col("v")})
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    w_rev = Window.partitionBy("k").orderBy(F.col("seq").desc()).rowsBetween(Window.unboundedPreceding, -1)
    plain = df.select(
        "*",
        F.last("v", ignorenulls=True).over(w).alias("prev_v"),
        F.last("v", ignorenulls=True).over(w_rev).alias("next_v"),
    )
    diff = chunked.drop(CHUNK).exceptAll(plain).count() + plain.exceptAll(chunked.drop(CHUNK)).count()
    assert diff == 0


def test_no_hot_keys_means_no_chunks(spark):
    df = spark.range(50_000).select(F.col("id").alias("seq"), (F.col("id") % 100).cast("string").alias("k"))
    assert not plan_scan(df, "k", "seq", hot_key_rows=30_000).chunked


def test_default_chunks_keep_one_group_small(spark):
    df = spark.range(1_200_000).select(F.col("id").alias("seq"), F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("k"))
    plan = plan_scan(df, "k", "seq")
    assert plan.hot_keys == ("hot",)
    assert with_chunks(df, plan).groupBy("k", CHUNK).count().agg(F.max("count")).first()[0] < 400_000
