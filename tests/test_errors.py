from pyspark.sql import functions as F

from keyfold.functions.errors import dead_letter_text, format_dead_letter, split_errors, unwrap_success, wrap_result


def test_dead_letter_text(spark):
    # Made-up key, error and failing value for the test.
    df = spark.createDataFrame([("k1", "boom", "v1")], "key string, err string, v string")
    row = df.select(*format_dead_letter(F.col("key"), F.col("err"), F.col("v"))).collect()[0]
    assert (row.key, row.value) == ("k1", "StreamException{innerException=boom, failingValue=v1}")


def test_null_key_is_kept(spark):
    df = spark.createDataFrame([(None, "boom", "v1")], "key string, err string, v string")
    row = df.select(*format_dead_letter(F.col("key"), F.col("err"), F.col("v"))).collect()[0]
    assert row.key is None and row.value.startswith("StreamException{innerException=boom")


def test_wrap_split_unwrap(spark):
    df = spark.createDataFrame([("a", "1"), ("b", "x"), ("c", None)], "key string, raw string")
    parsed = F.expr("try_cast(raw AS INT)")
    error = F.when(F.col("raw").isNull(), F.lit("null raw")).when(parsed.isNull(), F.lit("not a number"))
    wrapped = df.select("key", wrap_result(parsed, error, F.col("raw")).alias("result"))
    ok, failed = split_errors(wrapped)
    assert ok.count() + failed.count() == df.count()
    assert sorted(tuple(r) for r in unwrap_success(ok).collect()) == [("a", 1)]
    assert sorted(r.result.error.message for r in failed.collect()) == ["not a number", "null raw"]
    assert dead_letter_text(F.lit("m"), F.lit(None)) is not None
