import pytest

from keyfold.operators.select import lower_median, value_of_rank


@pytest.mark.parametrize(
    "values",
    [[5], [3, 1, 2, 2], [-(2**63), 2**63 - 1, 0], [7] * 50 + [2**62, -5], [i**9 for i in range(-60, 70)], [None, 4, None]],
)
def test_every_rank(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    ranked = sorted(v for v in values if v is not None)
    for rank in {0, len(ranked) // 3, len(ranked) - 1}:
        assert value_of_rank(df, "v", rank) == ranked[rank]
    assert lower_median(df, "v") == ranked[(len(ranked) - 1) // 2]


def test_no_values(spark):
    assert lower_median(spark.createDataFrame([], "v long"), "v") is None
