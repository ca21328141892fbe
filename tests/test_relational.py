"""Scaling and key filters on small tables."""

from kiln.operators.features import minmax_scale
from kiln.operators.relational import keep_keys


def test_scaled_columns_span_zero_to_one(spark):
    rows = spark.createDataFrame([(1.0, 5), (3.0, 5), (None, None), (2.0, 5)], "x double, same int")
    assert [tuple(r) for r in minmax_scale(rows, ["x", "same"]).collect()] == [
        (0.0, 0.0), (1.0, 0.0), (None, None), (0.5, 0.0)]


def test_rows_of_kept_keys_are_not_multiplied(spark):
    rows, keys = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int"), spark.createDataFrame([(1,), (1,)], "k int")
    assert [r["k"] for r in keep_keys(rows, keys, "k").collect()] == [1, 1]
