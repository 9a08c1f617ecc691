"""Operators on empty inputs return empty (or default) results instead of failing."""

from pyspark.sql import functions as F

from larkspur.operators.frequent import heavy_hitters
from larkspur.operators.ranking import top_k, with_position


def test_positions_of_nothing(spark):
    df = spark.createDataFrame([], "id INT, v INT")
    assert with_position(df, [F.col("v").desc(), F.col("id")]).count() == 0


def test_heavy_hitters_and_top_k_on_small_inputs(spark):
    empty = spark.createDataFrame([], "t STRING")
    assert heavy_hitters(empty, "t", 3).count() == 0
    two = spark.createDataFrame([("a",), ("b",), ("a",)], "t STRING")
    assert [tuple(r) for r in heavy_hitters(two, "t", 5).collect()] == [("a", 2), ("b", 1)]
    assert top_k(two, 10, [F.col("t")]).count() == 3
