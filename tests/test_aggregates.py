import math

from pyspark.sql import functions as F

from larkspur.operators.aggregates import (
    collect_by_key,
    combine_by_key,
    geometric_mean,
    global_totals,
    sum_by_key,
    two_level_aggregate,
)


def test_sum_by_key(spark):
    df = spark.createDataFrame([("a", 99), ("b", 97), ("a", 89), ("b", 77)], "k STRING, v INT")
    assert {r["k"]: r["total"] for r in sum_by_key(df, ["k"], "v").collect()} == {"a": 188, "b": 174}


def test_global_totals_and_empty(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 9)], "v INT")
    r = global_totals(df, "v").first()
    assert (r["total"], r["n"], r["mean"]) == (36, 8, 4.5)
    empty = global_totals(df.where("v > 100"), "v").first()
    assert empty["n"] == 0 and empty["mean"] is None


def test_two_level_aggregate(spark):
    df = spark.createDataFrame([(1 if v <= 5 else 2, v) for v in range(1, 11)], "g INT, v INT")
    for parts in (1, 3):
        r = two_level_aggregate(df.repartition(parts), "g", "v", zero=1).first()
        assert r["product_total"] == 656.0 and r["fold_total"] == 58


def test_combine_by_key(spark):
    rows = [("A", 0, 1, "2"), ("A", 1, 1, "1"), ("A", 1, 2, "3"), ("B", 0, 1, "1"), ("B", 1, 1, "2"),
            ("C", 1, 2, "1")]
    df = spark.createDataFrame(rows, "k STRING, g INT, o INT, v STRING")
    out = {r["k"]: r["combined"] for r in combine_by_key(df.repartition(3), "k", "g", "o", "v").collect()}
    assert out == {"A": "2_$1_@3", "B": "1_$2_", "C": "1_"}


def test_collect_by_key(spark):
    df = spark.createDataFrame([("t", 3), ("t", 1), ("u", 2)], "k STRING, v BIGINT")
    out = {r["k"]: (r["values"], r["n"]) for r in collect_by_key(df, "k", "v").collect()}
    assert out == {"t": ([1, 3], 2), "u": ([2], 1)}


def test_geometric_mean_rules(spark):
    rows = [("a", float(v)) for v in range(1, 11)] + [("z", 0.0), ("z", 5.0), ("n", None), ("n", 4.0),
                                                       ("neg", -2.0), ("neg", 8.0), ("one", -8.0)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    out = {r["g"]: (r["n"], r["geo_mean"]) for r in geometric_mean(df, "v", ["g"]).collect()}
    assert out["a"][0] == 10 and abs(out["a"][1] - 4.528728688) < 1e-9
    assert out["z"] == (2, 0.0)
    assert out["n"] == (1, 4.0)
    assert math.isnan(out["neg"][1])
    assert abs(out["one"][1] + 8.0) < 1e-9
    assert geometric_mean(df.where(F.lit(False)), "v").first()["geo_mean"] is None
