from pyspark.sql import functions as F

from larkspur.operators.layout import bucket_and_sort, cluster_by, compact, partition_profile
from larkspur.operators.ranking import top_k, top_n_per_group, with_position


def test_with_position_order_and_layout_independence(spark):
    rows = [(i, (i * 7919) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "id INT, score INT")
    expected = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[0]))]
    for parts in (1, 5, 17):
        out = with_position(df.repartition(parts), [F.col("score").desc(), F.col("id").asc()])
        got = [r["id"] for r in out.orderBy("position").collect()]
        assert got == expected
        assert [r["position"] for r in out.orderBy("position").collect()] == list(range(1, 501))


def test_sort_multi_key_example(spark):
    df = spark.createDataFrame([(1, 30, 99.0), (2, 29, 9999.0), (3, 28, 98.0), (4, 28, 99.0)], "id INT, age INT, fv DOUBLE")
    out = with_position(df, [F.col("fv").desc(), F.col("age").asc(), F.col("id").asc()])
    got = [(r["age"], r["fv"]) for r in out.orderBy("position").collect()]
    assert got == [(29, 9999.0), (28, 99.0), (30, 99.0), (28, 98.0)]


def test_top_k_and_first_n(spark):
    df = spark.createDataFrame([(1, 25), (2, 24), (3, 23), (4, 22)], "a INT, b INT")
    top = top_k(df, 2, [F.col("a").desc(), F.col("b").desc()])
    assert [(r["a"], r["b"]) for r in top.orderBy("position").collect()] == [(4, 22), (3, 23)]
    first = top_k(df, 2, [F.col("a").asc()])
    assert [(r["a"], r["b"]) for r in first.orderBy("position").collect()] == [(1, 25), (2, 24)]


def test_top_n_per_group_breaks_ties_by_item(spark):
    rows = [("s", "b", 5), ("s", "a", 5), ("s", "c", 5), ("s", "d", 1), ("t", "x", 1)]
    df = spark.createDataFrame(rows, "g STRING, item STRING, n INT")
    out = top_n_per_group(df, ["g"], [F.col("n").desc(), F.col("item").asc()], 2)
    assert sorted((r["g"], r["item"], r["rank"]) for r in out.collect()) == [("s", "a", 1), ("s", "b", 2), ("t", "x", 1)]


def test_bucket_and_sort_example(spark):
    df = spark.createDataFrame([(v,) for v in [1, 4, 55, 66, 33, 48, 23]], "id BIGINT")
    out = bucket_and_sort(df, "id", 2)
    parts = out.rdd.glom().collect()
    assert [[r["id"] for r in p] for p in parts] == [[4, 48, 66], [1, 23, 33, 55]]
    assert {r["id"]: (r["bucket"], r["seq"]) for r in out.collect()}[23] == (1, 2)


def test_bucket_of_negative_keys_is_non_negative(spark):
    df = spark.createDataFrame([(-3,), (-4,), (5,)], "id BIGINT")
    assert sorted((r["id"], r["bucket"]) for r in bucket_and_sort(df, "id", 4).collect()) == [(-4, 0), (-3, 1), (5, 1)]


def test_cluster_by_keeps_hosts_together(spark):
    rows = [(i, f"h{i % 7}" if i % 11 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "id INT, host STRING")
    out = cluster_by(df, F.col("host"), 4)
    seen = {}
    for pid, part in enumerate(out.rdd.glom().collect()):
        for r in part:
            assert r["bucket"] == pid
            assert seen.setdefault(r["host"], r["bucket"]) == r["bucket"]
    assert out.count() == 200


def test_compact_keeps_rows(spark, scratch):
    rows = [(i % 5, f"x{i}") for i in range(100)] * 2
    df = spark.createDataFrame(rows, "k INT, v STRING").repartition(6)
    for n in (1, 3, 9):
        path = f"{scratch}/c{n}"
        compact(df, n, path)
        back = spark.read.parquet(path)
        assert sorted(map(tuple, back.collect())) == sorted(rows)
        assert len([f for f in __import__("os").listdir(path) if f.endswith(".parquet")]) == n


def test_partition_profile_counts_rows(spark):
    df = spark.range(0, 1000, numPartitions=4)
    prof = partition_profile(df).collect()
    assert sum(r["rows"] for r in prof) == 1000 and len(prof) == 4
    assert abs(sum(r["share"] for r in prof) - 1.0) < 1e-9
