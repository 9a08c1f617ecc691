"""More jobs without an exact SQL statement, checked by laws on the small tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from larkspur.plans import points, streams, visits


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_visits_clustered_by_host(spark, small):
    out = visits.cluster_visits_by_host(spark, small, n=5)
    raw = spark.read.parquet(f"{small}/visit_log.parquet").select("visit_id", "url")
    assert sorted(map(tuple, out.select("visit_id", "url").collect()), key=repr) == sorted(map(tuple, raw.collect()), key=repr)
    hosts = out.select("bucket", F.regexp_extract("url", "://([^/:?]*)", 1).alias("h"),
                       F.instr("url", "://").alias("has")).collect()
    seen = {}
    for r in hosts:
        key = r["h"] if r["has"] and r["has"] > 0 else None
        assert seen.setdefault(key, r["bucket"]) == r["bucket"]
        assert 0 <= r["bucket"] < 5


def test_svd_factors_satisfy_av_equals_us(spark, small):
    out = points.svd_factors(spark, small).collect()
    s = {r["col"]: r["value"] for r in out if r["factor"] == "s"}
    v = {(r["idx"], r["col"]): r["value"] for r in out if r["factor"] == "V"}
    u = {(r["idx"], r["col"]): r["value"] for r in out if r["factor"] == "U"}
    rows = {r["point_id"]: r["features"] for r in spark.read.parquet(f"{small}/labeled_points.parquet").collect()
            if r["features"] is not None and len(r["features"]) == 10}
    assert sorted(s.values(), reverse=True) == [s[c] for c in range(4)]
    vm = np.array([[v[(i, c)] for c in range(4)] for i in range(10)])
    assert np.allclose(vm.T @ vm, np.eye(4), atol=1e-8)
    for pid, feats in rows.items():
        assert np.allclose(np.array(feats) @ vm, [u[(pid, c)] * s[c] for c in range(4)], atol=1e-6)
    for c in range(4):
        col = vm[:, c]
        assert col[np.argmax(np.abs(col))] > 0


def test_decision_tree_has_at_most_32_leaves(spark, small):
    from pyspark.ml.classification import DecisionTreeClassifier
    from pyspark.ml.functions import array_to_vector

    data = spark.read.parquet(f"{small}/labeled_points.parquet").where("size(features) = 10")
    model = DecisionTreeClassifier(featuresCol="v", impurity="entropy", maxDepth=5, maxBins=32).fit(
        data.select("label", array_to_vector("features").alias("v")))
    assert model.depth <= 5 and (model.numNodes + 1) // 2 <= 32
    assert points.decision_tree_classify(spark, small).count() > 0


def test_generated_tables_are_repeatable_and_sized(spark, small):
    n = spark.read.parquet(f"{small}/labeled_points.parquet").count()
    for make in (points.make_cluster_table, points.make_linear_table, points.make_binary_table, points.make_count_table):
        a = sorted(map(tuple, make(spark, small).collect()), key=repr)
        b = sorted(map(tuple, make(spark, small).repartition(3).collect()), key=repr)
        assert len(a) == n and a == b
    counts = points.make_count_table(spark, small).collect()
    assert all(r["label"] in (0.0, 1.0, 2.0) and all(0 <= x <= 4 for x in r["features"]) for r in counts)
    lin = points.make_linear_table(spark, small).collect()
    x = np.array([r["features"] for r in lin])
    y = np.array([r["label"] for r in lin])
    w, res, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert np.mean((x @ w - y) ** 2) < 0.05
    binary = points.make_binary_table(spark, small).collect()
    ones = np.array([r["features"] for r in binary if r["label"] == 1.0]).mean(axis=0)
    zeros = np.array([r["features"] for r in binary if r["label"] == 0.0]).mean(axis=0)
    assert np.all(ones - zeros > 0.5)


def test_sampled_similarities_on_points(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    exact = {(r["i"], r["j"]): r["cosine"] for r in points.column_similarities(spark, sf).collect()}
    approx = {(r["i"], r["j"]): r["cosine"] for r in points.approx_column_similarities(spark, sf).collect()}
    for pair, value in exact.items():
        if value >= 0.5:
            assert abs(approx[pair] - value) <= 0.1 * value


def test_stream_preview_reports_batches(spark, small):
    out = streams.stream_preview(spark, small).collect()
    total = spark.read.parquet(f"{small}/text_lines.parquet").count()
    assert sum(r["input_rows"] for r in out) == total


def test_sampled_similarities_on_a_tall_table(spark):
    from larkspur.functions.numbers import uniform_hash
    from larkspur.operators import matrix as mx
    from larkspur.operators import stats as st

    ids = spark.range(0, 400_000).withColumnRenamed("id", "pid")
    base = uniform_hash(F.col("pid"), 1, 0) * 5
    feats = F.array(base + uniform_hash(F.col("pid"), 1, 1), base + uniform_hash(F.col("pid"), 1, 2),
                    uniform_hash(F.col("pid"), 1, 3) * 5, F.lit(1.0))
    df = ids.select("pid", feats.alias("features")).cache()
    exact = {(r["i"], r["j"]): r["cosine"] for r in st.cosine_similarities(df, "features", 4).collect()}
    approx = {(r["i"], r["j"]): r["cosine"]
              for r in mx.sampled_cosine_similarities(df, "pid", "features", 4, 0.5).collect()}
    assert any(abs(approx[p] - v) > 1e-9 for p, v in exact.items())  # the sample really is a sample
    for pair, value in exact.items():
        if value >= 0.5:
            assert abs(approx[pair] - value) <= 0.1 * value
    df.unpersist()


def test_teacher_reports_one_file_per_subject(spark, small, tmp_path):
    out = str(tmp_path / "reports")
    rows = visits.teacher_reports_by_subject(spark, small, out_dir=out)
    folders = [d for d in os.listdir(out) if d.startswith("subject=")]
    assert len(folders) == rows.select("subject").distinct().count() > 0
    for d in folders:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]
        assert len(files) == 1


def test_access_records_modes_on_the_log(spark, small, tmp_path):
    from larkspur.plans import logs

    distinct_lines = spark.read.parquet(f"{small}/access_log.parquet").select("source", "byte_offset").distinct().count()
    every = logs.parse_access_records(spark, small, on_error="null", out_dir=str(tmp_path / "n"))
    kept = logs.parse_access_records(spark, small, on_error="drop", out_dir=str(tmp_path / "d"))
    assert every.count() == distinct_lines > kept.count() > 0
    assert os.path.isdir(tmp_path / "d" / "outcome=rejected")
    with pytest.raises(Exception):
        logs.parse_access_records(spark, small, on_error="fail").count()
