import math


from larkspur.operators import matrix as mx
from larkspur.operators import stats as st
from larkspur.operators.ml import naive_bayes_scores
from larkspur.operators.sampling import keyed_sample, keyed_split


def _rows(spark, rows):
    return spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "pid BIGINT, features ARRAY<DOUBLE>")


def test_column_stats_and_correlations(spark):
    df = _rows(spark, [[1, 2, 3, 4], [5, 6, 7, 8], [10, 11, 12, 13], [14, 15, 16, 17]])
    s = {r["i"]: r for r in st.column_stats(df, "features", 4).collect()}
    assert [s[i]["mean"] for i in range(4)] == [7.5, 8.5, 9.5, 10.5]
    assert all(abs(s[i]["variance"] - 32.3333333) < 1e-6 for i in range(4))
    assert [s[i]["l1"] for i in range(4)] == [30.0, 34.0, 38.0, 42.0]
    for r in st.pearson_matrix(df, "features", 4).collect():
        assert abs(r["corr"] - 1.0) < 1e-12


def test_skips_incomplete_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, None), (3, [1.0]), (4, [3.0, 5.0])], "pid INT, features ARRAY<DOUBLE>")
    s = {r["i"]: r for r in st.column_stats(df, "features", 2).collect()}
    assert s[0]["n"] == 2 and s[1]["max"] == 5.0


def test_chi_square(spark):
    obs = spark.createDataFrame([(43, 44.0), (9, 4.0)], "o BIGINT, e DOUBLE")
    r = st.chi_square_fit(obs, "o", "e").first()
    assert abs(r["statistic"] - 5.482517) < 1e-6 and r["degrees_of_freedom"] == 1
    assert abs(r["p_value"] - 0.019208) < 1e-6
    many = spark.createDataFrame([(150_000_000_000_000 + d,) for d in (-10_000_000, 10_000_000)], "o BIGINT")
    assert abs(st.chi_square_uniform(many, "o").first()["statistic"] - 2e14 / 1.5e14) < 1e-9


def test_cosine_covariance_gram_multiply(spark):
    df = _rows(spark, [[1, 2, 3, 4], [3, 4, 5, 6]])
    cos = {(r["i"], r["j"]): r["cosine"] for r in st.cosine_similarities(df, "features", 4).collect()}
    assert abs(cos[(0, 1)] - 0.989949) < 1e-6
    cov = {(r["i"], r["j"]): r["cov"] for r in st.covariance_matrix(df, "features", 4).collect()}
    assert [cov[(0, j)] for j in range(4)] == [2.0, 2.0, 2.0, 2.0]
    gram = {(r["i"], r["j"]): r["value"] for r in st.gram_matrix(df, "features", 4).collect()}
    assert [gram[(0, j)] for j in range(4)] == [10.0, 14.0, 18.0, 22.0]
    prod = mx.multiply_local(df, "pid", "features", [[1, 2, 1, 2], [1, 2, 1, 2]])
    assert sorted((r["pid"], r["c"], r["value"]) for r in prod.collect()) == [(0, 0, 16.0), (0, 1, 16.0), (1, 0, 28.0), (1, 1, 28.0)]


def test_svd_reconstructs(spark):
    df = _rows(spark, [[1, 2, 3, 4], [3, 4, 5, 6]])
    out = st.truncated_svd(df, "pid", "features", 4, 2).collect()
    s = sorted((r["col"], r["value"]) for r in out if r["factor"] == "s")
    assert abs(s[0][1] - 10.7381) < 1e-3 and abs(s[1][1] - 0.8329) < 1e-3
    u = {(r["idx"], r["col"]): r["value"] for r in out if r["factor"] == "U"}
    v = {(r["idx"], r["col"]): r["value"] for r in out if r["factor"] == "V"}
    rows = [[1, 2, 3, 4], [3, 4, 5, 6]]
    for i, row in enumerate(rows):
        for j in range(4):
            rec = sum(u[(i, c)] * s[c][1] * v[(j, c)] for c in range(2))
            assert abs(rec - row[j]) < 1e-6


def test_sampled_similarities_close_for_high_pairs(spark):
    import random

    rng = random.Random(5)
    rows = []
    for _ in range(4000):
        base = rng.random()
        rows.append([base + 0.1 * rng.random(), base + 0.1 * rng.random(), rng.random(), 1.0])
    df = _rows(spark, rows)
    exact = {(r["i"], r["j"]): r["cosine"] for r in st.cosine_similarities(df, "features", 4).collect()}
    approx = {(r["i"], r["j"]): r["cosine"] for r in mx.sampled_cosine_similarities(df, "pid", "features", 4, 0.5).collect()}
    for pair, value in exact.items():
        if value >= 0.5:
            assert abs(approx[pair] - value) <= 0.1 * value


def test_index_entries_blocks(spark):
    df = spark.createDataFrame([(30, [1.0, 2.0, 3.0]), (10, [4.0, 5.0, 6.0]), (20, None)], "pid BIGINT, features ARRAY<DOUBLE>")
    ix = mx.index_rows(df, "pid", "features", 3)
    assert sorted((r["pid"], r["row_index"]) for r in ix.collect()) == [(10, 0), (30, 1)]
    ent = mx.matrix_entries(ix)
    assert ent.count() == 6
    blocks = {(r["bi"], r["bj"]): r["values"] for r in mx.matrix_blocks(ent, 2, 2).collect()}
    assert blocks == {(0, 0): [4.0, 5.0, 1.0, 2.0], (0, 1): [6.0, 3.0]}


def test_keyed_sampling_and_split_are_layout_free(spark):
    df = spark.range(0, 20000).withColumnRenamed("id", "k")
    a = {r["k"] for r in keyed_sample(df.repartition(3), "k", 0.1, 7).collect()}
    b = {r["k"] for r in keyed_sample(df.repartition(11), "k", 0.1, 7).collect()}
    assert a == b and abs(len(a) - 2000) <= 4 * math.sqrt(0.09 * 20000) + 1
    split = keyed_split(df, "k", [0.6, 0.4], 11)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert sum(counts.values()) == 20000
    assert abs(counts["train"] - 12000) <= 4 * math.sqrt(0.24 * 20000) + 1


def test_naive_bayes_closed_form_ties_to_smaller_label(spark):
    train = spark.createDataFrame([(0.0, [1.0, 0.0]), (1.0, [0.0, 1.0])], "label DOUBLE, features ARRAY<DOUBLE>")
    score = naive_bayes_scores(train, "label", "features", 2, 1.0)
    test = spark.createDataFrame([(1, [3.0, 0.0]), (2, [0.0, 3.0]), (3, [1.0, 1.0])], "pid INT, features ARRAY<DOUBLE>")
    assert {r["pid"]: r["prediction"] for r in score(test).collect()} == {1: 0.0, 2: 1.0, 3: 0.0}


def test_kmeans_and_fpgrowth_examples(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.fpm import FPGrowth
    from pyspark.ml.functions import array_to_vector

    pts = spark.createDataFrame([([x, x, x],) for x in (0.0, 0.1, 0.2, 9.0, 9.1, 9.2)], "f ARRAY<DOUBLE>")
    model = KMeans(k=2, seed=1, featuresCol="v").fit(pts.select(array_to_vector("f").alias("v")))
    assert abs(model.summary.trainingCost - 0.12) < 1e-9
    baskets = [list(s) for s in ["rzhkp", "zyxwvuts", "sxonr", "xzymtsqe", "z", "xzyrqtp"]]
    items = spark.createDataFrame([(b,) for b in baskets], "items ARRAY<STRING>")
    sets = FPGrowth(itemsCol="items", minSupport=0.2).fit(items).freqItemsets.collect()
    sizes = {}
    for r in sets:
        sizes[len(r["items"])] = sizes.get(len(r["items"]), 0) + 1
    assert len(sets) == 54 and [sizes[k] for k in sorted(sizes)] == [8, 18, 17, 9, 2]
