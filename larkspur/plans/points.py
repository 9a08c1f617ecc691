"""Statistics, matrix work and learning over the labelled feature vectors.

Rows hold ``features ARRAY<DOUBLE>`` of width 10; incomplete vectors (NULL
or the wrong width) are skipped.  Training uses point_id mod 5 in {0, 1, 2};
the other points are the test set.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LinearSVC, LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators import matrix as mx
from larkspur.operators import ml
from larkspur.operators import stats as st
from larkspur.operators.isotonic import isotonic_fit
from larkspur.operators.sampling import keyed_split
from larkspur.session import cut_lineage, load_table, run_folder
from larkspur.sources.libsvm import read_libsvm, write_libsvm

D = 10


def _points(spark, base_dir) -> DataFrame:
    return load_table(spark, base_dir, "labeled_points")


def _complete(spark, base_dir) -> DataFrame:
    return st.complete_vectors(_points(spark, base_dir), "features", D)


# ------------------------------------------------------------ statistics

def feature_column_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feature: n, max, min, mean, sample variance, L1 and L2 norms."""
    return st.column_stats(_points(spark, base_dir), "features", D)


def pearson_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every ordered feature pair."""
    return st.pearson_matrix(_points(spark, base_dir), "features", D)


def spearman_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spearman rank correlation of every ordered feature pair, ties sharing their mean rank.

    Ranking a column needs a distributed sort per feature; Spark ML's
    correlation does exactly that and returns the d-by-d matrix.
    """
    return st.correlation_matrix(_points(spark, base_dir), "features", D, "spearman")


def target_feature_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    """n and the Pearson correlation of the first feature with the target."""
    return st.pair_correlation(_complete(spark, base_dir), F.get(F.col("features"), 0), F.col("target"))


def covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample covariance of every ordered feature pair."""
    return st.covariance_matrix(_points(spark, base_dir), "features", D)


def gram_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """A^T A of the feature matrix, as (i, j, value)."""
    return st.gram_matrix(_points(spark, base_dir), "features", D)


def column_similarities(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact uncentred cosine similarity of each feature pair i < j."""
    return st.cosine_similarities(_points(spark, base_dir), "features", D)


def approx_column_similarities(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Sampled (DIMSUM) cosine similarities, accurate for pairs at or above ``threshold``."""
    return mx.sampled_cosine_similarities(_points(spark, base_dir), "point_id", "features", D, threshold)


def principal_components(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Top ``k`` principal component loadings with their variances."""
    return st.principal_components(_points(spark, base_dir), "features", D, k)


def svd_factors(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Truncated SVD: singular values, right vectors and per-point left vectors."""
    return st.truncated_svd(_points(spark, base_dir), "point_id", "features", D, k)


# ------------------------------------------------------------ matrices

# Example right-hand matrix: 10 x 2, column-major, every column 1, 2, 1, 2, ...
EXAMPLE_B = [1.0, 2.0] * 5 * 2


def matrix_multiply(spark: SparkSession, base_dir: str, b_column_major=None, m: int = 2) -> DataFrame:
    """Each point's projection onto the columns of a small local matrix B (10 x m)."""
    values = EXAMPLE_B if b_column_major is None else list(b_column_major)
    cols = mx.column_major(values, D)
    out = mx.multiply_local(_complete(spark, base_dir), "point_id", "features", cols[:m])
    return out.select("point_id", F.col("c").cast("int"), F.col("value").cast("double"))


def index_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete vectors numbered from 0 by ascending point_id."""
    return mx.index_rows(_points(spark, base_dir), "point_id", "features", D)


def matrix_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinate entries (i, j, value) of the indexed matrix."""
    return mx.matrix_entries(mx.index_rows(_points(spark, base_dir), "point_id", "features", D))


def matrix_blocks(spark: SparkSession, base_dir: str, rows_per_block: int = 2, cols_per_block: int = 2) -> DataFrame:
    """2 x 2 tiles of the indexed matrix, entries row-major within a tile."""
    entries = mx.matrix_entries(mx.index_rows(_points(spark, base_dir), "point_id", "features", D))
    return mx.matrix_blocks(entries, rows_per_block, cols_per_block)


# ------------------------------------------------------------ files

def libsvm_round_trip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write complete points as LIBSVM text and read them back as (label, dense features)."""
    path = out_dir or run_folder(spark, "points_libsvm")
    write_libsvm(_complete(spark, base_dir), path, "label", "features")
    return read_libsvm(spark, path, D).select("label", F.col("features"))


# ------------------------------------------------------------ learning

def train_test_split(spark: SparkSession, base_dir: str, seed: int = 11) -> DataFrame:
    """(point_id, split): a 60/40 split decided by point_id and seed."""
    return keyed_split(_points(spark, base_dir).select("point_id"), "point_id", [0.6, 0.4], seed)


def _train_test(spark, base_dir, non_negative=False):
    rows = _complete(spark, base_dir).select("point_id", "label", "features")
    if non_negative:
        rows = rows.where(F.forall("features", lambda x: x >= 0))
    train, test = ml.deterministic_split(rows, "point_id")
    return train, test


def naive_bayes_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) predictions for the test points."""
    train, test = _train_test(spark, base_dir, non_negative=True)
    score = ml.naive_bayes_scores(train, "label", "features", D, 1.0)
    return score(test).select("point_id", "label", F.col("prediction").cast("double"))


def naive_bayes_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """n test points and the share predicted right by naive Bayes."""
    return ml.classification_accuracy(naive_bayes_classify(spark, base_dir))


def linear_svm(max_iter: int = 100) -> LinearSVC:
    return LinearSVC(featuresCol="fv", labelCol="label", maxIter=max_iter, regParam=0.01, fitIntercept=False, standardization=False)


def decision_tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol="fv", labelCol="label", impurity="entropy", maxDepth=5, maxBins=32, seed=5)


def logistic_regression() -> LogisticRegression:
    return LogisticRegression(featuresCol="fv", labelCol="label", family="binomial", fitIntercept=False, regParam=0.0, maxIter=500, tol=1e-12)


def linear_svm_classify(spark: SparkSession, base_dir: str, max_iter: int = 100) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.01, no intercept): margin and prediction per test point."""
    train, test = _train_test(spark, base_dir)
    train = ml.with_vector(train).cache()
    model = linear_svm(max_iter).fit(train)
    train.unpersist()
    out = model.transform(ml.with_vector(test))
    raw = F.get(ml.vector_to_array("rawPrediction"), 1)
    return out.select("point_id", "label", raw.alias("raw"), F.when(raw > 0, 1.0).otherwise(0.0).alias("prediction"))


def decision_tree_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decision tree (entropy, depth 5, 32 bins) predictions for the test points."""
    train, test = _train_test(spark, base_dir)
    train = ml.with_vector(train).cache()
    model = decision_tree().fit(train)
    train.unpersist()
    return model.transform(ml.with_vector(test)).select("point_id", "label", F.col("prediction").cast("double"))


def logistic_regression_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unregularised binomial logistic regression without intercept, fitted to convergence."""
    train, test = _train_test(spark, base_dir)
    train = ml.with_vector(train).cache()
    model = logistic_regression().fit(train)
    train.unpersist()
    out = model.transform(ml.with_vector(test))
    p = F.get(ml.vector_to_array("probability"), 1)
    return out.select("point_id", "label", p.alias("probability"),
                      F.when(p > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def _fit_linear(spark, base_dir):
    rows = _complete(spark, base_dir).where(F.col("target").isNotNull()).select("features", "target")
    data = ml.with_vector(rows).cache()
    model = LinearRegression(featuresCol="fv", labelCol="target", fitIntercept=False, regParam=0.0,
                             solver="normal", standardization=False).fit(data)
    return model, data


def linear_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares weights (no intercept) of the target on the ten features."""
    model, data = _fit_linear(spark, base_dir)
    data.unpersist()
    w = model.coefficients.toArray()
    return spark.createDataFrame([(i, float(w[i])) for i in range(len(w))], "i INT, weight DOUBLE")


def regression_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, MSE and RMSE of the linear regression on the rows it was fitted on."""
    model, data = _fit_linear(spark, base_dir)
    return ml.regression_error(model.transform(data), label="target")


def score_with_saved_model(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit, save, load back and score every complete point with the loaded model."""
    model, data = _fit_linear(spark, base_dir)
    data.unpersist()
    path = model_dir or run_folder(spark, "linear_model")
    model.write().save(path)
    loaded = LinearRegressionModel.load(path)
    scored = loaded.transform(ml.with_vector(_complete(spark, base_dir)))
    return scored.select("point_id", F.col("prediction").cast("double"))


def isotonic_regression_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Non-decreasing fit of the target on the first feature, at each distinct feature value."""
    return isotonic_fit(_complete(spark, base_dir), F.get("features", 0), F.col("target"))


def kmeans_clusters(spark: SparkSession, base_dir: str, k: int = 2, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """k-means (k-means|| start): each point's cluster, numbered by the centres' first coordinate."""
    data = ml.with_vector(_complete(spark, base_dir).select("point_id", "features")).cache()
    model = KMeans(featuresCol="fv", k=k, maxIter=max_iter, seed=seed, initMode="k-means||").fit(data)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda c: (centres[c][0], c))
    # centres as literals, renumbered in ascending first coordinate
    dists = []
    for c in order:
        diff = F.zip_with(F.col("features"), F.array(*[F.lit(v) for v in centres[c]]), lambda a, b: (a - b) * (a - b))
        dists.append(F.aggregate(diff, F.lit(0.0), lambda acc, v: acc + v))
    arr = F.array(*dists)
    best = F.array_position(arr, F.array_min(arr))
    out = data.select("point_id", (best - 1).cast("int").alias("cluster"), F.array_min(arr).alias("dist2"))
    data.unpersist()
    return out


def frequent_itemsets(spark: SparkSession, base_dir: str, min_support: float = 0.2) -> DataFrame:
    """Itemsets in at least ``min_support`` of the baskets (FP-growth), sorted items and counts."""
    baskets = load_table(spark, base_dir, "baskets").select(
        F.array_distinct(F.filter("items", lambda x: x.isNotNull())).alias("items")
    )
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").cast("bigint"))


def basket_association_rules(spark: SparkSession, base_dir: str, min_support: float = 0.2) -> DataFrame:
    """Rules "who buys these also buys that" from all itemsets in at least ``min_support`` of the baskets.

    Each item of an itemset is once the consequent.  The antecedent and the
    consequent are frequent too, so their counts are found by joining the
    itemsets to themselves.
    """
    total = load_table(spark, base_dir, "baskets").count()
    sets = cut_lineage(frequent_itemsets(spark, base_dir, min_support))
    rules = sets.where(F.size("items") > 1).select("items", "freq", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    of_antecedent = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("antecedent_freq"))
    of_consequent = sets.where(F.size("items") == 1).select(F.get("items", 0).alias("consequent"), F.col("freq").alias("consequent_freq"))
    confidence = F.col("freq") / F.col("antecedent_freq")
    return rules.join(of_antecedent, "antecedent").join(of_consequent, "consequent").select(
        "antecedent", "consequent", "freq", confidence.alias("confidence"), (confidence / (F.col("consequent_freq") / total)).alias("lift")
    )


# ------------------------------------------------------------ generated training tables

def _keys(spark, base_dir):
    return _points(spark, base_dir).select("point_id")


def make_cluster_table(spark: SparkSession, base_dir: str, k: int = 5, d: int = 3) -> DataFrame:
    """Points around ``k`` random centres, one per labelled point id."""
    return ml.make_cluster_table(_keys(spark, base_dir), "point_id", k, d)


def make_linear_table(spark: SparkSession, base_dir: str, d: int = 10) -> DataFrame:
    """A linear label plus noise on random features, one row per labelled point id."""
    return ml.make_linear_table(_keys(spark, base_dir), "point_id", d)


def make_binary_table(spark: SparkSession, base_dir: str, d: int = 10) -> DataFrame:
    """Gaussian features shifted by a binary class, one row per labelled point id."""
    return ml.make_binary_table(_keys(spark, base_dir), "point_id", d)


def make_count_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Small integer count features and a class in 0-2, one row per labelled point id."""
    return ml.make_count_table(_keys(spark, base_dir), "point_id")


# ------------------------------------------------------------------ reference SQL

_COMPLETE = "p AS (SELECT * FROM labeled_points WHERE features IS NOT NULL AND len(features) = 10)"
_PAIRS = "pairs AS (SELECT a.i, b.j FROM range(10) a(i), range(10) b(j))"

FEATURE_COLUMN_STATS_SQL = f"""WITH {_COMPLETE},
u AS (SELECT unnest(range(0, 10)) AS i, unnest(features) AS x FROM p)
SELECT i::INTEGER AS i, count(*)::BIGINT AS n, max(x) AS max, min(x) AS min, avg(x) AS mean,
  var_samp(x) AS variance, sum(abs(x)) AS l1, sqrt(sum(x * x)) AS l2 FROM u GROUP BY i"""

PEARSON_MATRIX_SQL = f"""WITH {_COMPLETE}, {_PAIRS}
SELECT i::INTEGER AS i, j::INTEGER AS j, CASE WHEN i = j THEN 1.0 ELSE corr(features[i + 1], features[j + 1]) END AS corr
FROM p, pairs GROUP BY i, j"""

SPEARMAN_MATRIX_SQL = f"""WITH {_COMPLETE},
u AS (SELECT point_id, unnest(range(0, 10)) AS i, unnest(features) AS x FROM p),
r AS (SELECT point_id, i,
        rank() OVER (PARTITION BY i ORDER BY x) + (count(*) OVER (PARTITION BY i, x) - 1) / 2.0 AS rk FROM u)
SELECT a.i::INTEGER AS i, b.i::INTEGER AS j, CASE WHEN a.i = b.i THEN 1.0 ELSE corr(a.rk, b.rk) END AS corr
FROM r a JOIN r b ON a.point_id = b.point_id GROUP BY a.i, b.i"""

TARGET_FEATURE_CORRELATION_SQL = f"""WITH {_COMPLETE}
SELECT count(*)::BIGINT AS n, corr(features[1], target) AS corr FROM p"""

COVARIANCE_MATRIX_SQL = f"""WITH {_COMPLETE}, {_PAIRS}
SELECT i::INTEGER AS i, j::INTEGER AS j, covar_samp(features[i + 1], features[j + 1]) AS cov
FROM p, pairs GROUP BY i, j"""

GRAM_MATRIX_SQL = f"""WITH {_COMPLETE}, {_PAIRS}
SELECT i::INTEGER AS i, j::INTEGER AS j, sum(features[i + 1] * features[j + 1]) AS value FROM p, pairs GROUP BY i, j"""

COLUMN_SIMILARITIES_SQL = f"""WITH {_COMPLETE}, {_PAIRS}
SELECT i::INTEGER AS i, j::INTEGER AS j,
  sum(features[i + 1] * features[j + 1]) / (sqrt(sum(features[i + 1] * features[i + 1]))
                                            * sqrt(sum(features[j + 1] * features[j + 1]))) AS cosine
FROM p, pairs WHERE i < j GROUP BY i, j"""

MATRIX_MULTIPLY_SQL = f"""WITH {_COMPLETE}
SELECT point_id, c::INTEGER AS c,
  features[1] + 2 * features[2] + features[3] + 2 * features[4] + features[5] + 2 * features[6]
  + features[7] + 2 * features[8] + features[9] + 2 * features[10] AS value
FROM p, range(2) t(c)"""

INDEX_ROWS_SQL = f"""WITH {_COMPLETE}
SELECT point_id, (row_number() OVER (ORDER BY point_id) - 1)::BIGINT AS row_index, features FROM p"""

MATRIX_ENTRIES_SQL = f"""WITH {_COMPLETE},
ix AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::BIGINT AS i, features FROM p)
SELECT i, unnest(range(0, 10))::INTEGER AS j, unnest(features) AS value FROM ix"""

MATRIX_BLOCKS_SQL = f"""WITH {_COMPLETE},
ix AS (SELECT (row_number() OVER (ORDER BY point_id) - 1)::BIGINT AS i, features FROM p),
e AS (SELECT i, unnest(range(0, 10)) AS j, unnest(features) AS value FROM ix)
SELECT (i // 2)::BIGINT AS bi, (j // 2)::INTEGER AS bj, list(value ORDER BY i, j) AS values FROM e GROUP BY 1, 2"""

LIBSVM_ROUND_TRIP_SQL = f"""WITH {_COMPLETE} SELECT label, features FROM p"""

_NB = f"""{_COMPLETE.replace("len(features) = 10", "len(features) = 10 AND list_min(features) >= 0")},
tr AS (SELECT * FROM p WHERE point_id % 5 IN (0, 1, 2)),
te AS (SELECT * FROM p WHERE point_id % 5 NOT IN (0, 1, 2)),
u AS (SELECT label, unnest(range(1, 11)) AS j, unnest(features) AS x FROM tr),
s AS (SELECT label, j, sum(x) AS s FROM u GROUP BY label, j),
tot AS (SELECT label, sum(s) AS st FROM s GROUP BY label),
th AS (SELECT s.label, s.j, ln((s.s + 1) / (tot.st + 10)) AS theta FROM s JOIN tot USING (label)),
c AS (SELECT label, count(*) AS n FROM tr GROUP BY label),
pr AS (SELECT label, ln(n / (SELECT sum(n) FROM c)) AS prior FROM c),
sc AS (SELECT te.point_id, te.label AS y, th.label AS c, any_value(pr.prior) + sum(te.features[th.j] * th.theta) AS score
       FROM te, th JOIN pr ON th.label = pr.label GROUP BY te.point_id, te.label, th.label),
best AS (SELECT point_id, y, c, row_number() OVER (PARTITION BY point_id ORDER BY score DESC, c) AS rn FROM sc)"""

NAIVE_BAYES_CLASSIFY_SQL = f"""WITH {_NB}
SELECT point_id, y AS label, c AS prediction FROM best WHERE rn = 1"""

NAIVE_BAYES_ACCURACY_SQL = f"""WITH {_NB}
SELECT count(*)::BIGINT AS n, avg(CASE WHEN c = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM best WHERE rn = 1"""

BASKET_ASSOCIATION_RULES_SQL = """WITH RECURSIVE b AS (
  SELECT basket_id, list_distinct(list_filter(items, lambda x: x IS NOT NULL)) AS items FROM baskets),
i AS (SELECT basket_id, unnest(items) AS item FROM b),
n AS (SELECT count(*) AS n FROM baskets),
one AS (SELECT item, count(*) AS freq FROM i, n GROUP BY item, n.n HAVING count(*) >= 0.2 * n.n),
sets(items) AS (
  SELECT [item] FROM one
  UNION ALL
  SELECT list_append(s.items, o.item) FROM sets s JOIN one o ON o.item > s.items[-1]
  WHERE (SELECT count(*) FROM b WHERE list_has_all(b.items, list_append(s.items, o.item))) >= 0.2 * (SELECT n FROM n)),
f AS (SELECT items, (SELECT count(*) FROM b WHERE list_has_all(b.items, sets.items)) AS freq FROM sets),
r AS (SELECT items, freq, unnest(items) AS consequent FROM f WHERE len(items) > 1)
SELECT a.items AS antecedent, r.consequent, r.freq, r.freq / a.freq AS confidence,
  (r.freq / a.freq) / (one.freq / (SELECT n FROM n)) AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN one ON one.item = r.consequent"""
