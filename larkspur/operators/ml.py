"""Model fitting and scoring with Spark ML, plus closed-form models as DataFrame aggregates.

Training data is cached for the iterative fits; scoring is a ``transform``
or a column expression, so it runs where the rows are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.numbers import gaussian_hash, uniform_hash


def with_vector(df: DataFrame, col: str = "features", out: str = "fv") -> DataFrame:
    """Add an ML vector column built from an ARRAY<DOUBLE> column."""
    return df.withColumn(out, array_to_vector(F.col(col)))


def naive_bayes_model(train: DataFrame, label: str = "label", col: str = "features", d: int = 10,
                      smoothing: float = 1.0) -> list[tuple[float, float, list[float]]]:
    """Fit multinomial naive Bayes in closed form: (label, prior, theta) of each class, by label.

    prior(c) = log(n_c / n); theta(c, j) = log((S_cj + smoothing) / (S_c + d * smoothing)).
    The fit is one grouped aggregate; its result (classes x d numbers) is the
    model, brought to the driver in one pass.
    """
    per_class = train.groupBy(label).agg(
        F.count(F.lit(1)).alias("n_c"), *[F.sum(F.get(col, j)).alias(f"s{j}") for j in range(d)]
    )
    import math

    rows = sorted(per_class.collect(), key=lambda r: r[label])
    n = sum(r["n_c"] for r in rows)
    model = []
    for r in rows:
        sums = [float(r[f"s{j}"] or 0.0) for j in range(d)]
        total = sum(sums)
        model.append((float(r[label]), math.log(r["n_c"] / n),
                      [math.log((s + smoothing) / (total + d * smoothing)) for s in sums]))
    return model


def naive_bayes_scorer(model: list[tuple[float, float, list[float]]], col: str = "features"):
    """A function that adds the likeliest class under ``naive_bayes_model`` to a DataFrame."""

    def score(df: DataFrame, out: str = "prediction") -> DataFrame:
        scores = [
            F.lit(prior) + sum((F.get(col, j) * F.lit(t) for j, t in enumerate(theta)), F.lit(0.0))
            for _, prior, theta in model
        ]
        labels = F.array(*[F.lit(c) for c, _, _ in model])
        arr = F.array(*scores)
        # first maximum wins, and classes are in ascending order: ties go to the smaller label
        best = F.array_position(arr, F.array_max(arr))
        return df.withColumn(out, F.element_at(labels, best.cast("int")))

    return score


def naive_bayes_scores(train: DataFrame, label: str = "label", col: str = "features", d: int = 10,
                       smoothing: float = 1.0):
    """Fit naive Bayes; returns a function scoring a DataFrame."""
    return naive_bayes_scorer(naive_bayes_model(train, label, col, d, smoothing), col)


def deterministic_split(df: DataFrame, key: str, train_residues: Sequence[int] = (0, 1, 2), modulus: int = 5):
    """(train, test): rows with key mod ``modulus`` in ``train_residues`` train, the rest test."""
    cond = F.pmod(F.col(key), F.lit(modulus)).isin(list(train_residues))
    return df.where(cond), df.where(~cond)


# ------------------------------------------------------------ table makers
# Each maker turns a table of row keys into training data.  Values are drawn
# from hashes of (key, seed), so a table is the same on any layout and grows
# with the key table.

def make_cluster_table(keys: DataFrame, key: str, k: int = 5, d: int = 3, scale: float = 1.0,
                       seed: int = 2) -> DataFrame:
    """Points scattered with N(0, scale^2) noise around ``k`` centres drawn from N(0, 1)."""
    import random

    rng = random.Random(seed)
    centres = [[rng.gauss(0.0, 1.0) for _ in range(d)] for _ in range(k)]
    cluster = F.floor(uniform_hash(F.col(key), seed, 999) * k).cast("int")
    centre = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    feats = F.array(*[F.get(F.element_at(centre, cluster + 1), j) + F.lit(scale) * gaussian_hash(F.col(key), seed, j)
                      for j in range(d)])
    return keys.select(key, cluster.alias("cluster"), feats.alias("features"))


def make_linear_table(keys: DataFrame, key: str, d: int = 10, eps: float = 0.1, intercept: float = 0.0,
                      seed: int = 42) -> DataFrame:
    """label = intercept + w . x + eps * N(0, 1), x uniform in [-1, 1), fixed random weights w."""
    import random

    rng = random.Random(seed)
    w = [rng.uniform(-1.0, 1.0) for _ in range(d)]
    xs = [uniform_hash(F.col(key), seed, j) * 2.0 - 1.0 for j in range(d)]
    label = F.lit(intercept) + sum((x * F.lit(wj) for x, wj in zip(xs, w)), F.lit(0.0)) + F.lit(eps) * gaussian_hash(
        F.col(key), seed, d + 1)
    return keys.select(key, label.alias("label"), F.array(*xs).alias("features"))


def make_binary_table(keys: DataFrame, key: str, d: int = 10, eps: float = 1.0, p: float = 0.5,
                      seed: int = 42) -> DataFrame:
    """label 1 with probability p; features N(0, 1) shifted by label * eps."""
    label = (uniform_hash(F.col(key), seed, 999) < F.lit(p)).cast("double")
    feats = F.array(*[gaussian_hash(F.col(key), seed, j) + label * F.lit(eps) for j in range(d)])
    return keys.select(key, label.alias("label"), feats.alias("features"))


def make_count_table(keys: DataFrame, key: str, d: int = 3, classes: int = 3, max_count: int = 5,
                     seed: int = 42) -> DataFrame:
    """Integer count features in 0..max_count-1 and an unrelated class label in 0..classes-1."""
    label = F.floor(uniform_hash(F.col(key), seed, 999) * classes).cast("double")
    feats = F.array(*[F.floor(uniform_hash(F.col(key), seed, j) * max_count).cast("double") for j in range(d)])
    return keys.select(key, label.alias("label"), feats.alias("features"))


__all__ = [
    "array_to_vector",
    "deterministic_split",
    "make_binary_table",
    "make_cluster_table",
    "make_count_table",
    "make_linear_table",
    "naive_bayes_model",
    "naive_bayes_scorer",
    "naive_bayes_scores",
    "vector_to_array",
    "with_vector",
]


def classification_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n and the share of rows whose prediction equals the label."""
    hit = (F.col(prediction) == F.col(label)).cast("double")
    return scored.agg(F.count(F.lit(1)).alias("n"), (F.sum(hit) / F.count(F.lit(1))).alias("accuracy"))


def regression_error(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mean squared error and its root."""
    se = (F.col(prediction) - F.col(label)) ** 2
    return scored.agg(F.count(F.lit(1)).alias("n"), F.avg(se).alias("mse"), F.sqrt(F.avg(se)).alias("rmse"))
