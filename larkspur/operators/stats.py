"""Distributed statistics: one aggregation pass over the rows, d-by-d results.

Feature vectors are ``ARRAY<DOUBLE>`` columns of a fixed width ``d``.  Every
statistic is a single aggregate over the table (partial aggregates per task,
merged after a shuffle of d or d*d numbers), unpacked into long rows inside
Spark.  Only eigen-decompositions of the final d-by-d matrices run on the
driver, on numbers the aggregate already reduced.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


def complete_vectors(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """Rows whose vector is non-NULL with exactly ``d`` values."""
    return df.where(F.col(col).isNotNull() & (F.size(col) == d))


def _x(col: str, i: int) -> Column:
    return F.get(F.col(col), i)


def column_stats(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """(i, n, max, min, mean, variance, l1, l2) per feature over complete vectors."""
    rows = complete_vectors(df, col, d)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(d):
        x = _x(col, i)
        aggs += [
            F.max(x).alias(f"max{i}"), F.min(x).alias(f"min{i}"), F.avg(x).alias(f"mean{i}"),
            F.var_samp(x).alias(f"var{i}"), F.sum(F.abs(x)).alias(f"l1{i}"),
            F.sqrt(F.sum(x * x)).alias(f"l2{i}"),
        ]
    one = rows.agg(*aggs)
    structs = [
        F.struct(F.lit(i).alias("i"), F.col("n").alias("n"), F.col(f"max{i}").alias("max"),
                 F.col(f"min{i}").alias("min"), F.col(f"mean{i}").alias("mean"),
                 F.col(f"var{i}").alias("variance"), F.col(f"l1{i}").alias("l1"), F.col(f"l2{i}").alias("l2"))
        for i in range(d)
    ]
    return one.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def _pairwise(df: DataFrame, col: str, d: int, fn, name: str, upper_only: bool = False,
              diag: float | None = None) -> DataFrame:
    rows = complete_vectors(df, col, d)
    cells, entries = [], []
    for i in range(d):
        for j in range(i, d):
            if upper_only and i == j:
                continue
            cells.append(fn(_x(col, i), _x(col, j)).alias(f"c{i}_{j}"))
    one = rows.agg(*cells)
    for i in range(d):
        for j in range(d):
            if upper_only and i >= j:
                continue
            a, b = min(i, j), max(i, j)
            if i == j and diag is not None:
                entries.append(((i, j), None))
            else:
                entries.append(((i, j), f"c{a}_{b}"))
    structs = []
    for (i, j), cell in entries:
        v = F.lit(diag) if cell is None else F.col(cell)
        structs.append(F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), v.cast("double").alias(name)))
    return one.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def correlation_matrix(df: DataFrame, col: str = "features", d: int = 10, method: str = "pearson") -> DataFrame:
    """(i, j, corr) for all ordered pairs by Spark ML's correlation.

    The matrix is built by a tree aggregation over the vectors on the
    executors (for Spearman after a distributed sort of each column); only
    the d-by-d result reaches the driver.  Constant features give NaN.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Correlation

    vectors = complete_vectors(df, col, d).select(array_to_vector(F.col(col)).alias("v"))
    m = Correlation.corr(vectors, "v", method).head()[0].toArray()
    rows = [(i, j, float(m[i, j])) for i in range(d) for j in range(d)]
    return df.sparkSession.createDataFrame(rows, "i INT, j INT, corr DOUBLE")


def pearson_matrix(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """(i, j, corr) Pearson correlation for all ordered pairs; NaN where a feature is constant."""
    return correlation_matrix(df, col, d, "pearson")


def covariance_matrix(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """(i, j, cov): sample covariance with divisor n - 1; NULL with fewer than two vectors.

    The correlation of each pair times both standard deviations: Spark ML adds up the products of
    all pairs as one matrix, where an aggregate per pair would grow the plan with the square of d.
    """
    count, *variances = complete_vectors(df, col, d).agg(F.count(F.lit(1)), *[F.var_samp(_x(col, i)) for i in range(d)]).first()
    if count < 2:
        rows = [(i, j, None) for i in range(d) for j in range(d)]
        return df.sparkSession.createDataFrame(rows, "i INT, j INT, cov DOUBLE")
    variance = F.array(*[F.lit(v) for v in variances])
    own, other = F.get(variance, F.col("i")), F.get(variance, F.col("j"))
    cov = (F.when(F.col("i") == F.col("j"), own)
           .when((own == 0) | (other == 0), 0.0)  # a constant feature has no correlation
           .otherwise(F.col("corr") * (F.sqrt(own) * F.sqrt(other))))
    return correlation_matrix(df, col, d).select("i", "j", cov.alias("cov"))


def gram_matrix(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """(i, j, value): sum over rows of x_i * x_j."""
    return _pairwise(df, col, d, lambda a, b: F.sum(a * b), "value")


def cosine_similarities(df: DataFrame, col: str = "features", d: int = 10) -> DataFrame:
    """(i, j, cosine) for i < j, uncentred, from one aggregate of products and squares."""
    rows = complete_vectors(df, col, d)
    aggs = [F.sum(_x(col, i) * _x(col, i)).alias(f"s{i}") for i in range(d)]
    aggs += [F.sum(_x(col, i) * _x(col, j)).alias(f"p{i}_{j}") for i in range(d) for j in range(i + 1, d)]
    one = rows.agg(*aggs)
    structs = [
        F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                 (F.col(f"p{i}_{j}") / (F.sqrt(F.col(f"s{i}")) * F.sqrt(F.col(f"s{j}")))).alias("cosine"))
        for i in range(d) for j in range(i + 1, d)
    ]
    return one.select(F.explode(F.array(*structs)).alias("e")).select("e.*")


def pair_correlation(df: DataFrame, x: Column, y: Column) -> DataFrame:
    """One row: n and the Pearson correlation of two columns."""
    return df.agg(F.count(F.lit(1)).alias("n"), F.corr(x, y).alias("corr"))


# ----------------------------------------------------------------- chi-square

def chi_square_fit(observed: DataFrame, count_col: str, expected_col: str | None = None) -> DataFrame:
    """Goodness of fit of category counts: statistic, degrees of freedom, p-value.

    Expected weights are rescaled to the observed total; without them every
    category has an equal share.  The squared differences are summed over the
    counts, so large totals lose no digits.  No counts give NULLs.
    """
    spark = observed.sparkSession
    weight = F.lit(1.0) if expected_col is None else F.col(expected_col).cast("double")
    counts = observed.select(F.col(count_col).cast("double").alias("o"), weight.alias("w"))
    total = counts.agg(F.sum("o").alias("all_o"), F.sum("w").alias("all_w"), F.count(F.lit(1)).alias("k"))
    expected = F.col("w") / F.col("all_w") * F.col("all_o")
    row = counts.crossJoin(F.broadcast(total)).agg(  # the totals are one row
        F.sum((F.col("o") - expected) * (F.col("o") - expected) / expected).alias("statistic"), F.max("k").alias("k")
    ).first()
    p_value = None
    if row.statistic is not None and row.k > 1:
        gamma = spark.sparkContext._jvm.org.apache.commons.math3.special.Gamma
        p_value = float(gamma.regularizedGammaQ((row.k - 1) / 2.0, row.statistic / 2.0))
    dof = None if row.k is None else row.k - 1
    return spark.createDataFrame([(row.statistic, dof, p_value)],
                                 "statistic DOUBLE, degrees_of_freedom INT, p_value DOUBLE")


def chi_square_uniform(observed: DataFrame, count_col: str) -> DataFrame:
    """Goodness of fit of category counts against equal shares."""
    return chi_square_fit(observed, count_col)


def _upper_tail(statistic: float, dof: int) -> float:
    """Chance of a chi-square value of ``statistic`` or more: a finite sum, as ``dof`` is a whole number."""
    half, odd = statistic / 2, dof % 2
    if half <= 0:
        return 1.0
    log_term = -half - (math.lgamma(1.5) - math.log(half) / 2 if odd else 0)
    total = math.erfc(math.sqrt(half)) if odd else 0.0
    for k in range(dof // 2):
        total += math.exp(log_term)
        log_term += math.log(half) - math.log(k + 1 + odd / 2)
    return min(total, 1.0)


@F.pandas_udf(DoubleType())
def chi_square_tail(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    """Upper-tail probability of each statistic; Spark has no such function of its own."""
    return pd.Series([_upper_tail(s, int(d)) for s, d in zip(statistic, dof)], dtype="float64")


def chi_square_by_group(counts: DataFrame, group: str, category: str, count_col: str) -> DataFrame:
    """(group, total, statistic, degrees_of_freedom, p_value): each group's counts against the shares of all groups.

    ``counts`` has one row per group and category; a missing one is a count of
    zero, which adds its expected count.  Only category totals are joined.
    """
    n = F.col(count_col)
    every = counts.agg(F.sum(n).alias("all"), F.count_distinct(category).alias("k"))
    shares = counts.groupBy(category).agg(F.sum(n).alias("of_category"))
    totals = counts.groupBy(group).agg(F.sum(n).alias("total"))
    rows = counts.join(shares, category).join(totals, group).crossJoin(F.broadcast(every))  # one row
    expected = F.col("total") * F.col("of_category") / F.col("all")
    unseen = F.first("total") * (F.first("all") - F.sum("of_category")) / F.first("all")
    tests = rows.groupBy(group).agg(
        F.first("total").alias("total"),
        (F.sum((n - expected) * (n - expected) / expected) + unseen).alias("statistic"),
        (F.first("k") - 1).cast("int").alias("degrees_of_freedom"),
    )
    one = F.col("degrees_of_freedom") == 0
    return tests.withColumn("statistic", F.when(one, 0.0).otherwise(F.col("statistic"))).withColumn(
        "p_value", F.when(one, 1.0).otherwise(chi_square_tail("statistic", "degrees_of_freedom"))
    )


# ----------------------------------------------------- eigen-decompositions

def _square(long_df: DataFrame, value: str, d: int):
    import numpy as np

    m = np.zeros((d, d))
    for r in long_df.collect():  # d * d numbers, already reduced by the aggregate
        m[r["i"], r["j"]] = r[value]
    return m


def _signed(vectors):
    """Flip each column so its entry of largest absolute value is positive."""
    import numpy as np

    out = vectors.copy()
    for c in range(out.shape[1]):
        if out[np.argmax(np.abs(out[:, c])), c] < 0:
            out[:, c] = -out[:, c]
    return out


def principal_components(df: DataFrame, col: str = "features", d: int = 10, k: int = 3) -> DataFrame:
    """(i, c, loading, variance): top-``k`` unit eigenvectors of the sample covariance.

    The covariance is one distributed aggregate; only the d-by-d matrix is
    decomposed locally.  Each component is signed so its largest-magnitude
    entry is positive.
    """
    import numpy as np

    cov = _square(covariance_matrix(df, col, d), "cov", d)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    comps = _signed(vecs[:, order])
    rows = [(i, c, float(comps[i, c]), float(vals[order[c]])) for i in range(d) for c in range(len(order))]
    return df.sparkSession.createDataFrame(rows, "i INT, c INT, loading DOUBLE, variance DOUBLE")


def truncated_svd(df: DataFrame, key: str, col: str = "features", d: int = 10, k: int = 4) -> DataFrame:
    """Long rows (factor, idx, col, value) of A = U diag(s) V^T truncated to ``k`` values.

    A^T A is one distributed aggregate; its eigenvectors are V and the square
    roots of its eigenvalues are s.  U = A V diag(1/s) is then computed row by
    row where the rows live.  V columns are signed so their largest-magnitude
    entry is positive, and U follows.
    """
    import numpy as np

    from larkspur.operators.matrix import multiply_local

    gram = _square(gram_matrix(df, col, d), "value", d)
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1][:k]
    s = np.sqrt(np.clip(vals[order], 0.0, None))
    v = _signed(vecs[:, order])
    spark = df.sparkSession
    small = [("s", 0, c, float(s[c])) for c in range(len(order))]
    small += [("V", i, c, float(v[i, c])) for i in range(d) for c in range(len(order))]
    small_df = spark.createDataFrame(small, "factor STRING, idx BIGINT, col INT, value DOUBLE")
    scaled = [[float(v[i, c] / s[c]) if s[c] > 0 else 0.0 for i in range(d)] for c in range(len(order))]
    u = multiply_local(complete_vectors(df, col, d), key, col, scaled).select(
        F.lit("U").alias("factor"), F.col(key).cast("bigint").alias("idx"), F.col("c").cast("int").alias("col"),
        F.col("value").cast("double"),
    )
    return small_df.unionByName(u)
