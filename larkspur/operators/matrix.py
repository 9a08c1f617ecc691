"""Distributed matrices held as DataFrames: indexed rows, coordinate entries, tiles, products.

A tall matrix is a table of ``(key, ARRAY<DOUBLE>)`` rows; nothing is ever
assembled on the driver except small local factors (d-by-k).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.numbers import uniform_hash
from larkspur.operators.ranking import with_position
from larkspur.operators.stats import complete_vectors


def index_rows(df: DataFrame, order: str, col: str = "features", d: int = 10, name: str = "row_index") -> DataFrame:
    """Complete vectors numbered 0, 1, 2, ... in ascending ``order`` with no gaps."""
    rows = complete_vectors(df, col, d).select(order, col)
    return with_position(rows, [F.col(order).asc()], name=name, start=0).select(order, name, col)


def matrix_entries(indexed: DataFrame, index: str = "row_index", col: str = "features") -> DataFrame:
    """Coordinate form (i, j, value), zeros kept."""
    return indexed.select(F.col(index).alias("i"), F.posexplode(col).alias("j", "value")).select(
        F.col("i").cast("bigint"), F.col("j").cast("int"), F.col("value").cast("double")
    )


def matrix_blocks(entries: DataFrame, rows_per_block: int = 2, cols_per_block: int = 2) -> DataFrame:
    """Tiles (bi, bj, values) with each tile's entries in row-major order.

    A tile holds at most rows_per_block * cols_per_block entries, so the
    grouping never builds a large list.
    """
    tiled = entries.select(
        F.floor(F.col("i") / rows_per_block).cast("bigint").alias("bi"),
        F.floor(F.col("j") / cols_per_block).cast("int").alias("bj"),
        F.struct("i", "j", "value").alias("e"),
    )
    grouped = tiled.groupBy("bi", "bj").agg(F.array_sort(F.collect_list("e")).alias("es"))
    return grouped.select("bi", "bj", F.transform("es", lambda e: e["value"]).alias("values"))


def multiply_local(df: DataFrame, key: str, col: str, b_columns: Sequence[Sequence[float]]) -> DataFrame:
    """Rows of A times the small local matrix B, one output row per (key, column c).

    ``b_columns[c]`` is column c of B.  Each dot product is an array
    expression evaluated where the row lives; B travels inside the plan.
    """
    out = []
    for c, column in enumerate(b_columns):
        coeffs = F.array(*[F.lit(float(v)) for v in column])
        dot = F.aggregate(F.zip_with(F.col(col), coeffs, lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v)
        out.append(F.struct(F.lit(c).alias("c"), dot.alias("value")))
    return df.select(key, F.explode(F.array(*out)).alias("e")).select(key, "e.c", "e.value")


def column_major(values: Sequence[float], n_rows: int) -> list[list[float]]:
    """Columns of a matrix given as one column-major list of values."""
    if len(values) % n_rows:
        raise ValueError("value count is not a multiple of the row count")
    return [list(values[k:k + n_rows]) for k in range(0, len(values), n_rows)]


def sampled_cosine_similarities(df: DataFrame, key: str, col: str = "features", d: int = 10,
                                threshold: float = 0.5, epsilon: float = 0.1, seed: int = 17) -> DataFrame:
    """Column cosine similarities by DIMSUM sampling (i < j).

    Pass 1 computes the column norms.  Pass 2 keeps the product x_i * x_j of
    a row with probability p_i * p_j, p_i = min(1, sqrt(gamma) / |c_i|), and
    weights it by 1 / (q_i q_j), q_i = min(sqrt(gamma), |c_i|), which makes
    every estimate unbiased.  gamma = 64 log(d) / (epsilon^2 * threshold), so
    pairs at or above ``threshold`` are estimated within ``epsilon`` relative
    error with high probability, while the number of sampled products per
    pair stays bounded however tall the table is.  One number per row, fixed
    by (key, seed), decides for all pairs, so most rows of a tall table are
    dropped before any product, and the sample repeats on any layout.
    """
    rows = complete_vectors(df, col, d).select(key, col)
    norms = rows.agg(*[F.sqrt(F.sum(F.get(col, i) * F.get(col, i))).alias(f"n{i}") for i in range(d)]).first()
    # oversampling: the relative standard deviation of an estimate near the threshold falls as
    # 1 / sqrt(gamma * threshold); the log(d) factor covers all d * d pairs at once
    gamma = 64.0 * math.log(max(d, 2)) / (epsilon * epsilon * threshold)
    sg = math.sqrt(gamma)
    norm = [float(norms[f"n{i}"] or 0.0) for i in range(d)]
    p = [min(1.0, sg / n) if n > 0 else 0.0 for n in norm]
    q = [min(sg, n) for n in norm]
    aggs, pairs, draw = [], [], F.col("__draw")
    for i in range(d):
        for j in range(i + 1, d):
            if q[i] == 0 or q[j] == 0:
                continue
            prod = F.get(col, i) * F.get(col, j) / F.lit(q[i] * q[j])
            aggs.append(F.sum(F.when(draw < p[i] * p[j], prod).otherwise(F.lit(0.0))).alias(f"c{i}_{j}"))
            pairs.append((i, j))
    if not aggs:
        return rows.sparkSession.createDataFrame([], "i INT, j INT, cosine DOUBLE")
    most = max(p[i] * p[j] for i, j in pairs)
    one = rows.select(col, uniform_hash(F.col(key), seed).alias("__draw")).where(draw < most).agg(*aggs)
    structs = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                        F.least(F.lit(1.0), F.col(f"c{i}_{j}")).alias("cosine")) for i, j in pairs]
    return one.select(F.explode(F.array(*structs)).alias("e")).select("e.*")
