"""Repeatable sampling and splitting decided by a key and a seed, not by the layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.functions.numbers import uniform_hash


def keyed_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Bernoulli sample: each row kept with probability ``fraction``, decided by (key, seed)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return df.where(uniform_hash(F.col(key), seed) < F.lit(fraction))


def keyed_split(df: DataFrame, key: str, weights: Sequence[float], seed: int,
                names: Sequence[str] = ("train", "test"), column: str = "split") -> DataFrame:
    """Label every row with one side of a weighted split decided by (key, seed).

    The sides are disjoint and cover every row; the same key and seed give the
    same side on any number of partitions.
    """
    if len(weights) != len(names):
        raise ValueError("one name per weight")
    total = float(sum(weights))
    u = uniform_hash(F.col(key), seed)
    expr, acc = None, 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        acc += w / total
        cond = u < F.lit(acc)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(column, expr)
