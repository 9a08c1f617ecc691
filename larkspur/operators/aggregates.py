"""Keyed and global aggregates built from Spark's partial/final aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, keys: Sequence[str], value: str, result: str = "total",
               count_as: str | None = None) -> DataFrame:
    """Sum of ``value`` per key (the reduce-by-key report), optionally with a row count."""
    aggs = [F.sum(value).alias(result)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def global_totals(df: DataFrame, value: str) -> DataFrame:
    """One row: total, n and mean (as DOUBLE, NULL when there are no rows) of ``value``."""
    return df.agg(
        F.sum(value).alias("total"),
        F.count(value).alias("n"),
        (F.sum(value).cast("double") / F.count(value)).alias("mean"),
    )


def two_level_aggregate(df: DataFrame, group: str, value: str, zero: int = 1) -> DataFrame:
    """Group sums seeded with ``zero``, then folded by sum and by product.

    s_g = zero + sum(value) per group; fold_total = zero + sum(s_g);
    product_total = zero * product(s_g) as a DOUBLE.  Both levels are plain
    aggregates, so the result does not depend on how rows are partitioned.
    """
    per_group = df.groupBy(group).agg((F.lit(zero) + F.sum(value)).alias("s"))
    return per_group.agg(
        (F.lit(zero) + F.coalesce(F.sum("s"), F.lit(0))).cast("bigint").alias("fold_total"),
        (F.lit(float(zero)) * F.coalesce(F.product("s"), F.lit(1.0))).cast("double").alias("product_total"),
    )


def combine_by_key(df: DataFrame, key: str, group: str, order: str, value: str, result: str = "combined",
                   first_sep: str = "_", inner_sep: str = "@", outer_sep: str = "$") -> DataFrame:
    """Join values into one string per key with distinct joiners inside and between groups.

    Inside a (key, group) the values, in ascending ``order``, read
    ``v1 + first_sep + inner_sep + v2 + inner_sep + v3 ...``; the group strings
    of a key, in ascending ``group``, are joined with ``outer_sep``.  Sorting
    happens per (key, group) first, so each key's work is split by group.
    """
    inner = df.groupBy(key, group).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("vs"))
    vals = F.transform("vs", lambda s: s[value])
    rest = F.array_join(F.transform(F.slice(vals, 2, F.greatest(F.size(vals) - 1, F.lit(1))),
                                    lambda v: F.concat(F.lit(inner_sep), v)), "")
    part = inner.select(key, group, F.concat(F.get(vals, 0), F.lit(first_sep), rest).alias("part"))
    outer = part.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(group, "part"))).alias("ps"))
    return outer.select(key, F.array_join(F.transform("ps", lambda s: s["part"]), outer_sep).alias(result))


def collect_by_key(df: DataFrame, key: str, value: str, result: str = "values", count_as: str = "n") -> DataFrame:
    """Per key, the sorted list of its values and their number."""
    return df.groupBy(key).agg(
        F.sort_array(F.collect_list(value)).alias(result),
        F.count(value).alias(count_as),
    )


def geometric_mean(df: DataFrame, value: str, by: Sequence[str] = (), result: str = "geo_mean") -> DataFrame:
    """(by..., n, geometric mean) of ``value``, as exp(mean(ln|x|)) so nothing overflows.

    NULLs are skipped; no rows give NULL; any zero gives 0; an odd number of
    negative values makes the real root undefined, given as NaN.
    """
    x = F.col(value)
    n = F.count(x)
    zeros = F.sum(F.when(x == 0, 1).otherwise(0))
    negatives = F.sum(F.when(x < 0, 1).otherwise(0))
    log_mean = F.avg(F.when(x != 0, F.log(F.abs(x.cast("double")))))
    gm = (
        F.when(n == 0, F.lit(None).cast("double"))
        .when(zeros > 0, F.lit(0.0))
        .when((negatives % 2 == 1) & (n > 1), F.lit(float("nan")))
        .when(negatives % 2 == 1, -F.exp(log_mean))
        .otherwise(F.exp(log_mean))
    )
    return df.groupBy(*by).agg(n.alias("n"), gm.alias(result))


def fill_missing(df: DataFrame, col: str, fallback: str, result: str | None = None) -> DataFrame:
    """``col`` with NULLs replaced by ``fallback`` (a column name), two-argument fill-null style.

    When the two columns have different types both are brought to text, so
    a number can stand in for a missing name.
    """
    types = dict(df.dtypes)
    a, b = F.col(col), F.col(fallback)
    if types[col] != types[fallback]:
        a, b = a.cast("string"), b.cast("string")
    return df.withColumn(result or col, F.coalesce(a, b))
