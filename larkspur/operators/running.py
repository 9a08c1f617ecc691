"""Running totals and maxima over long histories of one key.

A window over a key puts all of its rows into one task.  Here the rows are
range-partitioned by key and order instead, so a busy key is cut into slices.
Each slice is worked out on its own and starts from what the slices before it
hand on: one value per slice, as only a slice's last key can go on in the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import cut_lineage

_SLICE, _KEY, _HANDED, _NEXT = "__slice", "__key", "__handed", "__next"


def _running(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str, combine, merge) -> DataFrame:
    parts = cut_lineage(df.withColumn(name, value).repartitionByRange(*key, *order)).withColumn(_SLICE, F.spark_partition_id())
    own = F.struct(*key) if key else F.struct(F.lit(0))
    parts = parts.withColumn(_KEY, own)
    last = parts.groupBy(_SLICE).agg(F.max(_KEY).alias(_KEY))  # one row per slice, as are the tables below
    ends = parts.join(F.broadcast(last), [_SLICE, _KEY]).groupBy(_SLICE, _KEY).agg(combine(name).alias(_HANDED))
    so_far = combine(_HANDED).over(Window.partitionBy(_KEY).orderBy(_SLICE))
    handed = ends.select(_KEY, so_far.alias(_HANDED), F.lead(_SLICE).over(Window.orderBy(_SLICE)).alias(_NEXT))
    inside = combine(name).over(Window.partitionBy(_SLICE, _KEY).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    out = parts.withColumn(name, inside).join(
        F.broadcast(handed.withColumnRenamed(_KEY, "__last")), (F.col(_SLICE) == F.col(_NEXT)) & (F.col(_KEY) == F.col("__last")), "left"
    )
    return out.withColumn(name, merge(F.col(name), F.col(_HANDED))).select(*df.columns, name)


def running_max(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the greatest ``value`` among the rows of the same ``key`` up to each row in ``order``.

    NULL values are skipped; before the first other one, the result is NULL.
    Rows that are equal in ``order`` may stand either way round, so ``order``
    should decide all that matters.  ``value`` may be a struct: with its time
    first, the result is the latest of the earlier rows.  Without a ``key``,
    all rows are one history.
    """
    return _running(df, key, order, value, name, F.max, F.greatest)


def running_sum(df: DataFrame, key: Sequence[str], order: Sequence[str], value: Column, name: str) -> DataFrame:
    """Add the sum of ``value``, which must not be NULL, over the rows of the same ``key`` up to each row in ``order``."""
    return _running(df, key, order, value, name, F.sum, lambda own, handed: own + F.coalesce(handed, F.lit(0)))


def running_count(df: DataFrame, key: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """Add each row's place, from 1, among the rows of the same ``key`` in ``order``."""
    return running_sum(df, key, order, F.lit(1).cast("bigint"), name)
