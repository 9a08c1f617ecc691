"""Ordering operators: global positions, per-group top N, top k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larkspur.session import cut_lineage

_PID = "__pid"
_MID = "__mid"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add a dense position (``start``, ``start`` + 1, ...) in the given total order.

    A window without PARTITION BY would pull every row into one task.  Instead
    the rows are range-partitioned and sorted by ``order`` (a distributed
    sort), written to the checkpoint folder so both passes below see the same
    layout, and numbered as offset-of-partition + index-within-partition.  The
    per-partition counts are one row per partition, so only they are
    broadcast.  ``order`` should end in a unique key so ties are decided.
    """
    sorted_df = cut_lineage(df.orderBy(*order))
    tagged = sorted_df.select(
        "*",
        F.spark_partition_id().alias(_PID),
        F.monotonically_increasing_id().alias(_MID),
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        _PID,
        (F.sum("__n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    local_index = F.col(_MID) - F.shiftleft(F.col(_PID).cast("bigint"), 33)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col("__off") + local_index + F.lit(start))
        .drop(_PID, _MID, "__off")
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, name: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n.

    ``row_number() <= n`` is planned as a per-partition group limit before
    the shuffle (WindowGroupLimit), so each group ships at most ``n`` rows
    per input partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_k(df: DataFrame, k: int, order: Sequence[Column], name: str = "position") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k (TakeOrderedAndProject, no full sort)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    head = df.orderBy(*order).limit(k)
    # at most k rows reach this window
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def rows_of_first_keys(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """All rows whose place in ``order`` is among the first ``k`` distinct places, copies included.

    Each task keeps the rows of its own first ``k`` places before the shuffle, so copies can be
    removed from a few rows instead of the whole table.
    """
    place = "__place"
    return df.withColumn(place, F.dense_rank().over(Window.orderBy(*order))).where(F.col(place) <= k).drop(place)
