"""Isotonic regression over any number of distinct values, without gathering them anywhere.

Neighbours that fall are pooled into one block with their mean, until nothing
falls any more.  The order of pooling does not change the result, so groups of
neighbouring blocks are pooled side by side.  In the next round the groups are
cut elsewhere, so that what met at a border now lies inside of a group.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ranking import with_position
from larkspur.operators.running import running_max
from larkspur.session import run_folder, write_and_read

# Blocks that one task pools.
GROUP = 1 << 18


def pool_falling(totals: list[float], weights: list[float]) -> tuple[list[int], list[float], list[float]]:
    """First place, total and weight of each block that is left when no mean falls."""
    first, total, weight = [], [], []
    for place, (t, w) in enumerate(zip(totals, weights)):
        start = place
        while total and total[-1] * w >= t * weight[-1]:
            t, w, start = t + total.pop(), w + weight.pop(), first.pop()
        first.append(start)
        total.append(t)
        weight.append(w)
    return first, total, weight


def _pool(group: pa.Table) -> pa.Table:
    group = group.sort_by("x")
    first, total, weight = pool_falling(group.column("total").to_pylist(), group.column("weight").to_pylist())
    return pa.table({"x": group.column("x").take(pa.array(first, pa.int64())), "total": pa.array(total, pa.float64()), "weight": pa.array(weight, pa.float64())})


def isotonic_fit(points: DataFrame, x: Column, y: Column, group: int = GROUP) -> DataFrame:
    """(x, fitted): the non-decreasing values closest to ``y`` in squared error, at every distinct ``x``.

    Points with a NULL in either are left out.  Rounds end when none of two
    differently cut ones pooled anything, or when one group held all blocks.
    """
    path = run_folder(points.sparkSession, "isotonic")
    rows = points.select(x.cast("double").alias("x"), y.cast("double").alias("y")).dropna()
    means = rows.groupBy("x").agg(F.sum("y").alias("total"), F.count(F.lit(1)).cast("double").alias("weight"))
    values = blocks = write_and_read(means, f"{path}/values")
    left, quiet, shift, number = blocks.count(), 0, 0, 0
    while quiet < 2:
        whole = left <= group
        cut = F.lit(0) if whole else F.floor((F.col("place") + shift) / group)
        placed = blocks if whole else with_position(blocks, [F.col("x")], "place", 0)
        pooled = placed.withColumn("part", cut).select("part", "x", "total", "weight").groupBy("part").applyInArrow(_pool, "x double, total double, weight double")
        blocks = write_and_read(pooled, f"{path}/{number}")
        before, left = left, blocks.count()
        quiet = 2 if whole else quiet + 1 if left == before else 0
        shift, number = group // 2 - shift, number + 1
    steps = blocks.select("x", F.lit(0).alias("kind"), (F.col("total") / F.col("weight")).alias("mean"))
    asked = values.select("x", F.lit(1).alias("kind"))
    return running_max(steps.unionByName(asked, allowMissingColumns=True), [], ["x", "kind"], F.col("mean"), "fitted").where("kind = 1").select("x", "fitted")
