"""Most frequent values of a column without grouping the whole column.

Each partition keeps a Misra-Gries summary of at most ``counters`` values,
built batch by batch with vectorized counts (``mapInPandas``).  The
summaries are merged by a small grouped sum, and the merged summary's top
values are the candidates: any value that occurs more than
2 N / (counters + 1) times among N rows is certainly among them.  A second
pass counts only the candidates exactly (a broadcast semi join against at
most ``2 * counters`` values), so reported counts carry no error and the
long tail of rare values is never shuffled.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _summaries(col: str, counters: int):
    def summarize(batches):
        current = pd.Series(dtype="int64")
        for pdf in batches:
            counts = pdf[col].value_counts(dropna=True)
            merged = pd.concat([current, counts]).groupby(level=0).sum()
            if len(merged) > counters:
                top = merged.nlargest(counters + 1)
                merged = top.iloc[:counters] - top.iloc[-1]  # values at zero stay: with a flat tail there may be no others
            current = merged.astype("int64")
        yield pd.DataFrame({col: current.index.astype(object), "n": current.to_numpy(dtype="int64")})

    return summarize


def heavy_hitters(df: DataFrame, col: str, k: int, order: list[Column] | None = None,
                  counters: int = 2000) -> DataFrame:
    """(col, count) of the ``k`` most frequent non-NULL values, with exact counts.

    Values occurring more than 2 N / (counters + 1) times are never missed;
    the default of 2000 counters covers every value above 0.1% of the rows.
    With no value that frequent, ``k`` of the others are returned.
    ``order`` breaks ties (default: count descending, then value ascending).
    """
    if k < 1 or counters < 1:
        raise ValueError("k and counters must be at least 1")
    counters = max(counters, k)
    values = df.select(col).where(F.col(col).isNotNull())
    schema = f"`{col}` {dict(values.dtypes)[col]}, n BIGINT"
    summaries = values.mapInPandas(_summaries(col, counters), schema)
    merged = summaries.groupBy(col).agg(F.sum("n").alias("n"))
    candidates = merged.orderBy(F.col("n").desc(), F.col(col).asc()).limit(2 * counters).select(col)
    exact = values.join(F.broadcast(candidates), col, "left_semi").groupBy(col).agg(F.count(F.lit(1)).alias("count"))
    ranking = order or [F.col("count").desc(), F.col(col).asc()]
    return exact.orderBy(*ranking).limit(k)
