"""Physical layout: buckets, clustering by key, per-category folders, compaction, skew reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PID = "__pid"


def bucket_and_sort(df: DataFrame, key: str, n: int, bucket: str = "bucket", seq: str = "seq") -> DataFrame:
    """Spread rows into ``n`` buckets, bucket = key mod n (non-negative), each sorted by key.

    Partition ``b`` holds exactly bucket ``b`` (``repartitionById``) and is
    sorted within itself, so writing the frame stores one sorted file per
    bucket.  ``seq`` is the 1-based position inside the bucket, computed from
    the sorted partition itself instead of a window over the whole bucket.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    b = F.pmod(F.col(key), F.lit(n)).cast("int")
    laid = df.withColumn(bucket, b).repartitionById(n, F.col(bucket)).sortWithinPartitions(key)
    local = F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    return laid.withColumn(seq, local + F.lit(1))


def with_bucket(df: DataFrame, key: Column, n: int, bucket: str = "bucket") -> DataFrame:
    """Number one of ``n`` buckets for each row, the same for equal keys; NULL keys share one."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return df.withColumn(bucket, F.pmod(F.hash(key), F.lit(n)).cast("int"))


def cluster_by(df: DataFrame, key: Column, n: int, bucket: str = "bucket") -> DataFrame:
    """Put all rows with the same ``key`` value in one of ``n`` buckets (partition = bucket)."""
    return with_bucket(df, key, n, bucket).repartitionById(n, F.col(bucket))


def write_by_category(df: DataFrame, category: str, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """One folder per category value holding a single file.

    Rows are shuffled by category first so each category is written by one
    task; this suits reports whose per-category size is modest.
    """
    df.repartition(category).write.mode(mode).partitionBy(category).format(fmt).save(path)


def compact(df: DataFrame, n: int, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Rewrite ``df`` as exactly ``n`` files (non-empty input), rows unchanged.

    Compacting (fewer partitions than now) merges partitions without a
    shuffle; spreading uses a round-robin shuffle, which Spark makes
    retry-safe by sorting rows before it.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    current = df.rdd.getNumPartitions()
    laid = df.coalesce(n) if n < current else df.repartition(n)
    laid.write.mode(mode).format(fmt).save(path)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per physical partition, with each partition's share and its ratio to the mean."""
    counts = df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))
    # one row per partition, so a window over all of them is small
    everything = Window.partitionBy()
    total = F.sum("rows").over(everything)
    parts = F.count(F.lit(1)).over(everything)
    return counts.select(
        F.col("partition").cast("int"),
        "rows",
        (F.col("rows") / total).alias("share"),
        (F.col("rows") * parts / total).alias("ratio_to_mean"),
    )
