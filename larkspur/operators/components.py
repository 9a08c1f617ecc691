"""Connected components of an edge table, by rounds of star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    A round first ties each node's larger neighbours, then its smaller ones, to the smallest node
    around it. Rounds grow with the logarithm of the graph. Each is written to the shared
    checkpoint folder, so a lost executor does not repeat the ones before. Nodes that stand in no
    edge between two different nodes are left out.
    """
    spark, folder = edges.sparkSession, run_folder(edges.sparkSession, "components")

    def written(rows: DataFrame, number: int) -> tuple[DataFrame, tuple]:
        rows.distinct().write.parquet(f"{folder}/{number}")
        kept = spark.read.parquet(f"{folder}/{number}")
        return kept, tuple(kept.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    now, state = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), 0)
    number = 0
    while True:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        number += 1
        before = state
        now, state = written(small.unionByName(least.select("a", F.col("m").alias("b"))), number)
        if state == before:
            break
    roots = now.select(F.col("b").alias("node")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots.select("node", F.col("node").alias("component")))
