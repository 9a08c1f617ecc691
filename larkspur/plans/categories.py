"""Items under grandparent categories of a category tree, by two nested membership tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import load_table


def category_tree(part: DataFrame) -> DataFrame:
    """(id, parent): one node per part key, parent = key div 10 for keys of 10 and more."""
    key = F.col("p_partkey")
    return part.select(key.alias("id"), F.when(key >= 10, F.floor(key / 10).cast("bigint")).alias("parent"))


def ancestor_item_counts(items: DataFrame, category: str, tree: DataFrame) -> DataFrame:
    """(category, n) for categories that are grandparents in ``tree``.

    Grandparent: the parent of some node that is itself a parent.  Items are
    counted per category first (partial aggregation), and only the counts go
    through the two semi joins.
    """
    parents = tree.where(F.col("parent").isNotNull()).select(F.col("parent").alias("id")).distinct()
    grandparents = tree.join(parents, "id", "left_semi").where(F.col("parent").isNotNull()).select(
        F.col("parent").alias("category")
    ).distinct()
    counts = items.groupBy(F.col(category).alias("category")).agg(F.count(F.lit(1)).alias("n"))
    return counts.join(grandparents, "category", "left_semi")


def ancestor_category_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Line items counted under each grandparent part category."""
    tree = category_tree(load_table(spark, base_dir, "part"))
    items = load_table(spark, base_dir, "lineitem").select("l_partkey")
    out = ancestor_item_counts(items, "l_partkey", tree)
    return out.select(F.col("category").cast("bigint"), "n")


ANCESTOR_CATEGORY_COUNTS_SQL = """WITH tree AS (
  SELECT p_partkey AS id, CASE WHEN p_partkey >= 10 THEN CAST(floor(p_partkey / 10) AS BIGINT) END AS parent FROM part)
SELECT CAST(l_partkey AS BIGINT) AS category, count(*)::BIGINT AS n FROM lineitem
WHERE l_partkey IN (SELECT parent FROM tree WHERE parent IS NOT NULL
                    AND id IN (SELECT parent FROM tree WHERE parent IS NOT NULL))
GROUP BY l_partkey"""
