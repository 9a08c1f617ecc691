"""SQL over DataFrames registered as temporary views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view of that name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
