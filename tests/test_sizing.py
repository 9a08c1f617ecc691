"""Broadcasts are decided by measured bytes, not by row counts."""

from pyspark.sql import functions as F

from larkspur.operators.sizing import fits_in_bytes, maybe_broadcast


def test_few_wide_rows_are_too_large(spark):
    wide = spark.range(3).select("id", F.repeat(F.lit("x"), 1000).alias("text"))
    assert fits_in_bytes(wide, 4000) and not fits_in_bytes(wide, 3000)
    assert fits_in_bytes(wide.where("id < 0"), 0)


def test_hint_only_below_the_limit(spark):
    nulls = spark.range(10).select(F.lit(None).cast("string").alias("a"))
    hinted = lambda df: "broadcast" in df._jdf.queryExecution().logical().toString().lower()
    assert hinted(maybe_broadcast(nulls)) and not hinted(maybe_broadcast(nulls, 50))
