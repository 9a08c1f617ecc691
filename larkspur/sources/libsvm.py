"""LIBSVM text: ``label index:value ...`` with indices from 1 and zero values left out."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features",
                 mode: str = "errorifexists") -> None:
    """Write one LIBSVM line per row from an ARRAY<DOUBLE> feature column."""
    pairs = F.transform(F.col(features), lambda v, i: F.struct((i + 1).alias("i"), v.alias("v")))
    nonzero = F.filter(pairs, lambda p: p["v"] != 0)
    terms = F.transform(nonzero, lambda p: F.concat(p["i"].cast("string"), F.lit(":"), p["v"].cast("string")))
    line = F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_join(terms, " "))
    df.select(F.rtrim(line).alias("value")).write.mode(mode).text(path)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """(label, features ARRAY<DOUBLE>) with a fixed width, so no extra pass finds the width."""
    df = spark.read.format("libsvm").option("numFeatures", num_features).load(path)
    return df.select("label", vector_to_array("features").alias("features"))
