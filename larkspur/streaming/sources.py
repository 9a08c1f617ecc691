"""Streaming sources: topic record files and Kafka topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import is_folder

RECORD_SCHEMA = "kafka_partition INT, kafka_offset BIGINT, ts TIMESTAMP, msg_key STRING, msg_value STRING"


def record_file_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, schema: str = RECORD_SCHEMA) -> DataFrame:
    """Topic records arriving as Parquet files in ``folder`` (optionally only names matching ``file_glob``).

    Files are taken in modification-time order; with ``max_files_per_trigger``
    each micro-batch reads at most that many new files.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The record table ``name`` under ``base_dir`` read as a stream, be it one file or a folder of files."""
    if is_folder(spark, f"{base_dir}/{name}.parquet"):
        return record_file_stream(spark, f"{base_dir}/{name}.parquet", None, max_files_per_trigger)
    return record_file_stream(spark, base_dir, f"{name}.parquet", max_files_per_trigger)


def decode_kafka(raw: DataFrame) -> DataFrame:
    """Kafka rows to records: key and value bytes decoded as UTF-8 text."""
    return raw.select(
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").cast("timestamp").alias("ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic as a stream of decoded records.

    On the first run the stream starts at ``starting_offsets`` (JSON per
    partition, or 'earliest'); afterwards the checkpoint holds the positions.
    Needs the Kafka connector package on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return decode_kafka(raw)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines from a TCP socket (column ``value``), with an arrival timestamp ``ts``.

    The socket source keeps no replayable positions, so it suits inspection
    and demos; production jobs read a topic or a folder instead.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select("value", F.current_timestamp().alias("ts"))
