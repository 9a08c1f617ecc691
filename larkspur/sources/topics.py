"""Message topics as tables: decoding records, starting from saved positions, publishing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from larkspur.operators.records import TOPIC_KEY
from larkspur.operators.sizing import maybe_broadcast

RECORD_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "msg_key", "msg_value"]


def decode_text(df: DataFrame, *cols: str) -> DataFrame:
    """Decode binary key/value columns as UTF-8 text; text columns are left as they are."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    return df.select(*[
        F.col(c).cast("string").alias(c) if c in cols and isinstance(types[c], BinaryType) else F.col(c)
        for c in df.columns
    ])


def positions_table(spark: SparkSession, start: Mapping[int, int]) -> DataFrame:
    """(kafka_partition, first_offset) rows from a {partition: offset} map."""
    return spark.createDataFrame([(int(p), int(o)) for p, o in start.items()],
                                 "kafka_partition INT, first_offset BIGINT")


def records_from_positions(records: DataFrame, positions: DataFrame | None) -> DataFrame:
    """Distinct records at or after each partition's saved position.

    ``positions`` has one row per partition (kafka_partition, first_offset);
    partitions without a row start at their earliest record.  The positions
    table is tiny (one row per topic partition) and is broadcast after a
    size check.
    """
    rec = decode_text(records, "msg_key", "msg_value").select(*RECORD_COLUMNS).dropDuplicates(TOPIC_KEY)
    if positions is None:
        return rec
    joined = rec.join(maybe_broadcast(positions), "kafka_partition", "left")
    return joined.where(F.col("first_offset").isNull() | (F.col("kafka_offset") >= F.col("first_offset"))).select(
        *RECORD_COLUMNS
    )


def read_kafka(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic read as a batch table of decoded records (needs the Kafka connector)."""
    from larkspur.streaming.sources import decode_kafka

    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return decode_kafka(raw)


def to_messages(df: DataFrame, key: str | None, value_cols: list[str], sep: str = " ") -> DataFrame:
    """Rows as text messages: ``key`` (may be NULL) and the value columns joined by ``sep``."""
    value = F.concat_ws(sep, *[F.col(c).cast("string") for c in value_cols])
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.alias("value"))


def publish(messages: DataFrame, servers: str, topic: str) -> None:
    """Write (key, value) text messages to a Kafka topic (needs the Kafka connector)."""
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_stream(messages: DataFrame, servers: str, topic: str, checkpoint: str):
    """Continuously publish a streaming table of (key, value) messages."""
    return (
        messages.writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .start()
    )
