"""Topic jobs: reading records from saved positions and publishing table rows as messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.records import TOPIC_KEY
from larkspur.operators.running import running_max
from larkspur.session import load_table, path_exists, run_folder
from larkspur.sources.topics import positions_table, publish, records_from_positions, to_messages

TOPICS = ("order_events", "click_events", "text_lines")


def decode_topic_records(spark: SparkSession, base_dir: str, start: Mapping[int, int] | None = None,
                         positions_path: str | None = None) -> DataFrame:
    """Distinct order records at or after the saved position of their partition.

    Positions come from ``positions_path`` (a table of kafka_partition,
    first_offset) when it exists, else from ``start``; partitions without one begin at their earliest record.
    """
    if positions_path and path_exists(spark, positions_path):
        positions = spark.read.parquet(positions_path)
    else:
        positions = positions_table(spark, start or {})
    return records_from_positions(load_table(spark, base_dir, "order_events"), positions)


def publish_records(spark: SparkSession, base_dir: str, servers: str | None = None, topic: str = "orders",
                    outbox: str | None = None) -> DataFrame:
    """Order records as (key, value) text messages, published to ``topic``.

    Without a broker address the messages go to a JSON-lines outbox folder
    instead, from which they can be replayed; the messages are returned.
    """
    records = records_from_positions(load_table(spark, base_dir, "order_events"), None)
    messages = to_messages(records, "msg_key", ["msg_value"])
    if servers:
        publish(messages, servers, topic)
        return messages
    path = outbox or run_folder(spark, "outbox")
    messages.write.json(path)
    return spark.read.schema("key STRING, value STRING").json(path)


def topic_health(records: DataFrame) -> DataFrame:
    """Per topic partition of (topic, kafka_partition, kafka_offset, ts): where to resume, gaps, copies and lateness.

    A record is late when one before it in the partition has a later time.
    The latest time so far is a running maximum over slices of offsets, so a
    topic with a single partition is still worked on by many tasks.
    """
    key = ["topic", "kafka_partition"]
    once = records.groupBy(*key, "kafka_offset").agg(F.max("ts").alias("ts"), F.count(F.lit(1)).alias("copies"))
    seen = running_max(once, key, ["kafka_offset"], F.col("ts"), "latest")
    behind = F.unix_micros("latest") - F.unix_micros("ts")
    first, last, found = F.min("kafka_offset"), F.max("kafka_offset"), F.count(F.lit(1))
    return seen.groupBy(*key).agg(
        found.alias("records"),
        (F.sum("copies") - found).alias("redelivered"),
        first.alias("first_offset"),
        (last + 1).alias("next_offset"),
        (last + 1 - first - found).alias("missing"),
        F.count_if(behind > 0).alias("late"),
        F.max(behind).alias("max_late_us"),
    )


def topic_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resume positions, missing offsets, redeliveries and lateness of the order, click and text topics."""
    topics = [load_table(spark, base_dir, t).select(F.lit(t).alias("topic"), *TOPIC_KEY, "ts") for t in TOPICS]
    return topic_health(topics[0].unionByName(topics[1]).unionByName(topics[2]))


TOPIC_HEALTH_REPORT_SQL = """WITH r AS (
  SELECT 'order_events' AS topic, kafka_partition, kafka_offset, ts FROM order_events
  UNION ALL SELECT 'click_events', kafka_partition, kafka_offset, ts FROM click_events
  UNION ALL SELECT 'text_lines', kafka_partition, kafka_offset, ts FROM text_lines),
o AS (SELECT topic, kafka_partition, kafka_offset, min(ts) AS ts, count(*) AS copies FROM r GROUP BY 1, 2, 3),
l AS (SELECT *, greatest(0, epoch_us(max(ts) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)) - epoch_us(ts)) AS behind FROM o)
SELECT topic, kafka_partition, count(*) AS records, (sum(copies) - count(*))::BIGINT AS redelivered,
  min(kafka_offset) AS first_offset, max(kafka_offset) + 1 AS next_offset,
  max(kafka_offset) + 1 - min(kafka_offset) - count(*) AS missing,
  count(*) FILTER (behind > 0) AS late, max(behind) AS max_late_us
FROM l GROUP BY topic, kafka_partition"""

DECODE_TOPIC_RECORDS_SQL = """SELECT DISTINCT kafka_partition, kafka_offset, ts, msg_key, msg_value FROM order_events"""

PUBLISH_RECORDS_SQL = """SELECT msg_key AS key, msg_value AS value
FROM (SELECT DISTINCT kafka_partition, kafka_offset, msg_key, msg_value FROM order_events)"""
