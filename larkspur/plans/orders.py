"""Shop order reports: revenue per product, grand totals, ordered listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import global_totals, sum_by_key
from larkspur.operators.ranking import rows_of_first_keys, top_k, with_position
from larkspur.operators.records import parse_orders, type_orders
from larkspur.session import load_table


def revenue_by_sku(spark: SparkSession, base_dir: str) -> DataFrame:
    """(sku, revenue, orders): the sum-by-key report over kept order records."""
    orders = parse_orders(load_table(spark, base_dir, "order_events"))
    out = sum_by_key(orders, ["sku"], "amount", result="revenue", count_as="orders")
    return out.select("sku", F.col("revenue").cast("decimal(18,2)").alias("revenue"), "orders")


def order_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: exact total, count and mean of all kept order amounts."""
    orders = parse_orders(load_table(spark, base_dir, "order_events"))
    out = global_totals(orders, "amount")
    return out.select(F.col("total").cast("decimal(18,2)").alias("total"), "n", "mean")


def _order():
    return [F.col("amount").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]


def orders_by_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every kept order with its position by amount (largest first), then record position."""
    orders = parse_orders(load_table(spark, base_dir, "order_events")).select(
        "kafka_partition", "kafka_offset", "amount"
    )
    return with_position(orders, _order()).select("position", "kafka_partition", "kafka_offset", "amount")


def largest_orders(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` largest orders, positions 1..k.  Copies are removed from the largest only."""
    records = type_orders(load_table(spark, base_dir, "order_events")).select("kafka_partition", "kafka_offset", "amount")
    largest = rows_of_first_keys(records.where(F.col("amount").isNotNull()), k, _order())
    out = top_k(largest.distinct(), k, _order())
    return out.select(F.col("position").cast("int"), "kafka_partition", "kafka_offset", "amount")


# ------------------------------------------------------------------ reference SQL

_ORDERS = """orders AS (
  SELECT kafka_partition, kafka_offset, p[4] AS sku, CAST(p[5] AS DECIMAL(18,2)) AS amount
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, string_split(msg_value, ' ') AS p FROM order_events)
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '-?[0-9]+(\\.[0-9]+)?'))"""

REVENUE_BY_SKU_SQL = f"""WITH {_ORDERS}
SELECT sku, CAST(sum(amount) AS DECIMAL(18,2)) AS revenue, count(*)::BIGINT AS orders FROM orders GROUP BY sku"""

ORDER_TOTALS_SQL = f"""WITH {_ORDERS}
SELECT CAST(sum(amount) AS DECIMAL(18,2)) AS total, count(*)::BIGINT AS n, sum(amount)::DOUBLE / count(*) AS mean
FROM orders"""

ORDERS_BY_AMOUNT_SQL = f"""WITH {_ORDERS}
SELECT row_number() OVER (ORDER BY amount DESC, kafka_partition, kafka_offset)::BIGINT AS position,
  kafka_partition, kafka_offset, amount FROM orders"""

LARGEST_ORDERS_SQL = f"""WITH {_ORDERS}
SELECT * FROM (SELECT row_number() OVER (ORDER BY amount DESC, kafka_partition, kafka_offset)::INTEGER AS position,
  kafka_partition, kafka_offset, amount FROM orders) WHERE position <= 10"""
