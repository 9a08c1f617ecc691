"""Finer reports over logs, orders and clicks: by city, by hour, by session, by customer cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.ip import ip_number
from larkspur.functions.text import field, has_fields
from larkspur.operators.ranges import range_lookup
from larkspur.operators.records import LOG_KEY, parse_orders, valid_clicks
from larkspur.plans.geo import UNKNOWN, typed_rules
from larkspur.plans.logs import parse_access_records
from larkspur.session import load_table


def _hour(ts):
    """The full hour of a time, the same in every session time zone."""
    return F.timestamp_seconds(F.unix_seconds(ts) - F.pmod(F.unix_seconds(ts), F.lit(3600)))


def hits_by_city(spark: SparkSession, base_dir: str, label: str = UNKNOWN) -> DataFrame:
    """Hits per province and city; hits outside every range are under ``label`` for both.

    Hits are counted per address before the lookup.  The place travels as one
    text value, in which an empty and a missing city differ.
    """
    lines = load_table(spark, base_dir, "access_log").where(has_fields(F.col("line"), "|", 2))
    per_line = lines.select(*LOG_KEY, ip_number(field(F.col("line"), "|", 1)).alias("ip_num")).distinct()
    per_address = per_line.groupBy("ip_num").agg(F.count(F.lit(1)).alias("n"))
    place = F.to_json(F.struct("province", "city"))
    rules = typed_rules(load_table(spark, base_dir, "ip_rules"), "city").withColumn("place", place)
    located = range_lookup(per_address, "ip_num", rules, "start_num", "end_num", "place", "")
    hits = located.groupBy("place").agg(F.sum("n").cast("bigint").alias("hits"))
    parts = F.from_json("place", "province STRING, city STRING")
    missed = F.col("place") == ""
    return hits.select(
        F.when(missed, label).otherwise(parts.province).alias("province"),
        F.when(missed, label).otherwise(parts.city).alias("city"),
        "hits",
    ).groupBy("province", "city").agg(F.sum("hits").alias("hits"))


def revenue_by_province_hourly(spark: SparkSession, base_dir: str, label: str = UNKNOWN) -> DataFrame:
    """Order revenue per province and hour of record time, summed per address and hour before the lookup."""
    orders = parse_orders(load_table(spark, base_dir, "order_events"), ["ts"])
    per_address = orders.groupBy(ip_number(F.col("ip")).alias("ip_num"), _hour(F.col("ts")).alias("hour")).agg(F.sum("amount").alias("amount"))
    rules = typed_rules(load_table(spark, base_dir, "ip_rules"))
    located = range_lookup(per_address, "ip_num", rules, "start_num", "end_num", "province", label)
    return located.groupBy("province", "hour").agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"))


def status_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits per hour of the line's own time and class of the HTTP status (404 is in class 4)."""
    records = parse_access_records(spark, base_dir)
    status_class = F.floor(F.col("status") / 100).cast("int").alias("status_class")
    return records.groupBy(_hour(F.col("ts")).alias("hour"), status_class).agg(F.count(F.lit(1)).alias("hits"))


def session_windows_by_client(spark: SparkSession, base_dir: str, gap_seconds: int = 300) -> DataFrame:
    """Sessions of each browser's clicks, ended by more than ``gap_seconds`` without one."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    gap = F.expr(f"INTERVAL {int(gap_seconds)} SECONDS")
    window = F.session_window("ts", f"{int(gap_seconds)} seconds")  # windows that touch become one
    sessions = clicks.groupBy(window.alias("w"), "browser").agg(F.min("ts").alias("session_start"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("clicks"))
    return sessions.select("browser", "session_start", (F.col("last") + gap).alias("session_end"), "clicks")


def customer_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers by week of their first order: how many order again in each later week, and for how much."""
    events = load_table(spark, base_dir, "order_events").withColumn("customer", field(F.col("msg_value"), " ", 2))
    orders = parse_orders(events, ["ts", "customer"])
    day = F.floor(F.unix_seconds("ts") / 86400)
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    weekly = orders.groupBy("customer", monday.alias("week")).agg(F.sum("amount").alias("amount"))
    first = weekly.groupBy("customer").agg(F.min("week").alias("cohort_week"))
    sizes = first.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("size"))
    weeks = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_number")
    by_week = weekly.join(first, weekly.customer.eqNullSafe(first.customer)).groupBy("cohort_week", weeks).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("amount").cast("decimal(18,2)").alias("revenue")
    )
    return by_week.join(sizes, "cohort_week").select(
        "cohort_week", "week_number", "customers", "revenue", (F.col("customers") / F.col("size")).alias("retention")
    )
