"""What each client address did, in order of time: requests from the log and orders from the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.ip import ip_number
from larkspur.operators.records import TOPIC_KEY, parse_orders
from larkspur.operators.running import running_count, running_max
from larkspur.plans.geo import _IP_NUM
from larkspur.plans.logs import PARSE_ACCESS_RECORDS_SQL, parse_access_records
from larkspur.session import load_table


def last_page_before_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order with the last page that its address requested before it, or at the same time.

    Views and orders are put into one history per address, in which the
    latest view so far is a running maximum.  Orders from invalid addresses
    and those without an earlier view have no page.
    """
    views = parse_access_records(spark, base_dir).select(
        ip_number(F.col("ip")).alias("ip_num"), F.col("ts").alias("at"), F.lit(0).alias("kind"),
        F.struct(F.col("ts").alias("view_ts"), "byte_offset", "source", "request").alias("view"),
    )
    orders = parse_orders(load_table(spark, base_dir, "order_events"), ["ts"]).select(
        *TOPIC_KEY, ip_number(F.col("ip")).alias("ip_num"), F.col("ts").alias("at"), F.lit(1).alias("kind")
    )
    history = views.where("ip_num IS NOT NULL").unionByName(orders, allowMissingColumns=True)
    seen = running_max(history, ["ip_num"], ["at", "kind", *TOPIC_KEY], F.col("view"), "last")
    return seen.where("kind = 1").select(
        *TOPIC_KEY, F.col("at").alias("ts"), "last.source", "last.byte_offset", "last.view_ts", "last.request"
    )


def client_timelines(spark: SparkSession, base_dir: str, size: int = 1000) -> DataFrame:
    """Requests and orders of every address by time, in numbered chunks of ``size`` entries.

    An address with a tenth of the log has many chunks, none of which is
    larger than any other's.
    """
    hits = parse_access_records(spark, base_dir).select("ip", F.col("ts").alias("at"), F.lit("hit").alias("kind"), F.col("request").alias("detail"))
    orders = parse_orders(load_table(spark, base_dir, "order_events"), ["ts"]).select(
        "ip", F.col("ts").alias("at"), F.lit("order").alias("kind"), F.col("sku").alias("detail")
    )
    placed = running_count(hits.unionByName(orders), ["ip"], ["at", "kind", "detail"], "place")
    chunks = placed.groupBy("ip", F.floor((F.col("place") - 1) / size).alias("chunk"))
    return chunks.agg(F.sort_array(F.collect_list(F.struct("at", "kind", "detail"))).alias("entries"))


# ------------------------------------------------------------------ reference SQL

_HISTORIES = f"""hits AS (SELECT *, {_IP_NUM.format(ip="ip")} AS ip_num FROM ({PARSE_ACCESS_RECORDS_SQL})),
orders AS (
  SELECT kafka_partition, kafka_offset, ts, p[2] AS ip, {_IP_NUM.format(ip="p[2]")} AS ip_num, p[4] AS sku
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, ts, string_split(msg_value, ' ') AS p FROM order_events)
  WHERE len(p) >= 5 AND regexp_full_match(p[5], '-?[0-9]+(\\.[0-9]+)?'))"""

LAST_PAGE_BEFORE_ORDER_SQL = f"""WITH {_HISTORIES}
SELECT kafka_partition, kafka_offset, o.ts, h.source, h.byte_offset, h.ts AS view_ts, h.request
FROM orders o LEFT JOIN hits h ON o.ip_num = h.ip_num AND h.ts <= o.ts
QUALIFY row_number() OVER (PARTITION BY kafka_partition, kafka_offset
                           ORDER BY h.ts DESC NULLS LAST, h.byte_offset DESC, h.source DESC) = 1"""

CLIENT_TIMELINES_SQL = f"""WITH {_HISTORIES},
entries AS (
  SELECT *, (row_number() OVER (PARTITION BY ip ORDER BY t, kind, detail) - 1) // 1000 AS chunk
  FROM (SELECT ip, ts AS t, 'hit' AS kind, request AS detail FROM hits
        UNION ALL SELECT ip, ts, 'order', sku FROM orders))
SELECT ip, chunk, list([replace(strftime(t::TIMESTAMP, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', ''), kind, detail]
                       ORDER BY t, kind, detail) AS entries
FROM entries GROUP BY ip, chunk"""
