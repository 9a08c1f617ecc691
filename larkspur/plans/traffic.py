"""How client addresses load the site, and how well the range rules cover them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.ip import ip_number, ip_text
from larkspur.operators.ranges import range_join
from larkspur.operators.ranking import with_position
from larkspur.operators.records import access_addresses
from larkspur.operators.running import running_sum
from larkspur.plans.geo import _IP_NUM, _LINES
from larkspur.plans.logs import PARSE_ACCESS_RECORDS_SQL, parse_access_records
from larkspur.session import cut_lineage, load_table

ADDRESSES = 1 << 32


def busiest_spans(hits: DataFrame, span_seconds: int) -> DataFrame:
    """(ip_num, hits, peak, peak_start): the most ``hits`` of each address within ``span_seconds``.

    Hits are first counted per second.  Time is then cut into blocks as long
    as the span: what begins in a block ends in it or in the next one, so each
    second is sent to its own block and to the one before.  However busy an
    address is, no window holds more than two spans of seconds.
    """
    second = F.unix_seconds("ts")
    counts = hits.groupBy("ip_num", second.alias("second")).agg(F.count(F.lit(1)).alias("n"))
    block = F.floor(F.col("second") / span_seconds)
    placed = counts.withColumn("own", block).withColumn("block", F.explode(F.array(F.col("own"), F.col("own") - 1)))
    ahead = Window.partitionBy("ip_num", "block").orderBy("second").rangeBetween(0, span_seconds - 1)
    starts = placed.withColumn("within", F.sum("n").over(ahead)).where("own = block")
    best = F.max(F.struct("within", (-F.col("second")).alias("before")))
    return starts.groupBy("ip_num").agg(F.sum("n").alias("hits"), best.alias("best")).select(
        "ip_num", "hits", F.col("best.within").alias("peak"), F.timestamp_seconds(-F.col("best.before")).alias("peak_start")
    )


def peak_request_rates(spark: SparkSession, base_dir: str, span_seconds: int = 3600) -> DataFrame:
    """The busiest hour, or other span, of every client address, wherever it begins."""
    hits = parse_access_records(spark, base_dir).select(ip_number(F.col("ip")).alias("ip_num"), "ts")
    found = busiest_spans(hits, span_seconds).where("ip_num IS NOT NULL")
    return found.select(ip_text(F.col("ip_num")).alias("ip"), "hits", "peak", "peak_start")


def coverage(rules: DataFrame) -> DataFrame:
    """(from_num, to_num, rules): the runs of address numbers that equally many different ranges cover.

    A sweep over the places where a range begins or has ended.  Places where
    as many begin as end change nothing and drop out.
    """
    first, last = F.greatest("start_num", F.lit(0)), F.least("end_num", F.lit(ADDRESSES - 1))
    ranges = rules.select("start_num", "end_num").distinct().select(first.alias("lo"), last.alias("hi")).where("start_num <= end_num AND lo <= hi")
    ends = F.explode(F.array(F.struct(F.col("lo").alias("at"), F.lit(1).alias("step")), F.struct((F.col("hi") + 1).alias("at"), F.lit(-1).alias("step"))))
    borders = rules.sparkSession.range(2).select((F.col("id") * ADDRESSES).alias("at"), F.lit(0).alias("step"))
    steps = ranges.select(ends.alias("e")).select("e.at", "e.step").unionByName(borders)
    changes = steps.groupBy("at").agg(F.sum("step").alias("step")).where(f"step <> 0 OR at IN (0, {ADDRESSES})")
    placed = with_position(running_sum(changes, [], ["at"], F.col("step"), "rules"), [F.col("at")])
    following = placed.select((F.col("position") - 1).alias("position"), (F.col("at") - 1).alias("to_num"))
    return placed.join(following, "position").select(F.col("at").alias("from_num"), "to_num", "rules")


def ip_rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gaps and overlaps of the range rules over all addresses, with the log lines that fall into each run."""
    runs = cut_lineage(coverage(load_table(spark, base_dir, "ip_rules")))
    lines = access_addresses(load_table(spark, base_dir, "access_log"))
    per_address = lines.groupBy(ip_number(F.col("ip")).alias("ip_num")).agg(F.count(F.lit(1)).alias("n"))
    hits = range_join(per_address, "ip_num", runs.select("from_num", "to_num"), "from_num", "to_num").groupBy("from_num").agg(F.sum("n").alias("hits"))
    return runs.join(hits, "from_num", "left").select("from_num", "to_num", "rules", F.coalesce("hits", F.lit(0)).alias("hits"))


# ------------------------------------------------------------------ reference SQL

PEAK_REQUEST_RATES_SQL = f"""WITH hits AS (
  SELECT {_IP_NUM.format(ip="ip")} AS ip_num, ts, epoch(ts)::BIGINT AS s FROM ({PARSE_ACCESS_RECORDS_SQL})),
spans AS (
  SELECT *, count(*) OVER (PARTITION BY ip_num ORDER BY s RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS within
  FROM hits WHERE ip_num IS NOT NULL)
SELECT concat_ws('.', ip_num >> 24, (ip_num >> 16) % 256, (ip_num >> 8) % 256, ip_num % 256) AS ip,
  count(*) AS hits, max(within) AS peak, arg_max(ts, (within, -s)) AS peak_start
FROM spans GROUP BY ip_num"""

IP_RULE_COVERAGE_SQL = f"""WITH {_LINES},
ranges AS (SELECT DISTINCT start_num, end_num FROM ip_rules WHERE start_num <= end_num),
steps AS (
  SELECT start_num AS place, 1 AS step FROM ranges UNION ALL SELECT end_num + 1, -1 FROM ranges
  UNION ALL SELECT 0, 0 UNION ALL SELECT 4294967296, 0),
changes AS (SELECT place, sum(step) AS step FROM steps GROUP BY place HAVING sum(step) <> 0 OR place IN (0, 4294967296)),
runs AS (SELECT place AS from_num, lead(place) OVER (ORDER BY place) - 1 AS to_num, (sum(step) OVER (ORDER BY place))::BIGINT AS rules
         FROM changes)
SELECT from_num, to_num, rules, count(ip_num) AS hits
FROM runs LEFT JOIN lines ON ip_num BETWEEN from_num AND to_num WHERE to_num IS NOT NULL GROUP BY ALL"""
