"""Click analytics over the click topic: typing, shares, latency statistics.

Messages are ``site browser latency_ms``.  Every report first removes
redelivered records by (kafka_partition, kafka_offset) and keeps valid ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.aggregates import combine_by_key, geometric_mean, two_level_aggregate
from larkspur.operators.records import click_fields, parse_clicks, valid_clicks
from larkspur.operators.sizing import maybe_broadcast
from larkspur.operators.stats import chi_square_by_group, chi_square_uniform
from larkspur.session import cut_lineage, load_table, run_folder, write_and_read


def parse_click_records(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct click record typed; malformed ones flagged valid = false.

    The typed records, raw value included, are written once partitioned by
    ``valid``: ``out_dir/valid=false`` is the quarantine of malformed records
    with their raw value.  The result is read back without the raw value.
    """
    typed = parse_clicks(load_table(spark, base_dir, "click_events"), keep_raw=True)
    path = out_dir or run_folder(spark, "click_records")
    back = write_and_read(typed, path, "valid")
    return back.select("kafka_partition", "kafka_offset", "ts", "site", "browser", "latency",
                       F.col("valid").cast("boolean").alias("valid"))


def approx_latency_quartiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 25th, 50th and 75th latency percentiles per site.

    ``percentile_approx`` keeps a bounded quantile summary per site and task
    (rank error about 1/accuracy of the group size) and merges the summaries,
    so no site's values are ever gathered in one place.
    """
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    q = F.percentile_approx("latency", [0.25, 0.5, 0.75], accuracy)
    return clicks.groupBy("site").agg(q.alias("q")).select(
        "site",
        F.get("q", 0).cast("int").alias("p25"),
        F.get("q", 1).cast("int").alias("p50"),
        F.get("q", 2).cast("int").alias("p75"),
    )


def site_share_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chi-square goodness of fit of clicks per site against equal shares."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    observed = clicks.groupBy("site").agg(F.count(F.lit(1)).alias("observed"))
    return chi_square_uniform(observed, "observed")


def browser_mix_by_site(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sites with an unusual audience: each site's browsers tested against their shares of all clicks."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    counts = clicks.groupBy("site", "browser").agg(F.count(F.lit(1)).alias("n"))
    return chi_square_by_group(cut_lineage(counts), "site", "browser", "n").withColumnRenamed("total", "clicks")


def latency_geometric_mean(spark: SparkSession, base_dir: str) -> DataFrame:
    """(site, n, geo_mean) of click latency, computed in log space."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    return geometric_mean(clicks, "latency", ["site"], result="geo_mean")


def site_browser_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (site, browser) combination of the distinct sites and browsers seen.

    The result is the product of the two distinct lists by definition; the
    distinct browsers are the broadcast side when they are proven small.
    Copies of a record cannot change the lists, and the click topic is read
    once: both lists come from the stored distinct pairs.
    """
    site, browser, _, valid = click_fields()
    pairs = load_table(spark, base_dir, "click_events").select(site, browser, valid).distinct()
    clicks = cut_lineage(pairs.where("valid").select("site", "browser"))
    sites = clicks.select("site").distinct()
    browsers = clicks.select("browser").distinct()
    return sites.crossJoin(maybe_broadcast(browsers))


def latency_two_level_aggregate(spark: SparkSession, base_dir: str, zero: int = 1) -> DataFrame:
    """Per-browser latency sums seeded with ``zero``, folded by sum and by product."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    return two_level_aggregate(clicks, "browser", "latency", zero)


def latency_combine_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-browser strings of latencies: '_' and '@' inside a partition, '$' between partitions."""
    clicks = valid_clicks(load_table(spark, base_dir, "click_events"))
    return combine_by_key(
        clicks.withColumn("value", F.col("latency").cast("string")),
        key="browser", group="kafka_partition", order="kafka_offset", value="value", result="combined",
    )


# ------------------------------------------------------------------ reference SQL

_VALID_CLICKS = """clicks AS (
  SELECT kafka_partition, kafka_offset, ts, p[1] AS site, p[2] AS browser, CAST(p[3] AS INTEGER) AS latency
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, ts, string_split(msg_value, ' ') AS p FROM click_events)
  WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND regexp_full_match(p[3], '[0-9]+')
    AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)"""

PARSE_CLICK_RECORDS_SQL = """SELECT kafka_partition, kafka_offset, ts,
  CASE WHEN ok THEN p[1] END AS site, CASE WHEN ok THEN p[2] END AS browser,
  CASE WHEN ok THEN CAST(p[3] AS INTEGER) END AS latency, ok AS valid
FROM (SELECT *, coalesce(len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND regexp_full_match(p[3], '[0-9]+')
        AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL, false) AS ok
      FROM (SELECT DISTINCT kafka_partition, kafka_offset, ts, string_split(msg_value, ' ') AS p FROM click_events))"""

LATENCY_GEOMETRIC_MEAN_SQL = f"""WITH {_VALID_CLICKS}
SELECT site, count(*)::BIGINT AS n,
  CASE WHEN min(latency) = 0 THEN 0.0 ELSE exp(avg(ln(latency))) END AS geo_mean
FROM clicks GROUP BY site"""

SITE_BROWSER_PAIRS_SQL = f"""WITH {_VALID_CLICKS}
SELECT s.site, b.browser FROM (SELECT DISTINCT site FROM clicks) s, (SELECT DISTINCT browser FROM clicks) b"""

LATENCY_TWO_LEVEL_AGGREGATE_SQL = f"""WITH {_VALID_CLICKS},
g AS (SELECT browser, 1 + sum(latency) AS s FROM clicks GROUP BY browser)
SELECT (1 + sum(s))::BIGINT AS fold_total, 1 * product(s)::DOUBLE AS product_total FROM g"""

LATENCY_COMBINE_BY_KEY_SQL = f"""WITH {_VALID_CLICKS},
g AS (
  SELECT browser, kafka_partition,
    list(CAST(latency AS VARCHAR) ORDER BY kafka_offset) AS v
  FROM clicks GROUP BY browser, kafka_partition),
s AS (SELECT browser, kafka_partition,
    v[1] || '_' || coalesce(array_to_string(list_transform(v[2:], lambda x: '@' || x), ''), '') AS str FROM g)
SELECT browser, string_agg(str, '$' ORDER BY kafka_partition) AS combined FROM s GROUP BY browser"""
