"""Streaming reports over the topic tables, run until the available records are drained.

Each function reads its record table as a stream, runs the streaming job in
a fresh working folder below the shared checkpoint root (or in ``folder``,
to resume an earlier run) and returns the job's final result as a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.plans.geo import typed_rules
from larkspur.session import load_table, run_folder
from larkspur.streaming import jobs
from larkspur.streaming.sinks import JdbcKeyedStore
from larkspur.streaming.sources import table_stream


def _spec(spark, name, folder):
    return jobs.RunSpec(folder or run_folder(spark, name))


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def province_revenue_stream(spark: SparkSession, base_dir: str, folder: str | None = None,
                            label: str = "unknown") -> DataFrame:
    """Running revenue per province from the order stream, resumable from its checkpoint."""
    spec = _spec(spark, "province_revenue_stream", folder)
    store = jobs.running_revenue_by_province(table_stream(spark, base_dir, "order_events"),
                                             typed_rules(load_table(spark, base_dir, "ip_rules")), spec, label)
    return store.read(spark) or _empty(spark, "province STRING, revenue DECIMAL(18,2)")


def province_revenue_store_sink(spark: SparkSession, base_dir: str, folder: str | None = None,
                                label: str = "unknown", jdbc_url: str | None = None,
                                jdbc_table: str = "province_revenue", jdbc_properties: dict | None = None) -> DataFrame:
    """Store contents after the order stream: absolute province totals upserted per micro-batch.

    The store is a database table when ``jdbc_url`` is given, else a keyed folder.
    """
    spec = _spec(spark, "province_revenue_store", folder)
    store = JdbcKeyedStore(jdbc_url, jdbc_table, ["province"], jdbc_properties) if jdbc_url else None
    store = jobs.running_revenue_by_province(table_stream(spark, base_dir, "order_events"),
                                             typed_rules(load_table(spark, base_dir, "ip_rules")), spec, label,
                                             store=store)
    result = store.read(spark) or _empty(spark, "province STRING, revenue DECIMAL(18,2)")
    return result.select("province", "revenue")


def stream_running_word_count(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Running word totals since the start of the text stream, resumable from ``folder``."""
    spec = _spec(spark, "stream_running_word_count", folder)
    store = jobs.running_word_count(table_stream(spark, base_dir, "text_lines"), spec)
    return store.read(spark) or _empty(spark, "word STRING, count BIGINT")


def stream_window_word_count(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Word counts per 30-second window sliding every 10 seconds of event time (2-minute watermark)."""
    spec = _spec(spark, "stream_window_word_count", folder)
    store = jobs.windowed_word_count(table_stream(spark, base_dir, "text_lines"), spec)
    return store.read(spark) or _empty(spark, "window_start TIMESTAMP, window_end TIMESTAMP, word STRING, count BIGINT")


def stream_page_views(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Valid click views per site in each one-second window of event time."""
    spec = _spec(spark, "stream_page_views", folder)
    store = jobs.page_views(table_stream(spark, base_dir, "click_events"), spec)
    return store.read(spark) or _empty(spark, "window_start TIMESTAMP, site STRING, views BIGINT")


def stream_visitor_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Clicks per browser in 15-second windows sliding every 2 seconds."""
    spec = _spec(spark, "stream_visitor_counts", folder)
    store = jobs.visitor_counts(table_stream(spark, base_dir, "click_events"), spec)
    return store.read(spark) or _empty(spark, "window_start TIMESTAMP, window_end TIMESTAMP, browser STRING, clicks BIGINT")


def stream_latency_quartiles(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Discrete latency quartiles per site and browser in 30-second windows sliding every 10 seconds."""
    spec = _spec(spark, "stream_latency_quartiles", folder)
    store = jobs.latency_quartiles(table_stream(spark, base_dir, "click_events"), spec)
    return store.read(spark) or _empty(
        spark, "window_start TIMESTAMP, window_end TIMESTAMP, site STRING, browser STRING, p25 INT, p50 INT, p75 INT")


def stream_window_rows(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every text record tagged with each 5-second window (sliding by 1 second) that holds it."""
    spec = _spec(spark, "stream_window_rows", folder)
    jobs.window_rows(table_stream(spark, base_dir, "text_lines"), spec)
    return jobs.read_output(spark, spec)


def stream_resumable_ingest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Click records copied exactly once into a Parquet folder, read back after the stream drains."""
    spec = _spec(spark, "stream_resumable_ingest", folder)
    jobs.ingest_records(table_stream(spark, base_dir, "click_events"), spec)
    return jobs.read_output(spark, spec).select("kafka_partition", "kafka_offset", "ts", "msg_key", "msg_value")


def stream_batch_word_count(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """(batch_id, word, count): word counts of each micro-batch of the text stream."""
    spec = _spec(spark, "stream_batch_word_count", folder)
    jobs.per_batch_word_count(table_stream(spark, base_dir, "text_lines"), spec)
    counts = jobs.read_batches(spark, spec)
    return _empty(spark, "batch_id BIGINT, word STRING, count BIGINT") if counts is None else counts.select("batch_id", "word", "count")


def stream_preview(spark: SparkSession, base_dir: str, folder: str | None = None, rows: int = 5) -> DataFrame:
    """Print each micro-batch of the text stream; returns (batch_id, input_rows) of what was shown."""
    spec = _spec(spark, "stream_preview", folder)
    jobs.preview(table_stream(spark, base_dir, "text_lines"), spec, rows)
    shown = jobs.read_batches(spark, spec)
    return _empty(spark, "batch_id BIGINT, input_rows BIGINT") if shown is None else shown.select(F.col("batch_id").cast("bigint"), "input_rows")


# ------------------------------------------------------------------ reference SQL

_CLICKS = """clicks AS (
  SELECT ts, p[1] AS site, p[2] AS browser, CAST(p[3] AS INTEGER) AS latency
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, ts, string_split(msg_value, ' ') AS p FROM click_events)
  WHERE len(p) = 3 AND p[1] <> '' AND p[2] <> '' AND regexp_full_match(p[3], '[0-9]+')
    AND TRY_CAST(p[3] AS INTEGER) IS NOT NULL)"""

STREAM_PAGE_VIEWS_SQL = f"""WITH {_CLICKS}
SELECT time_bucket(INTERVAL 1 second, ts) AS window_start, site, count(*)::BIGINT AS views FROM clicks GROUP BY 1, 2"""

_SLIDES = """w AS (
  SELECT c.*, to_timestamp((floor(epoch(ts) / {slide}) * {slide} - k * {slide})::DOUBLE) AS window_start
  FROM clicks c, range(0, {n}) t(k))"""

STREAM_VISITOR_COUNTS_SQL = f"""WITH {_CLICKS}, {_SLIDES.format(slide=2, n=8)}
SELECT window_start, window_start + INTERVAL 15 second AS window_end, browser, count(*)::BIGINT AS clicks
FROM w WHERE ts < window_start + INTERVAL 15 second GROUP BY 1, 2, 3"""

STREAM_LATENCY_QUARTILES_SQL = f"""WITH {_CLICKS}, {_SLIDES.format(slide=10, n=3)}
SELECT window_start, window_start + INTERVAL 30 second AS window_end, site, browser,
  quantile_disc(latency, 0.25)::INTEGER AS p25, quantile_disc(latency, 0.5)::INTEGER AS p50,
  quantile_disc(latency, 0.75)::INTEGER AS p75
FROM w WHERE ts < window_start + INTERVAL 30 second GROUP BY 1, 2, 3, 4"""

_TOKENS = """tok AS (
  SELECT ts, unnest(CASE WHEN msg_value = '' THEN [''] WHEN rtrim(msg_value, ' ') = '' THEN []::VARCHAR[]
                         ELSE string_split(rtrim(msg_value, ' '), ' ') END) AS word
  FROM (SELECT DISTINCT kafka_partition, kafka_offset, ts, msg_value FROM text_lines))"""

STREAM_RUNNING_WORD_COUNT_SQL = f"""WITH {_TOKENS} SELECT word, count(*)::BIGINT AS count FROM tok GROUP BY word"""

STREAM_WINDOW_WORD_COUNT_SQL = f"""WITH {_TOKENS},
w AS (SELECT tok.*, to_timestamp((floor(epoch(ts) / 10) * 10 - k * 10)::DOUBLE) AS window_start
      FROM tok, range(0, 3) t(k))
SELECT window_start, window_start + INTERVAL 30 second AS window_end, word, count(*)::BIGINT AS count
FROM w GROUP BY 1, 2, 3"""

STREAM_WINDOW_ROWS_SQL = """WITH r AS (SELECT DISTINCT kafka_partition, kafka_offset, ts, msg_value FROM text_lines),
w AS (SELECT r.*, to_timestamp((floor(epoch(ts)) - k)::DOUBLE) AS window_start FROM r, range(0, 5) t(k))
SELECT window_start, window_start + INTERVAL 5 second AS window_end, kafka_partition, kafka_offset, msg_value FROM w"""

STREAM_RESUMABLE_INGEST_SQL = """SELECT DISTINCT kafka_partition, kafka_offset, ts, msg_key, msg_value FROM click_events"""
