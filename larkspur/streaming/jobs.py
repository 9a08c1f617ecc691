"""Streaming report jobs.

Every job takes a streaming DataFrame of topic records and a working folder
(``checkpoint`` and ``output`` below it) and runs until the available input
is drained (``availableNow``) or, with ``processing_time``, keeps running.
Calling a job again with the same folder resumes from its checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.ip import ip_number
from larkspur.functions.numbers import decimal_or_null
from larkspur.functions.text import space_tokens, split_fields
from larkspur.operators.ranges import range_lookup
from larkspur.operators.records import TOPIC_KEY, click_fields
from larkspur.streaming.redelivery import first_deliveries
from larkspur.streaming.sinks import KeyedStore, read_committed, write_batch_once


@dataclass
class RunSpec:
    """Where a streaming job keeps its checkpoint and output, and how it is triggered."""

    folder: str
    processing_time: str | None = None  # e.g. '5 seconds'; None drains what is available and stops

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.folder}/output"


def _trigger(writer, spec: RunSpec):
    if spec.processing_time:
        return writer.trigger(processingTime=spec.processing_time)
    return writer.trigger(availableNow=True)


def _run(writer, spec: RunSpec):
    query = _trigger(writer.option("checkpointLocation", spec.checkpoint), spec).start()
    if not spec.processing_time:
        query.awaitTermination()
    return query


def drop_redeliveries(records: DataFrame, delay: str) -> DataFrame:
    """Remove records delivered twice (same partition and offset) within an event-time watermark.

    State holds a key only until the watermark passes its event time, so it
    stays bounded; ``delay`` must exceed the lateness of the source.
    """
    return records.withWatermark("ts", delay).dropDuplicatesWithinWatermark(TOPIC_KEY)


# ------------------------------------------------------------ keyed running results

def _upsert_job(result: DataFrame, key: list[str], spec: RunSpec, store=None):
    store = store or KeyedStore(spec.output, key)
    writer = result.writeStream.outputMode("update").foreachBatch(store.writer())
    _run(writer, spec)
    return store


def running_revenue_by_province(orders: DataFrame, rules: DataFrame, spec: RunSpec, label: str = "unknown", store=None):
    """Running revenue per province, upserted as absolute totals after every micro-batch.

    Orders are parsed and located exactly as in the batch report; the rule
    table is a static broadcast side of a stream-static join.  State holds
    one total per province and the intervals of offsets seen so far.
    ``store`` is a ``KeyedStore`` (default, a folder under ``spec``) or a
    ``JdbcKeyedStore`` for a database table.
    """
    rec = first_deliveries(orders)
    f = split_fields(F.col("msg_value"), " ")
    amount = decimal_or_null(F.get(f, 4), 18, 2)
    kept = rec.where((F.size(f) >= 5) & amount.isNotNull()).select(
        ip_number(F.get(f, 1)).alias("ip_num"), amount.alias("amount")
    )
    located = range_lookup(kept, "ip_num", rules, "start_num", "end_num", "province", label)
    totals = located.groupBy("province").agg(F.sum("amount").cast("decimal(18,2)").alias("revenue"))
    return _upsert_job(totals, ["province"], spec, store)


def running_word_count(lines: DataFrame, spec: RunSpec) -> KeyedStore:
    """Running count of every word since the start; every word stays once seen."""
    rec = first_deliveries(lines)
    words = rec.select(F.explode(space_tokens(F.col("msg_value"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _upsert_job(counts, ["word"], spec)


def _window_cols():
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def windowed_word_count(lines: DataFrame, spec: RunSpec, size: str = "30 seconds", slide: str = "10 seconds",
                        delay: str = "2 minutes") -> KeyedStore:
    """Word counts per sliding event-time window; windows are evicted once the watermark passes them."""
    rec = drop_redeliveries(lines, delay)
    words = rec.select("ts", F.explode(space_tokens(F.col("msg_value"))).alias("word"))
    counts = words.groupBy(F.window("ts", size, slide), "word").agg(F.count(F.lit(1)).alias("count"))
    return _upsert_job(counts.select(*_window_cols(), "word", "count"), ["window_start", "word"], spec)


def _valid_clicks(clicks: DataFrame, delay: str) -> DataFrame:
    rec = drop_redeliveries(clicks, delay)
    return rec.select("ts", *click_fields()).where("valid")


def page_views(clicks: DataFrame, spec: RunSpec, delay: str = "15 minutes") -> KeyedStore:
    """Views per site in each one-second tumbling window."""
    valid = _valid_clicks(clicks, delay)
    counts = valid.groupBy(F.window("ts", "1 second"), "site").agg(F.count(F.lit(1)).alias("views"))
    return _upsert_job(counts.select(F.col("window.start").alias("window_start"), "site", "views"),
                       ["window_start", "site"], spec)


def visitor_counts(clicks: DataFrame, spec: RunSpec, size: str = "15 seconds", slide: str = "2 seconds",
                   delay: str = "15 minutes") -> KeyedStore:
    """Clicks (not distinct visitors) per browser in sliding windows."""
    valid = _valid_clicks(clicks, delay)
    counts = valid.groupBy(F.window("ts", size, slide), "browser").agg(F.count(F.lit(1)).alias("clicks"))
    return _upsert_job(counts.select(*_window_cols(), "browser", "clicks"), ["window_start", "browser"], spec)


def latency_quartiles(clicks: DataFrame, spec: RunSpec, size: str = "30 seconds", slide: str = "10 seconds",
                      delay: str = "15 minutes") -> KeyedStore:
    """Discrete 25th, 50th and 75th latency percentiles per site and browser in sliding windows.

    ``percentile_disc`` returns an actual latency of the group, so all three
    quartiles exist even for a single value.  One aggregate gives all three,
    so the state holds the latencies of a group once.
    """
    valid = _valid_clicks(clicks, delay)
    quartiles = F.expr("percentile_disc(array(0.25, 0.5, 0.75)) WITHIN GROUP (ORDER BY latency)")
    out = valid.groupBy(F.window("ts", size, slide), "site", "browser").agg(quartiles.alias("q"))
    return _upsert_job(out.select(*_window_cols(), "site", "browser",
                                  *[F.get("q", F.lit(i)).cast("int").alias(f"p{p}") for i, p in enumerate((25, 50, 75))]),
                       ["window_start", "site", "browser"], spec)


# ------------------------------------------------------------ append-only results

def window_rows(lines: DataFrame, spec: RunSpec, size: str = "5 seconds", slide: str = "1 second") -> str:
    """Every record tagged with each sliding window it belongs to, appended to a Parquet folder.

    Stateless apart from redelivery removal, so rows are written as soon as
    they arrive; the file sink and checkpoint together write each batch once.
    """
    rec = first_deliveries(lines)
    tagged = rec.select(F.window("ts", size, slide).alias("window"), *TOPIC_KEY, "msg_value").select(
        *_window_cols(), *TOPIC_KEY, "msg_value"
    )
    _run(tagged.writeStream.outputMode("append").format("parquet").option("path", spec.output), spec)
    return spec.output


def ingest_records(records: DataFrame, spec: RunSpec) -> str:
    """Copy every record once into a Parquet folder, surviving restarts through the checkpoint."""
    rec = first_deliveries(records)
    _run(rec.writeStream.outputMode("append").format("parquet").option("path", spec.output), spec)
    return spec.output


def per_batch_word_count(lines: DataFrame, spec: RunSpec) -> str:
    """Word counts of each micro-batch on its own, stored under ``batch_id=<id>``.

    Nothing carries over between batches; a replayed batch finds its folder
    committed and writes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rec = batch.dropDuplicates(TOPIC_KEY)
        counts = rec.select(F.explode(space_tokens(F.col("msg_value"))).alias("word")).groupBy("word").agg(
            F.count(F.lit(1)).alias("count")
        )
        write_batch_once(counts, f"{spec.output}/batch_id={batch_id}")

    _run(lines.writeStream.foreachBatch(write), spec)
    return spec.output


def preview(records: DataFrame, spec: RunSpec, rows: int = 20):
    """Print each micro-batch to the console (first ``rows`` rows) at the trigger interval.

    The number of rows of every batch is stored under ``batch_id=<id>``.
    """
    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            print(f"batch {batch_id}")
            batch.show(rows, truncate=False)
            write_batch_once(batch.agg(F.count(F.lit(1)).alias("input_rows")), f"{spec.output}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    return _run(records.writeStream.foreachBatch(show), spec)


def read_output(spark: SparkSession, spec: RunSpec) -> DataFrame:
    """What an append-only job has written."""
    return spark.read.parquet(spec.output)


def read_batches(spark: SparkSession, spec: RunSpec) -> DataFrame | None:
    """What a job has written batch by batch, with ``batch_id`` (None before the first batch)."""
    return read_committed(spark, spec.output, "batch_id")
