"""Results stay whole: folders of files, late records, text that looks like a number, empty tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.functions.calendar import zodiac_sign
from larkspur.plans import clicks, logs, streams, visits, weather
from larkspur.session import load_table
from larkspur.streaming import jobs
from larkspur.streaming.sources import RECORD_SCHEMA, record_file_stream


def test_stream_reads_a_table_stored_as_a_folder(spark, data_root, scratch):
    table = load_table(spark, f"{data_root}/sf0.001", "text_lines")
    table.repartition(4).write.parquet(f"{scratch}/text_lines.parquet")
    many = streams.stream_running_word_count(spark, scratch)
    one = streams.stream_running_word_count(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, many.collect())) == sorted(map(tuple, one.collect()))


def test_late_records_and_late_copies_count_once(spark, scratch):
    start = dt.datetime(2026, 3, 5, 12)
    rows = [(0, i, start + dt.timedelta(minutes=i), None, "a") for i in range(5)]
    late = [(0, 9, start - dt.timedelta(hours=3), None, "a"), (0, 1, start + dt.timedelta(days=1), None, "a")]
    spec = jobs.RunSpec(f"{scratch}/run")
    for part in (rows, late, rows[:1]):
        spark.createDataFrame(part, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        jobs.ingest_records(record_file_stream(spark, f"{scratch}/in"), spec)
    assert sorted(r.kafka_offset for r in jobs.read_output(spark, spec).collect()) == [0, 1, 2, 3, 4, 9]


def test_subjects_keep_their_text(spark, scratch):
    urls = ["http://007.learnhub.test/ann", "http://008.learnhub.test/bob"]
    spark.createDataFrame(enumerate(urls), "visit_id BIGINT, url STRING").withColumn("ts", F.current_timestamp()).write.parquet(f"{scratch}/visit_log.parquet")
    assert sorted(r.subject for r in visits.teacher_reports_by_subject(spark, scratch).collect()) == ["007", "008"]


@pytest.mark.parametrize(
    "job, table",
    [
        (logs.parse_access_records, "access_log"),
        (clicks.parse_click_records, "click_events"),
        (weather.clean_weather_observations, "weather_lines"),
        (logs.dedupe_access_lines, "access_log"),
        (visits.cluster_visits_by_host, "visit_log"),
        (visits.teacher_reports_by_subject, "visit_log"),
    ],
)
def test_empty_tables_give_empty_results(spark, data_root, scratch, job, table):
    load_table(spark, f"{data_root}/sf0.001", table).limit(0).write.parquet(f"{scratch}/{table}.parquet")
    assert job(spark, scratch).count() == 0


def test_zodiac_needs_one_or_two_digits(spark):
    rows = spark.createDataFrame([("001-25-85",), ("1-25-85",)], "b STRING").select(zodiac_sign(F.col("b")).alias("z")).collect()
    assert [r.z for r in rows] == [None, "Aquarius"]


def test_click_topics_are_deduplicated_by_hashing(spark, data_root):
    plan = clicks.latency_geometric_mean(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "SortAggregate" not in plan
