"""The finer reports add up to the coarser ones, and small hand-made cases come out right."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larkspur.plans import logs, reports


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_status_classes_count_every_record(spark, tables):
    hits = reports.status_code_report(spark, tables).agg(F.sum("hits")).first()[0]
    assert hits == logs.parse_access_records(spark, tables).count()


def test_sessions_end_after_the_gap(spark, scratch):
    start = dt.datetime(2026, 3, 5, 12)
    after = [0, 300, 600.000001, 602]  # seconds: the second click is just within the gap, the third is not
    table = [(0, k, start + dt.timedelta(seconds=s), None, "site fox 5") for k, s in enumerate(after)]
    schema = "kafka_partition INT, kafka_offset BIGINT, ts TIMESTAMP, msg_key STRING, msg_value STRING"
    spark.createDataFrame(table + table[:1], schema).write.parquet(f"{scratch}/click_events.parquet")
    found = sorted(reports.session_windows_by_client(spark, scratch).collect())
    at = lambda s: start + dt.timedelta(seconds=s)
    assert [tuple(r) for r in found] == [("fox", at(0), at(600), 2), ("fox", at(600.000001), at(902), 2)]
