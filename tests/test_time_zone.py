"""Results that involve time do not depend on the session time zone."""

import os

import pytest

from larkspur.plans import logs, visits


@pytest.fixture
def half_hour_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hourly_visits_and_access_times_are_utc(spark, data_root, half_hour_zone):
    base = os.path.join(data_root, "sf0.001")
    hourly = _rows(visits.hourly_subject_visits(spark, base))
    parsed = _rows(logs.parse_access_records(spark, base).select("source", "byte_offset", "ts"))
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert hourly == _rows(visits.hourly_subject_visits(spark, base))
    assert parsed == _rows(logs.parse_access_records(spark, base).select("source", "byte_offset", "ts"))
    assert all(r[0].minute == 0 and r[0].second == 0 for r in hourly)
