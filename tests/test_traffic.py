"""Busiest spans and rule coverage on small invented cases."""

import datetime as dt
import random

from larkspur.plans.traffic import busiest_spans, coverage

START = dt.datetime(2024, 3, 1, 9, 59, 0)
TOP = (1 << 32) - 1


def test_busiest_span_begins_anywhere(spark):
    random.seed(5)
    seconds = {ip: [random.choice([random.randrange(900), 240]) for _ in range(60)] for ip in range(3)} | {7: [0, 60], 8: [0, 59, 60]}
    rows = [(ip, START + dt.timedelta(seconds=s)) for ip, own in seconds.items() for s in own]
    found = busiest_spans(spark.createDataFrame(rows, "ip_num long, ts timestamp"), 60).collect()
    for r in found:
        own = seconds[r.ip_num]
        peak, first = max((sum(s <= t < s + 60 for t in own), -s) for s in own)
        assert (r.hits, r.peak, r.peak_start) == (len(own), peak, START + dt.timedelta(seconds=-first))
    assert len(found) == 5


def runs(spark, ranges):
    return sorted(map(tuple, coverage(spark.createDataFrame(ranges, "start_num long, end_num long")).collect()))


def test_coverage(spark):
    ranges = [(10, 19), (10, 19), (20, 29), (25, 40), (50, 45), (None, 7), (TOP, TOP + 5), (-3, 2)]
    assert runs(spark, ranges) == [(0, 2, 1), (3, 9, 0), (10, 24, 1), (25, 29, 2), (30, 40, 1), (41, TOP - 1, 0), (TOP, TOP, 1)]


def test_coverage_without_rules_and_by_one(spark):
    assert runs(spark, []) == [(0, TOP, 0)]
    assert runs(spark, [(0, TOP)]) == [(0, TOP, 1)]
