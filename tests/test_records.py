import pytest

from larkspur.operators.aggregates import fill_missing
from larkspur.operators.records import parse_delimited, parse_vectors
from larkspur.operators.sql import sql_over_views


def test_parse_delimited_modes(spark):
    lines = spark.createDataFrame([("1,ann,30,9.5",), ("2,bob,x,1",), ("3,cy",), ("4,dee,40,2.0",)], "value STRING")
    fields = [("id", "bigint", 0), ("name", "string", 1), ("age", "int", 2), ("fv", "double", 3)]
    drop = parse_delimited(lines, "value", ",", fields, n_fields=4)
    assert sorted(tuple(r) for r in drop.collect()) == [(1, "ann", 30, 9.5), (4, "dee", 40, 2.0)]
    null = parse_delimited(lines, "value", ",", fields, n_fields=4, on_error="null")
    got = sorted((tuple(r) for r in null.collect()), key=repr)
    assert got == sorted([(None, None, None, None), (1, "ann", 30, 9.5), (2, "bob", None, 1.0),
                          (4, "dee", 40, 2.0)], key=repr)
    with pytest.raises(Exception):
        parse_delimited(lines, "value", ",", fields, n_fields=4, on_error="fail").collect()
    with pytest.raises(Exception):
        parse_delimited(lines, "value", ",", fields, n_fields=4, on_error="fail").count()
    clean = lines.where("value like '1,%' or value like '4,%'")
    assert parse_delimited(clean, "value", ",", fields, n_fields=4, on_error="fail").count() == 2


def test_parse_vectors(spark):
    lines = spark.createDataFrame([("0.0 0.0 0.0",), (" 9.1  9.1 9.1 ",), ("1 x 2",), ("",)], "value STRING")
    assert [r["features"] for r in parse_vectors(lines).collect()] == [[0.0, 0.0, 0.0], [9.1, 9.1, 9.1]]


def test_fill_missing_brings_numbers_to_text(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (3, " b ")], "id BIGINT, name STRING")
    out = fill_missing(df, "name", "id", result="label")
    assert [r["label"] for r in out.orderBy("id").collect()] == ["a", "2", " b "]


def test_sql_over_views(spark):
    a = spark.createDataFrame([(1,), (2,), (3,), (4,)], "x INT")
    b = spark.createDataFrame([(3,), (4,), (5,), (6,)], "x INT")
    out = sql_over_views(spark, "SELECT x FROM a INTERSECT SELECT x FROM b", a=a, b=b)
    assert sorted(r["x"] for r in out.collect()) == [3, 4]


def test_access_line_modes(spark):
    from larkspur.operators.records import parse_access_lines

    # made-up log lines: good, short, bad time, bad status, shipped twice
    rows = [("a", 0, "20260301000033|1.2.3.4|GET /x|200|10|-|curl"),
            ("a", 1, "20260301000033"),
            ("a", 2, "2026-03-01|1.2.3.4|GET /x|200|10|-|curl"),
            ("a", 3, "20260301000034|1.2.3.4|GET /x|2x0|10|-|curl"),
            ("a", 0, "20260301000033|1.2.3.4|GET /x|200|10|-|curl")]
    log = spark.createDataFrame(rows, "source STRING, byte_offset BIGINT, line STRING")
    parsed, rejected = parse_access_lines(log, "drop")
    assert [(r["byte_offset"], r["status"], r["bytes"]) for r in parsed.collect()] == [(0, 200, 10)]
    assert sorted((r["byte_offset"], r["reason"]) for r in rejected.collect()) == [
        (1, "field count"), (2, "timestamp"), (3, "status")]
    nulls = {r["byte_offset"]: r for r in parse_access_lines(log, "null")[0].collect()}
    assert len(nulls) == 4 and nulls[3]["status"] is None and nulls[3]["ip"] == "1.2.3.4" and nulls[2]["ts"] is None
    with pytest.raises(Exception):
        parse_access_lines(log, "fail")[0].collect()
