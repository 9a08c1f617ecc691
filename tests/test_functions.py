from pyspark.sql import functions as F

from larkspur.functions.calendar import zodiac_sign
from larkspur.functions.ip import ip_number
from larkspur.functions.numbers import decimal_or_null
from larkspur.functions.text import space_tokens
from larkspur.functions.urls import url_host, url_subject, url_teacher


def _one_col(spark, values, expr, schema="v STRING"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_ip_number_valid_and_invalid(spark):
    values = ["114.215.43.42", "0.0.0.0", "255.255.255.255", "001.002.003.004",
              "256.1.1.1", "1.2.3", "1.2.3.4.5", "1,2,3,4", " 1.2.3.4", "1.2.3.4 ", "", "-", "unknown",
              "1..2.3", "99999999999.1.1.1", "1.2.3.4\n", None]
    got = _one_col(spark, values, ip_number)
    assert got[:4] == [1926703914, 0, 4294967295, 16909060]
    assert got[4:] == [None] * (len(values) - 4)


def test_url_parts(spark):
    values = ["http://bigdata.example.com/ann", "HTTP://PY.SITE.TEST/Bob?x=1", "https://web.site.test:8080/cat/",
              "javaee.site.test/dan", "http://host/", None, "noslash"]
    df = spark.createDataFrame([(v,) for v in values], "url STRING")
    rows = df.select(url_host(F.col("url")), url_subject(F.col("url")), url_teacher(F.col("url"))).collect()
    assert tuple(rows[0]) == ("bigdata.example.com", "bigdata", "ann")
    assert tuple(rows[1]) == ("PY.SITE.TEST", "PY", "Bob?x=1")
    assert tuple(rows[2]) == ("web.site.test", "web", "")
    assert tuple(rows[3]) == (None, None, "dan")
    assert tuple(rows[4]) == ("host", "host", "")
    assert tuple(rows[5]) == (None, None, None)
    assert tuple(rows[6]) == (None, None, "noslash")


def test_space_tokens_rules(spark):
    values = ["a b", "a  b", " a", "a b  ", "", "   ", "\tx y", "Ünï 中文"]
    got = _one_col(spark, values, space_tokens)
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], ["a", "b"], [""], [], ["\tx", "y"], ["Ünï", "中文"]]


def test_zodiac(spark):
    values = ["01-25-85", "1-5-85", "02-30-85", "13-45-99", "12-22-90", "12-21-90", "01-19-00", "03-21-01",
              "text", None, "02-29-84"]
    got = _one_col(spark, values, zodiac_sign)
    assert got == ["Aquarius", "Capricorn", None, None, "Capricorn", "Sagittarius", "Capricorn", "Aries",
                   None, None, "Pisces"]


def test_decimal_parsing(spark):
    got = _one_col(spark, ["12", "-3.25", "1e3", "n/a", "", " 1", "4."], lambda c: decimal_or_null(c, 18, 2))
    assert [None if g is None else float(g) for g in got] == [12.0, -3.25, None, None, None, None, None]
