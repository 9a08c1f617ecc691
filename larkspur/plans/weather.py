"""Rainfall from fixed-width station files: cleaning, yearly totals, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.numbers import decimal_or_null
from larkspur.operators.ranking import rows_of_first_keys, top_k, with_position
from larkspur.operators.records import STATION_KEY, dedupe, parse_vectors, station_fields, type_station_lines
from larkspur.session import load_table, run_folder, write_and_read

# Missing-value marker of the amount field and suspect-quality flag value.
MISSING_AMOUNT = "999.9"
SUSPECT_FLAG = "9"


def _lines(spark, base_dir):
    return load_table(spark, base_dir, "weather_lines")


def rainfall_by_year(spark: SparkSession, base_dir: str, scale: int = 365) -> DataFrame:
    """(year, total, rank): scale * yearly sum of clean amounts, highest first.

    Each line is split once in a projection that yields its year and its
    amount (NULL when the line is malformed, missing or suspect); copies of a
    line are then removed on this narrow projection, and years without any
    kept amount are dropped after the aggregation.  No per-row filter is
    left, so the split is not repeated for a filter (Spark does not share
    subexpressions between a filter and a projection).
    """
    f = station_fields()
    amount = decimal_or_null(F.get(f, 11), 18, 1)
    kept = (F.size(f) == 15) & (F.get(f, 13) != SUSPECT_FLAG) & (F.get(f, 11) != MISSING_AMOUNT)
    per_line = _lines(spark, base_dir).select(
        *STATION_KEY, F.get(f, 1).alias("year"), F.when(kept, amount).alias("amount")
    ).distinct()
    totals = per_line.groupBy("year").agg(
        (F.sum("amount") * F.lit(scale)).cast("decimal(20,1)").alias("total"),
        F.count("amount").alias("kept"),
    ).where(F.col("kept") > 0)
    ranked = with_position(totals.select("year", "total"), [F.col("total").desc(), F.col("year").asc()], name="rank")
    return ranked.select("year", "total", F.col("rank").cast("int"))


def rainfall_fixed_width_top10(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """(year, amount_sum, rank): the ``n`` largest yearly sums read by character positions."""
    lines = dedupe(_lines(spark, base_dir), STATION_KEY, ["line"])
    year = F.trim(F.substring("line", 9, 4))
    amount = decimal_or_null(F.trim(F.substring("line", 48, 5)), 18, 1)
    kept = lines.select(year.alias("year"), amount.alias("amount")).where(
        (F.col("year") != "") & F.col("amount").isNotNull()
    )
    sums = kept.groupBy("year").agg(F.sum("amount").cast("decimal(20,1)").alias("amount_sum"))
    out = top_k(sums, n, [F.col("amount_sum").desc(), F.col("year").asc()], name="rank")
    return out.select("year", "amount_sum", F.col("rank").cast("int"))


def weather_line_vectors(spark: SparkSession, base_dir: str, width: int = 15) -> DataFrame:
    """Station lines of ``width`` decimal numbers as vectors; lines with anything else are left out."""
    lines = dedupe(_lines(spark, base_dir), STATION_KEY, ["line"])
    return parse_vectors(lines, "line", keep=STATION_KEY, width=width).withColumnRenamed("features", "values")


def clean_weather_observations(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed clean observations; rejected lines are quarantined with a reason.

    The lines are typed once and written once, split by outcome:
    ``out_dir/outcome=rejected`` is the quarantine (line and reason) and
    ``out_dir/outcome=clean`` the observations, which are read back.  One scan
    and one deduplicating shuffle serve both outputs.
    """
    path = out_dir or run_folder(spark, "weather_observations")
    typed = type_station_lines(_lines(spark, base_dir)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("rejected"))
    )
    clean = write_and_read(typed, path, "outcome").where(F.col("outcome") == "clean")
    return clean.select(*STATION_KEY, "station", "year", "month", "day", "rainfall", "flag")


def first_weather_lines(spark: SparkSession, base_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` lines in (station_file, line_no) order."""
    order = [F.col("station_file").asc(), F.col("line_no").asc()]
    lines = dedupe(rows_of_first_keys(_lines(spark, base_dir), n, order), STATION_KEY, ["line"])
    return top_k(lines, n, order).select(*STATION_KEY, "line")


# ------------------------------------------------------------------ reference SQL

_F = """w AS (SELECT station_file, line_no, line, regexp_split_to_array(trim(line, ' '), ' +') AS f
      FROM (SELECT DISTINCT station_file, line_no, line FROM weather_lines))"""

RAINFALL_BY_YEAR_SQL = f"""WITH {_F},
k AS (SELECT f[2] AS year, CAST(f[12] AS DECIMAL(18,1)) AS amount FROM w
      WHERE len(f) = 15 AND f[14] <> '9' AND f[12] <> '999.9' AND regexp_full_match(f[12], '-?[0-9]+(\\.[0-9]+)?')),
t AS (SELECT year, CAST(sum(amount) * 365 AS DECIMAL(20,1)) AS total FROM k GROUP BY year)
SELECT year, total, (row_number() OVER (ORDER BY total DESC, year))::INTEGER AS rank FROM t"""

RAINFALL_FIXED_WIDTH_TOP10_SQL = """WITH w AS (SELECT DISTINCT station_file, line_no, line FROM weather_lines),
k AS (SELECT trim(substr(line, 9, 4), ' ') AS year, trim(substr(line, 48, 5), ' ') AS a FROM w),
t AS (SELECT year, CAST(sum(CAST(a AS DECIMAL(18,1))) AS DECIMAL(20,1)) AS amount_sum FROM k
      WHERE year <> '' AND regexp_full_match(a, '-?[0-9]+(\\.[0-9]+)?') GROUP BY year)
SELECT * FROM (SELECT year, amount_sum, (row_number() OVER (ORDER BY amount_sum DESC, year))::INTEGER AS rank FROM t)
WHERE rank <= 10"""

CLEAN_WEATHER_OBSERVATIONS_SQL = f"""WITH {_F}
SELECT station_file, line_no, CAST(f[1] AS INTEGER) AS station, CAST(f[2] AS INTEGER) AS year,
  CAST(f[3] AS INTEGER) AS month, CAST(f[4] AS INTEGER) AS day, CAST(f[12] AS DECIMAL(6,1)) AS rainfall,
  f[14] AS flag
FROM w WHERE len(f) = 15 AND f[12] <> '999.9' AND regexp_full_match(f[12], '-?[0-9]+(\\.[0-9]+)?')
  AND TRY_CAST(f[12] AS DECIMAL(6,1)) IS NOT NULL AND f[14] <> '9'
  AND regexp_full_match(f[1], '-?[0-9]+') AND regexp_full_match(f[2], '-?[0-9]+')
  AND regexp_full_match(f[3], '-?[0-9]+') AND regexp_full_match(f[4], '-?[0-9]+')
  AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL"""

FIRST_WEATHER_LINES_SQL = """SELECT DISTINCT station_file, line_no, line FROM weather_lines
ORDER BY station_file, line_no LIMIT 2"""

WEATHER_LINE_VECTORS_SQL = """SELECT station_file, line_no, list_transform(p, lambda x: x::DOUBLE) AS values
FROM (SELECT DISTINCT station_file, line_no, regexp_split_to_array(trim(line, ' '), ' +') AS p FROM weather_lines)
WHERE len(p) = 15 AND len(list_filter(p, lambda x: NOT regexp_full_match(x, '-?[0-9]+(\\.[0-9]+)?'))) = 0"""
