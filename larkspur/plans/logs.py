"""Access-log housekeeping: typing lines, deduplicating shipments, compaction, skew reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.operators.layout import compact, partition_profile as profile_partitions
from larkspur.operators.records import ACCESS_SCHEMA, LOG_KEY, apply_schema, parse_access_lines
from larkspur.session import load_table, run_folder, write_and_read
from larkspur.sources.files import merge_new_keys


def parse_access_records(spark: SparkSession, base_dir: str, on_error: str = "drop",
                         out_dir: str | None = None) -> DataFrame:
    """Typed access-log records; unparsable lines are quarantined with their identity.

    With 'drop' or 'null' the lines are typed once and written once, split by
    outcome (``out_dir/outcome=rejected`` is the quarantine with line and
    reason), and the result is read back, so one scan and one deduplicating
    shuffle serve both.  With 'fail' the first bad line stops the job.
    """
    log = load_table(spark, base_dir, "access_log")
    if on_error == "fail":
        return apply_schema(parse_access_lines(log, "fail")[0], ACCESS_SCHEMA)
    typed, _ = parse_access_lines(log, "all")
    path = out_dir or run_folder(spark, "access_records")
    typed = typed.withColumn("outcome", F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("rejected")))
    back = write_and_read(typed, path, "outcome")
    if on_error == "drop":
        back = back.where(F.col("outcome") == "ok")
    return apply_schema(back, ACCESS_SCHEMA)


def dedupe_access_lines(spark: SparkSession, base_dir: str, clean_dir: str | None = None) -> DataFrame:
    """Merge the access log into a clean table keyed by (source, byte_offset), new keys only."""
    table = clean_dir or run_folder(spark, "access_clean")
    log = load_table(spark, base_dir, "access_log").select(*LOG_KEY, "line")
    # partitioned by source, so later merges read only the sources their new lines touch
    return merge_new_keys(spark, log, table, LOG_KEY, partition_by="source").select(*LOG_KEY, "line")


def compact_table(spark: SparkSession, base_dir: str, n: int = 4, out_dir: str | None = None) -> DataFrame:
    """The access log rewritten as ``n`` files and read back, rows unchanged."""
    path = out_dir or run_folder(spark, "access_compacted")
    compact(load_table(spark, base_dir, "access_log"), n, path)
    return spark.read.parquet(path)


def partition_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per physical partition of the access log as scanned, to spot skew."""
    return profile_partitions(load_table(spark, base_dir, "access_log"))


# ------------------------------------------------------------------ reference SQL

DEDUPE_ACCESS_LINES_SQL = """SELECT DISTINCT source, byte_offset, line FROM access_log"""

COMPACT_TABLE_SQL = """SELECT source, byte_offset, line FROM access_log"""

PARSE_ACCESS_RECORDS_SQL = """WITH l AS (SELECT DISTINCT source, byte_offset, line, string_split(line, '|') AS f
                                        FROM access_log)
SELECT source, byte_offset, strptime(f[1], '%Y%m%d%H%M%S')::TIMESTAMPTZ AS ts, f[2] AS ip, f[3] AS request,
  CAST(f[4] AS INTEGER) AS status, CAST(f[5] AS BIGINT) AS bytes, f[6] AS referrer, f[7] AS agent
FROM l WHERE len(f) = 7 AND regexp_full_match(f[1], '[0-9]{14}') AND try_strptime(f[1], '%Y%m%d%H%M%S') IS NOT NULL
  AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[5], '[0-9]+') AND TRY_CAST(f[5] AS BIGINT) IS NOT NULL"""
