"""Course-site popularity from the visit log: teachers, subjects, hourly traffic.

A visit URL looks like ``http://<subject>.<site>/<teacher>``; the subject is
the first label of the host and the teacher the last path segment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.functions.urls import url_host, url_subject, url_teacher
from larkspur.operators.aggregates import collect_by_key
from larkspur.operators.frequent import heavy_hitters
from larkspur.operators.layout import with_bucket, write_by_category
from larkspur.operators.ranking import top_n_per_group, with_position
from larkspur.operators.running import running_count
from larkspur.operators.sampling import keyed_sample
from larkspur.session import load_table, run_folder, write_and_read

def _by_visits():
    return [F.col("visits").desc(), F.col("teacher").asc()]


def _visits(spark, base_dir):
    return load_table(spark, base_dir, "visit_log")


def teacher_counts(visit_log: DataFrame) -> DataFrame:
    """(teacher, visits) over rows with a URL."""
    return (
        visit_log.where(F.col("url").isNotNull())
        .groupBy(url_teacher(F.col("url")).alias("teacher"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )


def subject_teacher_counts(visit_log: DataFrame) -> DataFrame:
    """(subject, teacher, visits) over rows whose URL has a host."""
    typed = visit_log.select(url_subject(F.col("url")).alias("subject"), url_teacher(F.col("url")).alias("teacher"))
    return typed.where(F.col("subject").isNotNull()).groupBy("subject", "teacher").agg(
        F.count(F.lit(1)).alias("visits")
    )


def teacher_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """(teacher, visits, rank): visits per teacher across subjects, most visited first."""
    ranked = with_position(teacher_counts(_visits(spark, base_dir)), _by_visits(), name="rank")
    return ranked.select("teacher", "visits", F.col("rank").cast("int"))


def top_teachers_per_subject(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """The ``n`` most visited teachers of each subject, ties at the cut by teacher name."""
    counts = subject_teacher_counts(_visits(spark, base_dir))
    out = top_n_per_group(counts, ["subject"], _by_visits(), n)
    return out.select("subject", "teacher", "visits", F.col("rank").cast("int"))


def approx_top_teachers(spark: SparkSession, base_dir: str, k: int = 10, counters: int = 2000) -> DataFrame:
    """The ``k`` most visited teachers with their visit counts, without grouping every teacher.

    Per-partition Misra-Gries summaries find the candidates (every teacher
    above 2 N / (counters + 1) visits), and only the candidates are counted
    exactly, so the long tail of rarely visited teachers is never shuffled.
    """
    teachers = _visits(spark, base_dir).where(F.col("url").isNotNull()).select(
        url_teacher(F.col("url")).alias("teacher")
    )
    return heavy_hitters(teachers, "teacher", k, counters=counters).select(
        "teacher", F.col("count").cast("bigint").alias("visits")
    )


def url_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """(visit_id, subject, teacher) for every visit row."""
    url = F.col("url")
    return _visits(spark, base_dir).select("visit_id", url_subject(url).alias("subject"), url_teacher(url).alias("teacher"))


def distinct_subjects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The distinct non-NULL subjects of the visit log."""
    subj = _visits(spark, base_dir).select(url_subject(F.col("url")).alias("subject"))
    return subj.where(F.col("subject").isNotNull()).distinct()


def teacher_reports_by_subject(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Visits per (subject, teacher), written one folder and one file per subject, read back."""
    counts = subject_teacher_counts(_visits(spark, base_dir))
    path = out_dir or run_folder(spark, "teacher_reports_by_subject")
    named = counts.withColumn("name", F.col("subject"))  # a folder name cannot hold an empty subject
    write_by_category(named, "subject", path)
    back = spark.read.schema(named.schema).parquet(path)
    return back.select(F.col("name").alias("subject"), "teacher", "visits")


def cluster_visits_by_host(spark: SparkSession, base_dir: str, n: int = 8, out_dir: str | None = None) -> DataFrame:
    """Visit rows laid out so every host's visits share one of ``n`` buckets.

    Each bucket is stored as its own folder (``bucket=<b>``) under
    ``out_dir``; the stored layout is returned.  Several tasks write the
    folder of a bucket that is large, such as that of a very busy host.
    """
    visits = _visits(spark, base_dir).select("visit_id", "url")
    laid = with_bucket(visits, url_host(F.col("url")), n).hint("rebalance", "bucket")
    path = out_dir or run_folder(spark, "visits_by_host")
    return write_and_read(laid, path, "bucket").select("visit_id", "url", F.col("bucket").cast("int"))


def collect_visits_by_teacher(spark: SparkSession, base_dir: str) -> DataFrame:
    """(teacher, visit_ids, n): each teacher's sorted visit ids."""
    visits = _visits(spark, base_dir).where(F.col("url").isNotNull()).select(
        url_teacher(F.col("url")).alias("teacher"), "visit_id"
    )
    return collect_by_key(visits, "teacher", "visit_id", result="visit_ids", count_as="n")


def sample_visits(spark: SparkSession, base_dir: str, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of visits decided by visit_id and seed."""
    return keyed_sample(_visits(spark, base_dir).select("visit_id", "ts", "url"), "visit_id", fraction, seed)


def hourly_subject_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """(hour, subject, visits): visits per subject per UTC hour of event time."""
    # whole UTC hours by epoch arithmetic, whatever the session time zone
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(F.col("ts")) / 3600) * 3600)
    typed = _visits(spark, base_dir).select(hour.alias("hour"), url_subject(F.col("url")).alias("subject"))
    return typed.where(F.col("subject").isNotNull()).groupBy("hour", "subject").agg(F.count(F.lit(1)).alias("visits"))


def weekly_teacher_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each week's ranking of teachers within their subject, with the places won or lost since the week before.

    ``rank_change`` is NULL when the teacher had no visits in the subject in
    the week before.
    """
    visits = _visits(spark, base_dir)
    day = F.floor(F.unix_seconds("ts") / 86400)
    monday = F.date_from_unix_date((day - F.pmod(day + 3, F.lit(7))).cast("int"))  # day 0 was a Thursday
    counts = visits.select(monday.alias("week"), url_subject(F.col("url")).alias("subject"), url_teacher(F.col("url")).alias("teacher")).where(
        F.col("subject").isNotNull()
    ).groupBy("week", "subject", "teacher").agg(F.count(F.lit(1)).alias("visits"), (-F.count(F.lit(1))).alias("order"))
    ranked = running_count(counts, ["week", "subject"], ["order", "teacher"], "rank").withColumn("rank", F.col("rank").cast("int"))
    earlier = Window.partitionBy("subject", "teacher").orderBy("week")
    last_week = F.lag("week").over(earlier) == F.date_sub("week", 7)
    return ranked.select("week", "subject", "teacher", "visits", "rank", F.when(last_week, F.lag("rank").over(earlier) - F.col("rank")).alias("rank_change"))


# ------------------------------------------------------------------ reference SQL

_PARTS = """v AS (
  SELECT visit_id, ts, url,
    CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(url, '://([^/:?]*)', 1) END AS host,
    CASE WHEN url IS NULL THEN NULL ELSE regexp_extract(url, '[^/]*$', 0) END AS teacher
  FROM visit_log),
p AS (SELECT *, CASE WHEN host IS NOT NULL THEN split_part(host, '.', 1) END AS subject FROM v)"""

TEACHER_POPULARITY_SQL = f"""WITH {_PARTS}
SELECT teacher, count(*)::BIGINT AS visits,
  (row_number() OVER (ORDER BY count(*) DESC, teacher))::INTEGER AS rank
FROM p WHERE url IS NOT NULL GROUP BY teacher"""

TOP_TEACHERS_PER_SUBJECT_SQL = f"""WITH {_PARTS},
c AS (SELECT subject, teacher, count(*)::BIGINT AS visits FROM p WHERE subject IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT subject, teacher, visits,
  (row_number() OVER (PARTITION BY subject ORDER BY visits DESC, teacher))::INTEGER AS rank FROM c) WHERE rank <= 3"""

URL_PARTS_SQL = f"""WITH {_PARTS} SELECT visit_id, subject, teacher FROM p"""

DISTINCT_SUBJECTS_SQL = f"""WITH {_PARTS} SELECT DISTINCT subject FROM p WHERE subject IS NOT NULL"""

TEACHER_REPORTS_BY_SUBJECT_SQL = f"""WITH {_PARTS}
SELECT subject, teacher, count(*)::BIGINT AS visits FROM p WHERE subject IS NOT NULL GROUP BY 1, 2"""

COLLECT_VISITS_BY_TEACHER_SQL = f"""WITH {_PARTS}
SELECT teacher, list(visit_id ORDER BY visit_id) AS visit_ids, count(*)::BIGINT AS n
FROM p WHERE url IS NOT NULL GROUP BY teacher"""

HOURLY_SUBJECT_VISITS_SQL = f"""WITH {_PARTS}
SELECT date_trunc('hour', ts) AS hour, subject, count(*)::BIGINT AS visits
FROM p WHERE subject IS NOT NULL GROUP BY 1, 2"""

APPROX_TOP_TEACHERS_SQL = f"""WITH {_PARTS}
SELECT teacher, count(*)::BIGINT AS visits FROM p WHERE url IS NOT NULL GROUP BY teacher
ORDER BY visits DESC, teacher LIMIT 10"""

WEEKLY_TEACHER_TRENDS_SQL = f"""WITH {_PARTS},
c AS (SELECT date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week, subject, teacher, count(*) AS visits
      FROM p WHERE subject IS NOT NULL GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY week, subject ORDER BY visits DESC, teacher))::INTEGER AS rank FROM c)
SELECT r.*, before.rank - r.rank AS rank_change
FROM r LEFT JOIN r AS before ON before.week = r.week - 7 AND before.subject = r.subject AND before.teacher = r.teacher"""
