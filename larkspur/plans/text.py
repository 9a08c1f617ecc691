"""Word statistics over the text topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import space_tokens
from larkspur.operators.ranking import with_position
from larkspur.operators.records import TOPIC_KEY, dedupe
from larkspur.session import load_table, run_folder
from larkspur.sources.files import write_tuples_as_text

# Weights of the few words the rule map knows; every other word weighs 0.
WORD_WEIGHTS = {"hadoop": 2.7, "spark": 2.2}


def tokens(text_lines: DataFrame) -> DataFrame:
    """(kafka_partition, kafka_offset, pos, token) for each distinct record."""
    rec = dedupe(text_lines, TOPIC_KEY, ["msg_value"])
    return rec.select(*TOPIC_KEY, F.posexplode(space_tokens(F.col("msg_value"))).alias("pos", "token"))


def word_counts(text_lines: DataFrame) -> DataFrame:
    """(word, count) over distinct records; case-sensitive, the empty word included."""
    return tokens(text_lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """(word, count, rank): words by count, highest first; also exported as '(word,count)' lines."""
    counts = word_counts(load_table(spark, base_dir, "text_lines"))
    ranked = with_position(counts, [F.col("count").desc(), F.col("word").asc()], name="rank")
    write_tuples_as_text(ranked.select("word", "count"), out_dir or run_folder(spark, "word_count"))
    return ranked.select("word", "count", F.col("rank").cast("int"))


def explode_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per token of every distinct record, with its position from 0."""
    out = tokens(load_table(spark, base_dir, "text_lines"))
    return out.select("kafka_partition", "kafka_offset", F.col("pos").cast("int"), "token")


def token_weights(spark: SparkSession, base_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """(word, weight, occurrences): each distinct word's weight from a small rule map, else 0.

    The map is a literal expression evaluated in the JVM, so no join is needed.
    """
    table = WORD_WEIGHTS if weights is None else weights
    lookup = F.create_map(*[x for k, v in table.items() for x in (F.lit(k), F.lit(float(v)))])
    counts = word_counts(load_table(spark, base_dir, "text_lines"))
    return counts.select(
        "word",
        F.coalesce(F.try_element_at(lookup, F.col("word")), F.lit(0.0)).alias("weight"),
        F.col("count").alias("occurrences"),
    )


# ------------------------------------------------------------------ reference SQL

_TOKENS = """rec AS (SELECT DISTINCT kafka_partition, kafka_offset, msg_value FROM text_lines),
tok AS (
  SELECT kafka_partition, kafka_offset, t.pos - 1 AS pos, t.token
  FROM rec, LATERAL (
    SELECT unnest(x) AS token, unnest(range(1, len(x) + 1)) AS pos
    FROM (SELECT CASE WHEN msg_value = '' THEN [''] WHEN rtrim(msg_value, ' ') = '' THEN []::VARCHAR[]
                      ELSE string_split(rtrim(msg_value, ' '), ' ') END AS x)) t)"""

WORD_COUNT_SQL = f"""WITH {_TOKENS}
SELECT token AS word, count(*)::BIGINT AS count,
  (row_number() OVER (ORDER BY count(*) DESC, token))::INTEGER AS rank FROM tok GROUP BY token"""

EXPLODE_TOKENS_SQL = f"""WITH {_TOKENS}
SELECT kafka_partition, kafka_offset, pos::INTEGER AS pos, token FROM tok"""

TOKEN_WEIGHTS_SQL = f"""WITH {_TOKENS}
SELECT token AS word, CASE token WHEN 'hadoop' THEN 2.7 WHEN 'spark' THEN 2.2 ELSE 0.0 END::DOUBLE AS weight,
  count(*)::BIGINT AS occurrences FROM tok GROUP BY token"""
