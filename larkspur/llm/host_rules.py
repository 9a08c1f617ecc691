"""Quality rules for texts, with a verdict for each host.

Every text is measured by word counts, signs and repetition. The share of a host's texts that fail
is shrunk towards the share over all hosts by a beta prior fitted to the hosts themselves, so a
host with few texts is not condemned by one of them. On a host found bad, a text must pass every
rule to be kept; elsewhere only the firm rules reject it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.session import load_table, run_folder, write_and_read

SPACE = " \t\n\x0b\f\r"
SIGNS = "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Looser marks of a poor text, which count on their own only where the host is bad.
MAX_SIGNS_PER_WORD = 0.1
MAX_DUPLICATE_LINES = 0.3
#: A host is bad when more than this share of its texts is expected to fail.
BAD_HOST = 0.5
RUN = 5


def run_hashes(tokens: Column) -> Column:
    """64-bit hashes of all runs of five words; null for shorter texts."""
    hashes = F.transform(F.sequence(F.lit(0), F.size(tokens) - RUN), lambda i: F.xxhash64(*(F.get(tokens, i + k) for k in range(RUN))))
    return F.when(F.size(tokens) >= RUN, hashes)


def repeated_words(texts: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words in a run of five that the text holds more than once.

    Most texts repeat none: their distinct ``runs`` are as many as the runs, and nothing more is
    done. In the others, sorting brings equal runs together; the places of those with an equal
    neighbour are then sorted, and each adds the words that the place before it did not cover.
    Each step is a column of its own, so that it is computed once.
    """
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
    out = texts.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed))
    none, count = F.array(F.lit(None).cast("struct<h:bigint,i:bigint>")), F.size("placed")
    before = F.concat(none, F.slice("placed", F.lit(1), count - 1))
    after = F.concat(F.slice("placed", F.lit(2), count - 1), none)
    like = F.zip_with("placed", before, lambda x, y: F.struct(x.h.alias("h"), x.i.alias("i"), F.coalesce(x.h == y.h, F.lit(False)).alias("again")))
    like = F.zip_with(like, after, lambda x, y: F.when(x.again | F.coalesce(x.h == y.h, F.lit(False)), x.i))
    start = F.struct(F.lit(-RUN).cast("long").alias("last"), F.lit(0).cast("long").alias("total"))
    covered = F.aggregate(
        F.sort_array(F.filter(like, lambda i: i.isNotNull())),
        start,
        lambda seen, i: F.struct(i.alias("last"), (seen.total + F.least(F.lit(RUN).cast("long"), i - seen.last)).alias("total")),
        lambda seen: seen.total,
    )
    return out.withColumn("n_repeat_words", F.coalesce(F.when(count > 0, covered), F.lit(0)).cast("long")).drop("placed")


def measure_texts(documents: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """(row, doc_id, source, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words).

    ``row`` holds the columns named in ``carry``, or only ``doc_id``. A null text has no words or lines. Keeps every row.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split("text", r"[ \t-\r]+"), "")  # blanks at either end leave an empty word
    row = F.struct(*(F.col(f"`{c}`") for c in carry or ["doc_id"])).alias("row")
    texts = documents.select(row, "doc_id", "source", text.alias("text")).withColumn("tokens", words)
    lines = F.filter(F.split("text", "\n"), lambda x: F.ltrim(x, F.lit(SPACE)) != "")
    texts = repeated_words(texts.withColumn("lines", lines).withColumn("runs", run_hashes(F.col("tokens"))))
    return texts.select(
        "row",
        "doc_id",
        "source",
        F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
    )


def host_verdicts(judged: DataFrame, bad_host: float = BAD_HOST) -> DataFrame:
    """(source, bad): hosts whose shrunk share of failing texts exceeds ``bad_host``.

    ``judged`` has source and the boolean ``fails``. Counts are summed by host before anything
    moves. The prior's mean and strength follow from the mean and the spread of the hosts' shares
    (method of moments); hosts that do not differ get a prior as strong as an average host.
    """
    hosts = judged.groupBy("source").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("fails").cast("long")).alias("failed"))
    share = F.col("failed") / F.col("n")
    prior = hosts.agg((F.sum("failed") / F.sum("n")).alias("mean"), F.coalesce(F.var_samp(share), F.lit(0.0)).alias("spread"), F.avg("n").alias("size"))
    strength = F.when(F.col("spread") > 0, F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1).otherwise(F.col("size"))
    prior = prior.select("mean", F.greatest(F.lit(1.0), F.least(strength, F.col("size"))).alias("strength"))
    shrunk = (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))
    return hosts.crossJoin(F.broadcast(prior)).select("source", (shrunk > bad_host).alias("bad"))  # the prior is one row


def judge_texts(documents: DataFrame, bad_host: float = BAD_HOST, carry: list[str] | None = None) -> DataFrame:
    """The measures of each text with ``base_failed`` and ``kept``. A null source is a host of its own.

    The measures are written to the shared checkpoint folder, because hosts and texts both need them.
    """
    words = F.col("n_words")
    base = (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * words)
    loose = (F.col("n_symbols") > MAX_SIGNS_PER_WORD * words) | (F.col("n_dup_lines") > MAX_DUPLICATE_LINES * F.col("n_lines"))
    path = run_folder(documents.sparkSession, "host_rules")
    measure_texts(documents, carry).write.parquet(path)
    judged = documents.sparkSession.read.parquet(path).withColumn("base_failed", base).withColumn("fails", F.col("base_failed") | loose)
    verdicts = host_verdicts(judged, bad_host).select(F.col("source").alias("host"), "bad")
    verdicts = write_and_read(verdicts, f"{path}_verdicts")  # a table of its own: few hosts then come to the texts, not the texts to them
    kept = ~F.col("base_failed") & ~(F.col("fails") & F.coalesce("bad", F.lit(False)))
    return judged.join(verdicts, F.col("source").eqNullSafe(F.col("host")), "left").withColumn("kept", kept)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule measures and the verdict for every document."""
    judged = judge_texts(load_table(spark, base_dir, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
