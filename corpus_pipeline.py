"""From raw documents to packed training windows.

``STAGES`` are applied in order. Each takes the session, the documents that the stage before it
kept, and the folder of the tables, and returns documents with the same columns; the last returns
the packed pieces. Between stages, the documents are written to the shared checkpoint folder and
read again, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import small_batches
from larkspur.llm.host_rules import judge_texts
from larkspur.llm.near_copies import near_copy_groups
from larkspur.llm.packing import packed_pieces
from larkspur.llm.quality import ACCEPT, fit_network, score_texts
from larkspur.llm.repeats import remove_repeats
from larkspur.session import load_table, run_folder, write_and_read

#: Bytes of a passage that is cut where it stands elsewhere too: about 50 words of four letters.
PASSAGE = 250


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality network rejects."""
    network = fit_network(docs, load_table(spark, sf_dir, "labels"))
    return score_texts(docs, network).where(F.col("quality_score") >= ACCEPT).select(*docs.columns)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules or their host's verdict."""
    return judge_texts(docs, carry=docs.columns).where("kept").select("row.*")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies.

    Rows get numbers of their own for this, so null and repeated ids do no harm. The copies to drop
    are written first: Spark then knows how few they are and need not move the texts to them.
    """
    folder = run_folder(spark, "corpus_rows")
    rows = write_and_read(docs.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/rows")
    groups = near_copy_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    copies = write_and_read(groups.where("component_id <> doc_id").select(F.col("doc_id").alias("_row")), f"{folder}/copies")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts long passages that stand elsewhere too, and drops documents of which nothing is left.

    A character of which a cut took some bytes goes as a whole.
    """
    cleaned = remove_repeats(docs, PASSAGE)
    left = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "�", "")
    cleaned = cleaned.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text")))
    cleaned = cleaned.where((F.col("n_removed") == 0) | (F.col("text") != ""))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the token ids of the documents into windows of 2048 with an even mixture of sources."""
    return packed_pieces(spark, docs)


STAGES = [
    ("quality_classifier", keep_good_texts),
    ("quality_rules", keep_by_rules),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents below ``sf_dir`` and returns the packed pieces."""
    folder, docs = run_folder(spark, "corpus"), load_table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}_{name}"
        with small_batches(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
