"""Token ids on disk in the fewest whole bits that hold the vocabulary.

A token table is a folder of Parquet rows, one per block of whole documents: the shard and the
block's number in it, the bits per id, the documents with the places where their ids begin, and
the ids packed end to end, lowest bit first. Ids ``a`` to ``b`` of a block stand in its bits
``a * bits`` to ``b * bits``, so any document is read without the ones before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.arrays import row_blocks, small_batches, text_buffer
from larkspur.llm.bpe import Vocabulary, default_vocabulary
from larkspur.session import load_table, run_folder

BLOCK = "shard int, block int, bits int, n_tokens long, doc_ids array<long>, places array<long>, payload binary"


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids in ``bits`` bits each, lowest bit first."""
    if bits in (8, 16, 32):  # the same layout, without single bits
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1, bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, first: int, last: int) -> np.ndarray:
    """Ids ``first`` up to ``last`` of a packed block."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}")[first:last].astype("<u4")
    start, stop = first * bits, last * bits
    flat = np.unpackbits(np.frombuffer(payload, np.uint8)[start // 8 : -(-stop // 8)], bitorder="little")
    flat = flat[start % 8 :][: stop - start].reshape(-1, bits)
    return (flat.astype(np.uint32) << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


def write_token_table(documents: DataFrame, vocabulary: Vocabulary, end_id: int, path: str) -> None:
    """Encodes ``text`` and writes the ids in ascending ``doc_id``, with ``end_id`` after each text.

    Shards are ranges of ``doc_id``. A null text has the end id alone; rows that share a
    ``doc_id`` stand next to each other; a null ``doc_id`` comes first.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    bits = max(end_id, *vocabulary.ranks.values()).bit_length()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in row_blocks(batch, "text"):
                ids, places = shared.value.encoder.encode(*text_buffer(part.column("text")))
                ids = np.insert(ids, places[1:], end_id)
                places = places + np.arange(len(places))
                columns = [[shard], [block], [bits], [len(ids)], [part.column("doc_id").to_pylist()], [places[:-1]], [pack(ids, bits)]]
                types = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["shard", "block", "bits", "n_tokens", "doc_ids", "places", "payload"])
                block += 1

    rows = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    with small_batches(documents.sparkSession):
        rows.mapInArrow(encode, BLOCK).write.parquet(path)


def block_starts(blocks: DataFrame) -> DataFrame:
    """(shard, block, first): the ids in all blocks before each one, summed by shard first."""
    sizes = blocks.select("shard", "block", "n_tokens")
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = sizes.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens")).select("shard", before.alias("base"))
    inside = F.sum("n_tokens").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_tokens")
    return sizes.withColumn("inside", inside).join(shards, "shard").select("shard", "block", (F.col("base") + F.col("inside")).alias("first"))


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids): each document's packed 32-bit ids and the ids of all documents before it."""
    blocks = spark.read.schema(BLOCK).parquet(path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                cuts = [*row["places"], row["n_tokens"]]
                ids = [unpack(row["payload"], row["bits"], a, b).tobytes() for a, b in zip(cuts, cuts[1:])]
                starts = np.array(row["places"], np.int64) + row["first"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])

    return blocks.join(block_starts(blocks), ["shard", "block"]).mapInArrow(decode, "doc_id long, start long, ids binary")


def token_table_digest(spark: SparkSession, base_dir: str, end_id: int = 0, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as a token table and returns, as read back, where each one's ids start,
    how many there are and their CRC-32."""
    path = run_folder(spark, "token_table")
    write_token_table(load_table(spark, base_dir, "documents"), default_vocabulary(tokenizer_dir), end_id, path)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [x.as_buffer() for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array([zlib.crc32(x) for x in ids], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    return read_token_table(spark, path).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
