"""Packing tokenised documents into fixed windows whose mixture of sources stays on target.

Documents wait in one queue per source. A deficit round-robin serves the queues in turns of
``TURN`` tokens: a queue's deficit grows with its target share of what has been served, and its
turn comes when that covers half a turn. What a window leaves owing is carried into the next.
With fixed shares, turn ``j`` of a queue with share ``r`` comes due at time ``(j + 1/2) / r``. So the
place of a turn among those of all queues is a count, and each task finds the places of its own
documents from the queues' lengths alone: no task has to wait for the deficits of another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.llm.arrays import frugal, row_blocks, small_batches, text_buffer
from larkspur.llm.bpe import default_vocabulary, encode_documents
from larkspur.session import load_table, run_folder

WINDOW = 2048
TURN = 256
#: Sources are dealt to so many queues by hash, which bounds what every task must know.
QUEUES = 1 << 16

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class RoundRobin:
    """Places of the tokens of all queues in one stream that keeps to the target shares."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray | None = None, turn: int = TURN):
        """``tokens``: length of each queue; ``shares``: target proportions, by default the lengths'."""
        self.turn = turn
        self.turns = tokens // turn
        self.shares = np.maximum(np.asarray(tokens if shares is None else shares, float), 1e-12)
        rest = tokens % turn  # the ends of the queues follow after all whole turns
        self.rest = self.turns.sum() * turn + np.cumsum(rest) - rest

    def due(self, queues: np.ndarray | int, turns: np.ndarray) -> np.ndarray:
        return (turns + 0.5) / self.shares[queues]

    def places(self, queues: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Stream position of the first token of each turn, given by queue and number."""
        when = self.due(queues, turns)
        place = turns.astype(np.int64)
        for other in np.flatnonzero(self.turns).tolist():
            before = np.clip(np.floor(when * self.shares[other] + 0.5).astype(np.int64), 0, self.turns[other])
            for step in (1, -1):  # the quotient may be off by one; equal times go by queue number
                near = self.due(other, before - (step < 0))
                first = (near < when) | ((near == when) & (other < queues))
                before += step * ((first if step > 0 else ~first) & (before < self.turns[other] if step > 0 else before > 0))
            place += np.where(queues == other, 0, before)
        return np.where(turns < self.turns[queues], place * self.turn, self.rest[queues])

    def cut(self, queues: np.ndarray, firsts: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
        """Cuts documents of ``counts`` tokens that begin at ``firsts`` in their queues.

        Returns the document, start, length and stream position of each piece. All documents of a
        block are cut together, so the loop over the queues runs once for all of them.
        """
        low = firsts // self.turn
        sizes = (firsts + counts - 1) // self.turn - low + 1
        doc = np.repeat(np.arange(len(counts)), sizes)
        turns = low[doc] + np.arange(len(doc)) - (np.cumsum(sizes) - sizes)[doc]
        starts = np.maximum(turns * self.turn, firsts[doc])
        places = self.places(queues[doc], turns) + starts - turns * self.turn
        ends = np.minimum((turns + 1) * self.turn, (firsts + counts)[doc])
        over = np.flatnonzero(places // window != (places + ends - starts - 1) // window)
        room = window - places[over] % window  # a piece over the end of a window goes on in the next
        doc, starts, places = np.append(doc, doc[over]), np.append(starts, starts[over] + room), np.append(places, places[over] + room)
        order = np.lexsort((starts, doc))
        doc, starts, places = doc[order], starts[order] - firsts[doc[order]], places[order]
        new = np.ones(len(starts), bool)  # pieces that follow each other in one window stay whole
        new[1:] = (np.diff(doc) != 0) | (np.diff(starts) != np.diff(places)) | (places[1:] % window == 0)
        doc, starts, places = doc[new], starts[new], places[new]
        ends = np.where(np.append(np.diff(doc) != 0, True), counts[doc], np.append(starts[1:], 0))
        return doc, starts, ends - starts, places


def queue_tokens(encoded: DataFrame) -> DataFrame:
    """Adds ``part``, ``queue`` and ``before``: tokens ahead of a document in its part of the queue."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), {}
        for batch in batches:
            before = []
            for queue, ids in zip(batch.column("queue").to_pylist(), batch.column("ids")):
                before.append(held.get(queue, 0))
                held[queue] = before[-1] + len(ids.as_buffer()) // 4
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([part] * len(before), pa.int32()), pa.array(before, pa.int64())], [*batch.schema.names, "part", "before"])

    return encoded.mapInArrow(frugal(place), "doc_id long, queue int, ids binary, part int, before long")


def pack_documents(encoded: DataFrame, path: str, end_id: int, window: int = WINDOW, shares: dict[str, float] | None = None) -> DataFrame:
    """Pieces of documents with their window and place in it; each token is in exactly one piece.

    ``encoded`` has doc_id, source and ids (packed 32-bit ids); a null source is a source of its
    own. ``path`` is a new shared folder for the queues. ``shares`` are target proportions by source; sources
    without one come last. By default they follow the tokens, so that all queues end together. Only
    the last window is not full. An empty table gives no pieces.
    """
    spark = encoded.sparkSession
    end = F.lit(int(end_id).to_bytes(4, "little"))
    queue = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.col("source").isNull()), F.lit(QUEUES)).cast("int")
    for number, name in enumerate(shares or {}):  # a queue of its own
        queue = F.when(F.col("source") == name, -1 - number).otherwise(queue)
    queued = queue_tokens(encoded.select("doc_id", queue.alias("queue"), F.concat("ids", end).alias("ids"))).withColumn("n", F.octet_length("ids") / 4)
    with small_batches(spark):
        queued.write.parquet(f"{path}/queues")
    queued = spark.read.parquet(f"{path}/queues")

    parts = queued.groupBy("part", "queue").agg(F.sum("n").cast("long").alias("n"))
    before = F.sum("n").over(Window.partitionBy("queue").orderBy("part")) - F.col("n")
    parts.select("part", "queue", "n", before.alias("base")).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")  # a table of its own, so that Spark knows its size

    lengths = {r.queue: r.n for r in parts.groupBy("queue").agg(F.sum("n").alias("n")).collect()}  # at most QUEUES rows
    numbers = {q: k for k, q in enumerate(sorted(lengths))}
    robin = RoundRobin(np.array([lengths[q] for q in numbers], np.int64), None if shares is None else np.array([[*shares.values()][-1 - q] if q < 0 else 0.0 for q in numbers]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in row_blocks(whole, "ids")):
            ids, offsets = text_buffer(batch.column("ids"))
            queues = np.array([numbers[q] for q in batch.column("queue").to_pylist()])
            doc, starts, lengths, places = robin.cut(queues, batch.column("first").to_numpy(), np.diff(offsets) // 4, window)
            at = offsets[doc] + 4 * starts
            pieces = [ids[a:b].tobytes() for a, b in zip(at.tolist(), (at + 4 * lengths).tolist())]
            columns = [pa.array(c, pa.int64()) for c in (starts, lengths, np.diff(offsets)[doc] // 4, places // window, places % window)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(doc)), *columns, pa.array(pieces, pa.binary())], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    placed = queued.join(parts.drop("n"), ["part", "queue"]).select("doc_id", "queue", (F.col("base") + F.col("before")).alias("first"), "ids")
    return placed.mapInArrow(frugal(cut), PIECES)


def packed_pieces(spark: SparkSession, documents: DataFrame, end_id: int = 1, tokenizer_dir: str | None = None) -> DataFrame:
    """Packs documents into windows of 2048 tokens, each text followed by ``end_id``."""
    encoded = encode_documents(documents.select("doc_id", "source", "text"), default_vocabulary(tokenizer_dir))
    return pack_documents(encoded, run_folder(spark, "packing"), end_id)


def packing_plan(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the packed windows, with the CRC-32 of its ids."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], sums], [*batch.schema.names[:6], "ids_crc32"])

    pieces = packed_pieces(spark, load_table(spark, base_dir, "documents"), tokenizer_dir=tokenizer_dir)
    return pieces.mapInArrow(digest, PIECES.replace("ids binary", "ids_crc32 long"))
