"""Text quality from a small convolutional network over bytes.

The network reads a text in overlapping chunks that cover all of it. In each chunk, every learned
filter keeps its strongest response to a few consecutive bytes. A text's features are the mean and
the maximum of these over its chunks; a logistic unit turns them into the probability of a good text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from larkspur.llm.arrays import frugal, row_blocks, text_buffer
from larkspur.session import load_table

CHUNK, OVERLAP = 512, 32
FILTERS, WIDTH = 12, 5
#: Labelled texts that the network learns from, and bytes of text they may hold together.
TRAIN_ROWS, TRAIN_BYTES = 4000, 24 << 20
STEPS, BATCH, RATE = 400, 32, 0.02
#: Texts scored below this are rejected.
ACCEPT = 0.3


def chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, padded with zeros, and each text's first chunk with the total."""
    lengths, step = np.diff(offsets), CHUNK - OVERLAP
    counts = np.maximum(1, -(-(lengths - OVERLAP) // step))
    first = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(lengths)), counts)
    starts = offsets[text] + (np.arange(first[-1]) - first[text]) * step
    at = starts[:, None] + np.arange(CHUNK)
    rows = np.concatenate([data, np.zeros(1, np.uint8)])[np.minimum(at, len(data))]
    rows[at >= offsets[text + 1][:, None]] = 0
    return rows, first


class ByteNetwork:
    """Filters as one table per tap: what each byte value adds to each filter's response."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        self.taps = (random.standard_normal((WIDTH, 256, FILTERS)) * 0.3).astype(np.float32)
        self.taps[:, 0] = 0  # padding
        self.weights = (random.standard_normal(2 * FILTERS) * 0.1).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def responses(self, rows: np.ndarray) -> np.ndarray:
        """(chunk, place, filter)"""
        places = CHUNK - WIDTH + 1
        total = self.taps[0][rows[:, :places]]
        for k in range(1, WIDTH):
            total += self.taps[k][rows[:, k : k + places]]
        return total

    def pool(self, rows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each chunk, a few chunks at a time."""
        return np.concatenate([np.tanh(self.responses(rows[i : i + 64]).max(axis=1)) for i in range(0, len(rows), 64)])

    def features(self, pooled: np.ndarray, first: np.ndarray) -> np.ndarray:
        counts = np.diff(first)[:, None]
        return np.hstack([np.add.reduceat(pooled, first[:-1]) / counts, np.maximum.reduceat(pooled, first[:-1])])

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of a good text for each text, empty ones included."""
        if len(offsets) < 2:
            return np.zeros(0)
        rows, first = chunks(data, offsets)
        return 1 / (1 + np.exp(-(self.features(self.pool(rows), first) @ self.weights + self.bias).astype(float)))

    def fit(self, data: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0) -> ByteNetwork:
        """Gradient steps with per-weight step sizes (Adam) over shuffled batches of texts."""
        random, state = np.random.default_rng(seed), {}
        all_rows, starts = chunks(data, offsets)
        order = np.concatenate([random.permutation(len(labels)) for _ in range(-(-STEPS * BATCH // len(labels)))])
        for step in range(1, STEPS + 1):
            texts = order[(step - 1) * BATCH : step * BATCH]
            counts = starts[texts + 1] - starts[texts]
            first = np.concatenate([[0], np.cumsum(counts)])
            text = np.repeat(np.arange(len(texts)), counts)
            rows = all_rows[starts[texts][text] + np.arange(first[-1]) - first[text]]
            best, peak = [], []
            for i in range(0, len(rows), 64):
                part = self.responses(rows[i : i + 64])
                best.append(part.argmax(axis=1))
                peak.append(np.take_along_axis(part, best[-1][:, None], axis=1)[:, 0])
            best, pooled = np.concatenate(best), np.tanh(np.concatenate(peak))
            features = self.features(pooled, first)
            error = (1 / (1 + np.exp(-(features @ self.weights + self.bias))) - labels[texts]) / len(texts)
            back = error[text, None] * (self.weights[:FILTERS] / counts[text, None] + self.weights[FILTERS:] * (pooled == features[text, FILTERS:]))
            back = (back * (1 - pooled**2)).astype(np.float32)
            taps = np.zeros_like(self.taps)
            for k in range(WIDTH):
                np.add.at(taps[k], (np.take_along_axis(rows, best + k, axis=1), np.arange(FILTERS)), back)
            taps[:, 0] = 0
            rate = RATE * (1 - step / STEPS)
            for name, slope in (("taps", taps), ("weights", features.T @ error + 1e-4 * self.weights), ("bias", error.sum(keepdims=True))):
                mean, square = state.get(name, (0, 0))
                mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
                state[name] = mean, square
                setattr(self, name, (getattr(self, name) - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)).astype(np.float32))
        return self


def held_out(doc_id: str = "doc_id"):
    """True for a fixed fifth of the ids, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_network(documents: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Learns from at most ``rows`` labelled texts outside the held-out fifth, chosen by hash of their id.

    Without any labelled text, the network stays untrained and accepts every text.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out()).select("doc_id", "quality")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality", F.octet_length("text").alias("bytes"), F.xxhash64("doc_id").alias("key"))
    table = texts.where(F.col("bytes") <= TRAIN_BYTES // rows * 20).orderBy("key", "text").toArrow()
    network = ByteNetwork()
    if not table.num_rows:
        network.weights[:] = 0
        return network
    data, offsets = text_buffer(table.column("text"))
    fits = int(np.searchsorted(offsets, TRAIN_BYTES, side="right")) - 1
    return network.fit(data[: offsets[fits]], offsets[: fits + 1], table.column("quality").to_numpy()[:fits].astype(np.float32))


def score_texts(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """The documents with ``quality_score`` in place of any such column; a null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(network)
    documents = documents.drop("quality_score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                scores = shared.value.score(*text_buffer(part.column("text")))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], [*part.schema.names, "quality_score"])

    return documents.mapInArrow(frugal(score), StructType([*documents.schema.fields, StructField("quality_score", DoubleType())]))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, with the fifth of the ids that the network has not learned from marked."""
    documents = load_table(spark, base_dir, "documents").select("doc_id", "text")
    network = fit_network(documents, load_table(spark, base_dir, "labels"))
    score = F.col("quality_score")
    return score_texts(documents, network).select("doc_id", held_out().alias("held_out"), score.alias("score"), (score >= ACCEPT).cast("int").alias("predicted"))
