"""Nearest neighbours by largest inner product, found through one-bit codes.

A vector's difference from its block's mean is rotated at random and kept as the signs of its
components. From these bits and two correction scalars, inner products with a rotated query are
estimated without bias. In each block, the vectors with the best estimates are compared exactly;
then only those whose estimate, with its error bound on top, reaches the last of the best ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larkspur.session import load_table, run_folder, write_and_read

#: Width of the error bound in standard deviations of the estimate. In blocks, the last of the best is
#: worse than among all vectors, so this finds 96 % of the neighbours or more, with a tenth compared.
BOUND = 0.8
NEIGHBOURS = 20
BLOCK_ROWS = 16384
QUERY_ROWS = 128


@cache
def rotation(width: int) -> np.ndarray:
    """A fixed random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(width).standard_normal((width, width)))
    return q * np.sign(np.diag(r))


def usable(vector: Column) -> Column:
    """True for a vector that is not null or zero and has only finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrices(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of equal width, about ``rows`` at once."""
    held: dict[int, list] = {}

    def full() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for parts in held.values():
            yield tuple(np.concatenate(x) for x in zip(*parts))
        held.clear()

    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            ids, vectors = part.column(0).to_numpy(), part.column(1)
            widths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
            places = np.cumsum(widths) - widths
            for width in np.unique(widths).tolist():
                own = widths == width
                held.setdefault(width, []).append((ids[own], values[places[own][:, None] + np.arange(width)].astype(np.float64)))
            if sum(len(i) for parts in held.values() for i, _ in parts) >= rows:
                yield from full()
    yield from full()


def index_vectors(vectors: DataFrame) -> DataFrame:
    """One row per block: ids, vectors, mean, sign bits and the two correction scalars of each vector.

    ``vectors`` has vec_id and ``embedding`` with usable vectors only.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches, BLOCK_ROWS):
            mean = rows.mean(axis=0)
            turned = (rows - mean) @ rotation(rows.shape[1])
            length = np.linalg.norm(turned, axis=1)
            kept = np.abs(turned).sum(axis=1) / np.sqrt(rows.shape[1]) / np.where(length > 0, length, 1)  # cosine of code and vector
            columns = (ids, rows, mean, np.packbits(turned > 0, axis=1), length, kept)
            yield pa.RecordBatch.from_arrays([pa.array([rows.shape[1]], pa.int32()), *(pa.array([np.ascontiguousarray(c).tobytes()], pa.binary()) for c in columns)], ["width", "ids", "rows", "mean", "bits", "length", "kept"])

    return vectors.select("vec_id", "embedding").mapInArrow(build, "width int, ids binary, rows binary, mean binary, bits binary, length binary, kept binary")


def query_blocks(queries: DataFrame) -> DataFrame:
    """One row per block of queries: width, ids and vectors."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, rows in _matrices(batches, BLOCK_ROWS):
            yield pa.RecordBatch.from_arrays([pa.array([rows.shape[1]], pa.int32()), pa.array([ids.tobytes()], pa.binary()), pa.array([rows.tobytes()], pa.binary())], ["query_width", "query_ids", "queries"])

    return queries.select("vec_id", "embedding").mapInArrow(build, "query_width int, query_ids binary, queries binary")


def search_block(block: dict, query_ids: np.ndarray, queries: np.ndarray, k: int, bound: float = BOUND) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query id, vector id and exact inner product of each query's k best rows in one block."""
    width = queries.shape[1]
    ids, rows = np.frombuffer(block["ids"], np.int64), np.frombuffer(block["rows"]).reshape(-1, width)
    bits = np.unpackbits(np.frombuffer(block["bits"], np.uint8).reshape(len(ids), -1), axis=1, count=width)
    length, kept = np.frombuffer(block["length"]), np.maximum(np.frombuffer(block["kept"]), 1e-9)
    codes = ((bits * 2.0 - 1) * (length / kept / np.sqrt(width))[:, None]).astype(np.float32)
    slack = (length * np.sqrt(np.maximum(0, 1 - kept**2)) / kept * bound / np.sqrt(max(width - 1, 1)) + 1e-5 * length).astype(np.float32)
    mean, found = np.frombuffer(block["mean"]), []
    for start in range(0, len(queries), QUERY_ROWS):
        own, part = query_ids[start : start + QUERY_ROWS], queries[start : start + QUERY_ROWS]
        size = np.linalg.norm(part, axis=1).astype(np.float32)[:, None]
        estimate = (part @ rotation(width)).astype(np.float32) @ codes.T + (part @ mean).astype(np.float32)[:, None]
        estimate[own[:, None] == ids] = -np.inf
        first = min(2 * k, len(ids))
        likely = np.argpartition(estimate, -first, axis=1)[:, -first:]
        known = np.where(np.take_along_axis(estimate, likely, axis=1) > -np.inf, np.einsum("ij,ikj->ik", part, rows[likely]), -np.inf)
        least = np.sort(known, axis=1)[:, -k] if first >= k else np.full(len(own), -np.inf)
        near = estimate + size * slack >= least[:, None]
        np.put_along_axis(near, likely, known > -np.inf, axis=1)
        q, v = np.nonzero(near & (estimate > -np.inf))
        exact = np.concatenate([np.einsum("ij,ij->i", part[q[i : i + 65536]], rows[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        found.append((own[q[best]], ids[v[best]], exact[best]))
    return tuple(np.concatenate(x) for x in zip(*found))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k vectors of largest inner product, its own id
    left out, ties to the smaller id.

    Both tables have vec_id and embedding. Unusable vectors take no part, and vectors meet only
    those of their own width. Repeated rows are found once each; a repeated query counts once.
    Every block of queries is sent to every block of codes, so no task holds more than one of each.
    """
    good = lambda t: t.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    asked = good(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = np.frombuffer(row["query_ids"], np.int64)
                found = search_block(row, ids, np.frombuffer(row["queries"]).reshape(len(ids), -1), k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    path = run_folder(vectors.sparkSession, "vectors")
    blocks = write_and_read(index_vectors(good(vectors)).withColumn("block", F.monotonically_increasing_id()), f"{path}/blocks")
    tasks = max(1, blocks.count())  # a fixed number, as adaptive execution would put small blocks into one task
    sent = query_blocks(asked).join(F.broadcast(blocks.select("block", F.col("width").alias("query_width"))), "query_width")  # one row per block
    met = blocks.repartition(tasks, "block").join(sent.repartition(tasks, "block"), "block")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str, every: int = 20) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by ``every``, among all others."""
    vectors = load_table(spark, base_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>"))
    return nearest(vectors, vectors.where(F.col("vec_id") % every == 0))
