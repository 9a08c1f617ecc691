"""Byte-level BPE: texts to token ids and back.

``split.piece_starts`` cuts a block of texts into pieces. The distinct pieces of a block get their
ids from a bounded cache or by merging; the ids are then laid out in text order by one gather.
Packed ids are little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from larkspur.llm.arrays import frugal, prefix_hashes, row_blocks, span_hashes, text_buffer
from larkspur.llm.split import piece_starts
from larkspur.session import load_table

#: Pieces whose ids a worker remembers (about 200 bytes each); a full cache starts afresh.
CACHED_PIECES = 1 << 19


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: the adjacent pair of lowest rank merges first, the leftmost of equals.

    A heap holds the pairs, so a piece of a million bytes takes n log n steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end = list(range(1, n + 1))  # end of the part that starts here; 0 when merged into another
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)

    def offer(i: int) -> None:
        if i >= 0 and end[i] < n and (rank := ranks.get(piece[i : end[end[i]]])) is not None:
            heapq.heappush(heap, (rank, i, end[end[i]]))

    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has merged since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
        offer(i)
        offer(before[i])
    out, i = [], 0
    while i < n:
        out.append(ranks[piece[i : end[i]]])
        i = end[i]
    return out


class PairMerger:
    """Merges many pieces at once: each step merges the best pair of every piece still open."""

    NONE = np.int32(2**31 - 1)
    WIDTHS = (8, 16, 32)  # pieces are padded to one of these; longer ones merge one by one

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = {(a << 32) | b: rank for token, rank in ranks.items() for k in range(1, len(token)) if (a := ranks.get(token[:k])) is not None and (b := ranks.get(token[k:])) is not None}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int32)
        self.bytes = self.lookup(np.repeat(self.single, 256), np.tile(self.single, 256))

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id (and rank) of each merged pair, or NONE."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], self.NONE)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of every piece."""
        out = [b""] * len(pieces)
        lengths = np.array([len(p) for p in pieces])
        shortest = 0
        for width in self.WIDTHS:
            rows = np.flatnonzero((lengths > shortest) & (lengths <= width))
            shortest = width
            if len(rows):
                self._merge_rows(rows, np.frombuffer(b"".join([pieces[r].ljust(width, b"\0") for r in rows.tolist()]), np.uint8).reshape(-1, width), lengths[rows], out)
        for row in np.flatnonzero(lengths > shortest).tolist():
            out[row] = np.array(merge_piece(pieces[row], self.ranks), "<u4").tobytes()
        return out

    def _merge_rows(self, rows: np.ndarray, data: np.ndarray, counts: np.ndarray, out: list[bytes]) -> None:
        ids = self.single[data]
        ranks = self.bytes[(data[:, :-1].astype(np.int32) << 8) | data[:, 1:]]
        ranks[np.arange(1, data.shape[1]) >= counts[:, None]] = self.NONE
        while len(rows):
            every = np.arange(len(rows))
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), self.NONE)
            done = np.flatnonzero(best == self.NONE)
            raw, first = ids[done].astype("<u4").tobytes(), 4 * ids.shape[1] * np.arange(len(done))
            for row, a, b in zip(rows[done].tolist(), first.tolist(), (first + 4 * counts[done]).tolist()):
                out[row] = raw[a:b]
            left = np.flatnonzero(best != self.NONE)
            rows, at, best, counts = rows[left], at[left], best[left], counts[left] - 1
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids[left], columns + (columns > at[:, None]), axis=1)
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks[left], columns + (columns >= at[:, None]), axis=1)
            ids[np.arange(len(rows)), at] = best
            for first in (at - 1, at):  # the two pairs that the new id is part of
                near = np.flatnonzero((first >= 0) & (first + 1 < counts))
                ranks[near, first[near]] = self.lookup(ids[near, first[near]], ids[near, first[near] + 1])
            over = np.flatnonzero(at + 1 >= counts)
            over = over[at[over] < ranks.shape[1]]
            ranks[over, at[over]] = self.NONE


class PieceEncoder:
    """Encodes blocks of texts and remembers the ids of pieces it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.merger = PairMerger(ranks)
        self.known: dict[bytes, bytes] = {}

    def pack(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of distinct pieces; only those not remembered are merged."""
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known, new = {}, pieces
        self.known.update(zip(new, self.merger.merge(new)))
        return [self.known[p] for p in pieces]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and the n + 1 places in them where the texts begin."""
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, "<u4"), np.zeros(len(offsets), np.int64)
        ends = np.append(starts[1:], len(data))
        _, first, which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        raw = data.tobytes()
        packed = self.pack([raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        places = np.concatenate([[0], np.cumsum(counts[which])])
        source = np.repeat((np.cumsum(counts) - counts)[which] - places[:-1], counts[which]) + np.arange(places[-1])
        return np.frombuffer(b"".join(packed), "<u4")[source], places[np.searchsorted(starts, offsets)]

    def encode_texts(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Packed ids of every text."""
        ids, places = self.encode(data, offsets)
        raw, cuts = ids.tobytes(), (4 * places).tolist()
        return [raw[a:b] for a, b in zip(cuts, cuts[1:])]


class Vocabulary:
    """Token ranks with an encoder and a decoder, each built once in a process.

    Broadcast one of these: a worker keeps it, and with it the remembered pieces, between tasks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """From a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def encoder(self) -> PieceEncoder:
        return PieceEncoder(self.ranks)

    @cached_property
    def decoder(self) -> Decoder:
        return Decoder(self.ranks)


class Decoder:
    """Turns ids back into bytes by gathering from one buffer that holds all tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes, and the offset of each id's bytes in them with the total at the end."""
        ends = np.cumsum(self.lengths[ids])
        offsets = np.concatenate([[0], ends])
        source = np.repeat(self.starts[ids] - offsets[:-1], self.lengths[ids]) + np.arange(offsets[-1])
        return self.data[source].tobytes(), offsets


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The documents with ``ids`` in place of ``text``: packed 32-bit token ids; a null text has none."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in documents.schema.fields if f.name != "text"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                ids = pa.array(shared.value.encoder.encode_texts(*text_buffer(part.column("text"))), pa.binary())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), ids], [*(f.name for f in kept), "ids"])

    return documents.mapInArrow(frugal(encode), StructType([*kept, StructField("ids", BinaryType())]))


def digest_round_trip(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): decodes the ids and digests both forms."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [ids.as_buffer() for ids in batch.column("ids")]
            texts = (shared.value.decoder.decode(np.frombuffer(ids, "<u4"))[0] for ids in packed)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([len(ids) // 4 for ids in packed], pa.int64()),
                    pa.array([hashlib.sha256(ids).hexdigest() for ids in packed], pa.string()),
                    pa.array([hashlib.sha256(text).hexdigest() for text in texts], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.select("doc_id", "ids").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """The 50k byte-level vocabulary in ``tokenizer_dir``, or else in the folder TOKENIZER_DIR."""
    return Vocabulary.read(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def encode_and_decode(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encodes every document, decodes the ids again and returns a digest of both per document."""
    vocabulary = default_vocabulary(tokenizer_dir)
    documents = load_table(spark, base_dir, "documents").select("doc_id", "text")
    return digest_round_trip(encode_documents(documents, vocabulary), vocabulary)
