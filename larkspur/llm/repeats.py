"""Removing long passages that stand in a corpus more than once.

A string of 400 bytes counts as repeated when it also starts anywhere else. To find all of them:

1. Every such string has an anchor: the 32 bytes in it with the smallest hash. Equal strings have
   equal anchors, so the strings of a text that share an anchor form one segment, and only segments
   with equal anchors can hold equal strings. Hashes settle most: anchors that occur once, segments
   that are copies as a whole, and segments that differ close to the anchor on both sides.
2. The rest are indexed: a Burrows-Wheeler transform in runs of equal bytes, with the match length
   sampled at the ends of runs. Inside a run, each match is the one before it less a byte, so the
   samples give the longest match of every position in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import frugal, mix, prefix_hashes, return_memory, row_blocks, small_batches, span_hashes, text_buffer
from larkspur.session import load_table, run_folder

LENGTH = 400
ANCHOR = 32
#: Text bytes whose segments make up one task.
PART_BYTES = 8 << 20
#: Text bytes that are cut into segments at once.
CUT_BYTES = 1 << 19
#: Segments of one anchor that an index takes; the strings of more frequent anchors are counted by hash.
INDEXED = 6_000
#: Bytes of segments in one index; building it takes about sixty times as much memory.
INDEX_BYTES = 1 << 20

SEGMENT = np.dtype([("anchor", "u8"), ("content", "u8"), ("left", "u8"), ("right", "u8"), ("row", "i4"), ("start", "i4"), ("size", "i4")])
NO_ID = -(2**63)


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, from running minima forwards and backwards in blocks."""
    count = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[:count], ahead[width - 1 : width - 1 + count])


def segments(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR) -> np.ndarray:
    """A SEGMENT for every run of strings of ``length`` bytes with one anchor; rows never join."""
    if len(data) < length:
        return np.zeros(0, SEGMENT)
    running = prefix_hashes(data)
    at = np.arange(len(data) - anchor + 1)
    hashes = span_hashes(running, at, at + anchor)
    shift = np.uint64(int(len(data)).bit_length())  # hash and place in one number: ties go to the left
    least = sliding_least((hashes >> shift << shift) | at.astype(np.uint64), length - anchor + 1)
    place = (least & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)
    starts = np.arange(len(place))
    row = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + length <= offsets[row + 1]
    starts, place, row = starts[inside], place[inside], row[inside]
    if not len(starts):
        return np.zeros(0, SEGMENT)
    first = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]) | (row[1:] != row[:-1])])
    last = np.append(first[1:], len(starts)) - 1
    out = np.zeros(len(first), SEGMENT)
    start, end, p, row = starts[first], starts[last] + length, place[first], row[first]
    out["anchor"], out["content"] = hashes[p], span_hashes(running, start, end)
    near = (length - anchor) // 2  # bytes on one side of the anchor at least, in any of the strings
    for side, a, b in (("left", p - near, p + anchor), ("right", p, p + anchor + near)):
        whole = (a >= offsets[row]) & (b <= offsets[row + 1])
        out[side] = np.where(whole, span_hashes(running, np.where(whole, a, 0), np.where(whole, b, 0)), out["content"])
    out["row"], out["start"], out["size"] = row, start - offsets[row], end - start
    return out


def block_segments(block: pa.RecordBatch, length: int) -> np.ndarray:
    """Segments of a block of texts, found in small cuts: the work takes some hundred bytes per text byte."""
    found, first = [np.zeros(0, SEGMENT)], 0
    for cut in row_blocks(block, "text", CUT_BYTES):
        own = segments(*text_buffer(cut.column("text")), length)
        own["row"] += first
        first += cut.num_rows
        found.append(own)
    return np.concatenate(found)


def anchor_parts(anchors: np.ndarray, parts: int) -> np.ndarray:
    """The part of each anchor. An anchor is the smallest hash around, so most would fall into the first part unmixed."""
    return (((mix(anchors) >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def counts_of(values: np.ndarray) -> np.ndarray:
    """How often each value occurs in the array."""
    _, which, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[which]


def longest_matches(texts: list[bytes]) -> np.ndarray:
    """For every byte of the texts laid end to end: the longest string from there, within its text,
    that also starts anywhere else."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.repeat(np.cumsum(sizes).astype(np.int32), sizes)
    n = len(data)
    at = np.arange(n, dtype=np.int32)
    # Suffix order by doubling: ranks of the first 7 bytes, then of twice as many. A text's end ranks lowest.
    key = np.zeros(n, np.uint64)
    for k in range(7):
        key = (key << np.uint64(9)) | np.where(at + k < ends, data[np.minimum(at + k, n - 1)].astype(np.uint64) + np.uint64(1), np.uint64(0))
    known, rank, open_ = 7, np.zeros(n, np.int32), at  # open: suffixes that still share their rank
    while True:
        order = np.argsort(key)
        key, open_ = key[order], open_[order]
        first = np.r_[True, key[1:] != key[:-1]]
        group = np.r_[True, rank[open_][1:] != rank[open_][:-1]]
        place = np.arange(len(open_), dtype=np.int32)
        rank[open_] += np.maximum.accumulate(np.where(first, place, 0)) - np.maximum.accumulate(np.where(group, place, 0))
        open_ = open_[~(first & np.r_[first[1:], True])]
        if known >= sizes.max() or not len(open_):
            break
        after = np.where(open_ + known < ends[open_], rank[np.minimum(open_ + known, n - 1)] + 1, 0)
        key = (rank[open_].astype(np.uint64) << np.uint64(32)) | after.astype(np.uint64)
        known *= 2
    order = np.argsort((rank.astype(np.int64) << 32) | at)  # suffixes that are equal to their ends go by position
    # The transform's runs: neighbours in suffix order that follow the same byte. A text's first byte follows none.
    before = np.where(at == ends - np.repeat(sizes, sizes), -1 - at, np.r_[0, data[:-1]].astype(np.int64))[order]
    border = np.flatnonzero(before[1:] != before[:-1])
    a, b = order[border], order[border + 1]
    del key, rank, order, before
    running, match = prefix_hashes(data), np.zeros(len(a), np.int64)
    room = np.minimum(ends[a] - a, ends[b] - b)
    step = 1 << int(sizes.max()).bit_length()
    while step:
        longer = match + step
        fits = np.flatnonzero(longer <= room)
        same = span_hashes(running, a[fits], a[fits] + longer[fits]) == span_hashes(running, b[fits], b[fits] + longer[fits])
        match[fits[same]] = longer[fits[same]]
        step >>= 1
    reach = np.zeros(n, np.int64)
    np.maximum.at(reach, a, a + match)
    np.maximum.at(reach, b, b + match)
    return np.maximum(np.maximum.accumulate(reach) - at, 0)


def _spans(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> dict:
    return {"key": pa.array(keys.astype(np.int64)), "start": pa.array(starts.astype(np.int64)), "end": pa.array(ends.astype(np.int64))}


def sort_segments(texts: DataFrame, parts: int, length: int) -> DataFrame:
    """(key, id, anchor, start, end, kind) for segments that hold repeated strings.

    Kind 0: every string of the segment is repeated. Kind 1: to be compared, one row for all copies.
    Kind 2: the same, with an anchor too frequent for an index.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                found = block_segments(block, length)
                names = np.stack([block.column("key").to_numpy(), block.column("id").to_numpy()])
                to = anchor_parts(found["anchor"], parts)
                order = np.argsort(to, kind="stable")
                cuts = np.searchsorted(to[order], np.arange(parts + 1))
                full, packed, named = np.flatnonzero(np.diff(cuts)), [], []
                for p in full.tolist():
                    own = found[order[cuts[p] : cuts[p + 1]]]
                    rows, own["row"] = np.unique(own["row"], return_inverse=True)
                    packed.append(own.tobytes())
                    named.append(names[:, rows].tobytes())
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array(packed, pa.binary()), pa.array(named, pa.binary())], ["part", "segments", "names"])

    def settle(group: pa.Table) -> pa.Table:
        return_memory()
        every, names, base = [], [], 0
        for packed, name in zip(group.column("segments"), group.column("names")):
            own, name = np.frombuffer(packed.as_buffer(), SEGMENT).copy(), np.frombuffer(name.as_buffer(), np.int64).reshape(2, -1)
            own["row"] += base
            base += name.shape[1]
            every.append(own)
            names.append(name)
        every, (keys, ids) = np.concatenate(every), np.concatenate(names, axis=1)
        every = every[counts_of(every["anchor"]) > 1]
        copied = every[counts_of(every["content"]) > 1] if len(every) else every
        order = np.lexsort((every["start"], ids[every["row"]], every["content"]))
        one = every[order[np.r_[True, np.diff(every["content"][order]) != 0][: len(order)]]]
        near = one[(counts_of(one["left"]) > 1) | (counts_of(one["right"]) > 1)] if len(one) else one
        often = counts_of(near["anchor"]) > INDEXED if len(near) else np.zeros(0, bool)
        out = np.concatenate([copied, near])
        kind = np.concatenate([np.zeros(len(copied), np.int64), 1 + often.astype(np.int64)])
        return pa.table({**_spans(keys[out["row"]], out["start"], out["start"].astype(np.int64) + out["size"]), "id": pa.array(ids[out["row"]]), "anchor": pa.array(out["anchor"].view(np.int64) if out["anchor"].flags.c_contiguous else np.ascontiguousarray(out["anchor"]).view(np.int64)), "kind": pa.array(kind)})

    sent = texts.select("key", "id", "text").mapInArrow(frugal(cut), "part long, segments binary, names binary")
    return sent.groupBy("part").applyInArrow(settle, "key long, start long, end long, id long, anchor long, kind long")


def compare_segments(texts: DataFrame, near: DataFrame, length: int) -> DataFrame:
    """(key, start, end): repeated strings in segments of kind 1 and 2."""
    parts = max(8, (near.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0) // INDEX_BYTES)
    wanted = near.groupBy("key", "id").agg(F.collect_list(F.struct("anchor", "start", "end", "kind")).alias("wanted"))
    piece = F.explode("wanted").alias("w")
    cut = texts.withColumn("bytes", F.encode("text", "UTF-8")).join(wanted, ["key", "id"]).select("key", "bytes", piece)
    cut = cut.select("key", "w.*", F.substring("bytes", F.col("w.start").cast("int") + 1, (F.col("w.end") - F.col("w.start")).cast("int")).alias("content"))

    def index(group: pa.Table) -> pa.Table:
        return_memory()
        keys, starts = group.column("key").to_numpy(), group.column("start").to_numpy()
        _, first = np.unique(np.stack([keys, starts]), axis=1, return_index=True)  # rows that were repeated with their id
        contents = [group.column("content")[int(i)].as_py() for i in first]
        sizes = np.array([len(c) for c in contents])
        hit = np.flatnonzero(longest_matches(contents) >= length)
        text = np.searchsorted(np.cumsum(sizes), hit, side="right")
        begin = hit - (np.cumsum(sizes) - sizes)[text] + starts[first][text]
        head = np.flatnonzero(np.r_[True, (np.diff(hit) != 1) | (np.diff(text) != 0)][: len(hit)])
        tail = np.append(head[1:], len(hit)) - 1 if len(hit) else head
        return pa.table(_spans(keys[first][text[head]], begin[head], begin[tail] + length))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, start, content in zip(*(batch.column(c) for c in ("key", "start", "content"))):
                data = np.frombuffer(content.as_buffer(), np.uint8)
                at = np.arange(len(data) - length + 1)
                hashes = span_hashes(prefix_hashes(data), at, at + length).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(at), key.as_py())), pa.array(at + start.as_py())], ["hash", "key", "start"])

    indexed = cut.where("kind = 1").withColumn("part", F.pmod(F.xxhash64("anchor"), F.lit(parts))).groupBy("part").applyInArrow(index, "key long, start long, end long")
    counted = cut.where("kind = 2").select("key", "start", "content").mapInArrow(frugal(strings), "hash long, key long, start long").distinct()
    again = counted.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return indexed.unionByName(counted.join(again, "hash").select("key", "start", (F.col("start") + length).alias("end")))


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every byte in a string of ``length`` bytes that also starts elsewhere, in the same text too, is
    left out of ``kept``. Strings are judged on the input. A null text counts as empty. Equal texts
    share one outcome, so repeated and null ids do no harm. Other columns stay as they are, except
    former ones of these four names.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "repeats")
    documents = documents.drop("kept", "n_bytes", "n_removed", "n_spans")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.xxhash64(text, F.octet_length(text)).alias("key"), F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), text.alias("text"))
    parts = max(8, -(-(documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES))
    with small_batches(spark):
        sort_segments(texts, parts, length).write.parquet(f"{folder}/segments")
        found = spark.read.parquet(f"{folder}/segments")
        spans = found.where("kind = 0").select("key", "start", "end").unionByName(compare_segments(texts, found.where("kind > 0"), length)).distinct()
        spans.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")).write.parquet(f"{folder}/spans")
    marked = documents.withColumn("_key", F.xxhash64(text, F.octet_length(text))).join(spark.read.parquet(f"{folder}/spans").withColumnRenamed("key", "_key"), "_key", "left")
    merged = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("removed"), F.lit(0).cast("long").alias("spans"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("kept")),
        lambda done, span: F.struct(
            F.greatest(done.end, span.end).alias("end"),
            (done.removed + F.greatest(F.lit(0), span.end - F.greatest(done.end, span.start))).alias("removed"),
            (done.spans + F.when((span.start > done.end) | (done.spans == 0), 1).otherwise(0)).alias("spans"),
            F.when(span.start > done.end, F.concat(done.kept, F.array(F.struct(done.end.alias("start"), span.start.alias("end"))))).otherwise(done.kept).alias("kept"),
        ),
    )
    marked = marked.withColumn("_bytes", F.encode(text, "UTF-8")).withColumn("_merged", F.when(F.col("spans").isNotNull(), merged))
    size = F.octet_length("_bytes").cast("long")
    pieces = F.concat("_merged.kept", F.array(F.struct(F.col("_merged.end").alias("start"), size.alias("end"))))
    part = lambda p: F.substring(F.col("_bytes"), p.start.cast("int") + 1, (p.end - p.start).cast("int"))
    kept = F.when(F.col("_merged").isNull(), F.col("_bytes")).otherwise(F.aggregate(pieces, F.lit(b""), lambda done, p: F.concat(done, part(p))))
    zero = F.lit(0).cast("long")
    return marked.select(*(F.col(f"`{c}`") for c in documents.columns), kept.alias("kept"), size.alias("n_bytes"), F.coalesce("_merged.removed", zero).alias("n_removed"), F.coalesce("_merged.spans", zero).alias("n_spans"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    cleaned = remove_repeats(load_table(spark, base_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
