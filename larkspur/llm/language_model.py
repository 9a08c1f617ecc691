"""A word-pair language model with Katz backoff, trained on and applied to a whole corpus.

Every word and every pair of words has a count of its own. Counts live in tables that are
partitioned by hash and stored in buckets, so only what looks them up is shuffled. Pairs stand with
their first word, so its total and backoff weight are found in the same partition. Only the pairs of
frequent first words, those that make up more than a fixed share of all tokens, are spread by their
own hash; there are so few such words that every task knows their weights. No partition gets a large
part of the corpus. Scoring sends each text's pairs to their partitions and brings back sums per
text; pairs that were never seen go on to the partition with the count of their second word.

The model: a seen pair has its Good-Turing discounted share of its first word's count. The rest of a
first word's probability goes to the words not seen after it, in proportion to their own frequency.
For every first word, the probabilities of all next words, of one unknown word and of the end of the
text sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.arrays import LOWER, mix, one_row, prefix_hashes, row_blocks, small_batches, span_hashes, text_buffer, word_spans
from larkspur.session import load_table, read_buckets, run_folder, short_lived_shuffles, write_and_read, write_buckets

#: Words with at least 1 / SHARE of all tokens are frequent; there cannot be more than SHARE of them.
SHARE = 60_000
#: Frequent words, the end and the start of a text have ids below this; hashes of words are not below it.
IDS = np.uint64(1 << 20)
#: Counts up to this are discounted.
DISCOUNTED = 5
#: Text bytes whose tokens make up one partition of a table.
PART_BYTES = 12 << 20
#: Texts are scored in so many rounds, one after the other, so that the pairs under way take less disk.
ROUNDS = 3

PACKED = "part long, keys binary, counts binary"
PAIRS = "part long, first binary, second binary, counts binary"
FIRSTS = "part long, first binary, totals binary, kept binary, below binary"
ASKED = "part long, block long, first binary, second binary, rows binary"


def held_out() -> Column:
    """True for the seventh of the ids that the model does not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def block_words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every word in a block of texts."""
    data, offsets = text_buffer(part.column("text"))
    data = LOWER[data]
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(prefix_hashes(data), starts, ends) | IDS, rows


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The table partition of each key: a range of its leading bits."""
    return (((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)


def first_parts(first: np.ndarray, parts: int) -> np.ndarray:
    """The partition with the totals of each first word."""
    return part_of(np.where(first < IDS, mix(first), first), parts)


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One hash for each pair of words."""
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def pair_parts(first: np.ndarray, keys: np.ndarray, parts: int) -> np.ndarray:
    """The partition of each pair: an even number by its first word, or an odd one by itself if that word is frequent."""
    return 2 * part_of(np.where(first < IDS, keys, first), parts) + (first < IDS)


def dealt(places: np.ndarray, order: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every partition that gets something, with the rows it gets; ``order`` sorts ``places``."""
    cuts = np.searchsorted(places[order], np.arange(parts + 1))
    for p in np.flatnonzero(np.diff(cuts)).tolist():
        yield p, order[cuts[p] : cuts[p + 1]]


def planes(words: np.ndarray) -> bytes:
    """All first bytes, then all second bytes and so on: the zeros of small ids compress well."""
    return words.view(np.uint8).reshape(-1, 8).T.tobytes()


def from_planes(cell: pa.Scalar) -> np.ndarray:
    return np.frombuffer(cell.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def joined(column: pa.ChunkedArray, dtype: type | None = None) -> np.ndarray:
    """The arrays in all cells of a column, one after the other; words without ``dtype``."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) if dtype else from_planes(x) for x in column])


def starts_of(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])


def count_words(texts: DataFrame, parts: int, path: str) -> DataFrame:
    """Writes and returns (part, keys, counts): how often each word occurs, one row per partition.

    Blocks of texts send each word once, with its count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                keys, counts = np.unique(block_words(block)[0], return_counts=True)
                for p, own in dealt(part_of(keys, parts), np.arange(len(keys)), parts):
                    yield one_row(part=p, keys=keys[own].tobytes(), counts=counts[own].astype(np.uint32).tobytes())

    def add(group: pa.Table) -> pa.Table:
        keys, counts = joined(group.column("keys"), np.uint64), joined(group.column("counts"), np.uint32)
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order].astype(np.int64)
        first = starts_of(keys)
        return pa.Table.from_batches([one_row(part=group.column("part")[0].as_py(), keys=keys[first].tobytes(), counts=np.add.reduceat(counts, first).tobytes())])

    return write_buckets(texts.select("text").mapInArrow(count, PACKED).groupBy("part").applyInArrow(add, PACKED), path, PACKED, "part", parts)


def count_pairs(texts: DataFrame, model: Model, parts: int, path: str) -> DataFrame:
    """Writes and returns (part, first, second, counts): how often each pair occurs, by first word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                first, second, _ = model.word_pairs(*block_words(block), block.num_rows)
                keys, at, counts = np.unique(pair_keys(first, second), return_index=True, return_counts=True)
                first, second = first[at], second[at]
                places = pair_parts(first, keys, parts)
                for p, own in dealt(places, np.lexsort((second, first, places)), 2 * parts):
                    yield pa.RecordBatch.from_pydict({"part": [p], "first": [planes(first[own])], "second": [planes(second[own])], "counts": [counts[own].astype(np.uint32).tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        first, second, counts = joined(group.column("first")), joined(group.column("second")), joined(group.column("counts"), np.uint32)
        order = np.lexsort((second, first))
        first, second, counts = first[order], second[order], counts[order].astype(np.int64)
        own = np.union1d(starts_of(first), starts_of(second))
        return pa.table({"part": group.column("part")[:1], "first": [planes(first[own])], "second": [planes(second[own])], "counts": [np.add.reduceat(counts, own).tobytes()]})

    return write_buckets(texts.select("text").mapInArrow(count, PAIRS).groupBy("part").applyInArrow(add, PAIRS), path, PAIRS, "part", parts)


def table_rows(table: DataFrame, least: float = 0) -> DataFrame:
    """(key, n): the words of a packed table with a count of at least ``least``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in zip(batch.column("keys"), batch.column("counts")):
                keys, counts = np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64)
                own = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(keys[own]), pa.array(counts[own])], ["key", "n"])

    return table.select("keys", "counts").mapInArrow(unpack, "key long, n long")


def collected(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and counts of a small table, in key order."""
    table = rows.toArrow()
    keys, counts = table.column("key").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(keys)
    return keys[order], counts[order]


def find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Place of each key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[at] == keys, at, -1)


def discounts(ones: list[float]) -> np.ndarray:
    """Katz's factors for counts 0 to DISCOUNTED + 1 from how many pairs have each count.

    Where a corpus is too small for a factor between 0 and 1, half a count is taken off instead.
    """
    n, k = np.array(ones, float), DISCOUNTED
    out = np.ones(k + 2)
    for r in range(1, k + 1):
        common = (k + 1) * n[k + 1] / n[1] if n[1] else 1
        good = (r + 1) * n[r + 1] / n[r] / r if n[r] else 0
        factor = (good - common) / (1 - common) if common < 1 else 0
        out[r] = factor if 0 < factor < 1 else 1 - 0.5 / r
    return out


@dataclass
class Model:
    """What every task knows: totals, discounts, and the weights of frequent words and pairs."""

    tokens: int
    types: int
    texts: int
    words: np.ndarray  # hashes of frequent words; their ids are their places, then come the end and the start
    counts: np.ndarray  # of frequent words and the end
    factors: np.ndarray | None = None
    totals: np.ndarray | None = None  # log10, by id of the first word
    backoff: np.ndarray | None = None  # log10, by id of the first word
    pairs: np.ndarray | None = None
    pair_logs: np.ndarray | None = None

    @property
    def size(self) -> int:
        """What the counts of all words, each with one added, and of one unknown word sum to."""
        return self.tokens + self.types + 1

    def word_pairs(self, hashes: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, second word and row of all pairs, from the start to the end of each text."""
        ids = find(self.words, hashes)
        ends = np.searchsorted(rows, np.arange(n_rows), side="right")
        second = np.insert(np.where(ids < 0, hashes, ids.astype(np.uint64)), ends, np.uint64(len(self.words)))
        rows = np.insert(rows, ends, np.arange(n_rows))
        first = np.roll(second, 1)
        first[starts_of(rows)] = len(self.words) + 1
        return first, second, rows

    def weights(self, totals: np.ndarray, kept: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 of the total and of the backoff weight of first words.

        ``kept`` is what discounts leave of the total, ``below`` the counts, each with one added, of
        the words seen next.
        """
        total = totals + (kept > totals - 1e-9)  # without a discount, one count is left for unseen words
        return np.log10(total), np.log10((1 - kept / total) * self.size / (self.size - below))

    def seen(self, counts: np.ndarray) -> np.ndarray:
        """log10 of discounted counts of pairs."""
        return np.log10(self.factors[np.minimum(counts, DISCOUNTED + 1)] * counts)


def first_words(pairs: DataFrame, words: DataFrame, model: Model, parts: int, path: str) -> DataFrame:
    """Writes and returns (part, first, totals, kept, below): what ``Model.weights`` needs, by first word.

    ``part`` is that of the word's pairs, unless the word is frequent.
    """
    common = model.counts + 1

    def sums(first: np.ndarray, totals: np.ndarray, kept: np.ndarray, below: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Sums by first word, whose equals stand together, for the partitions of these words."""
        at = starts_of(first)
        if len(at):
            first, totals, kept, below = first[at], *(np.add.reduceat(x, at) for x in (totals, kept, below))
            places = first_parts(first, parts)
            for p, own in dealt(places, np.argsort(places, kind="stable"), parts):
                yield pa.RecordBatch.from_pydict({"part": [p], "first": [planes(first[own])], "totals": [totals[own].tobytes()], "kept": [kept[own].tobytes()], "below": [below[own].tobytes()]})

    def own_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, n in zip(*(batch.column(c) for c in ("first", "second", "counts"))):
                first, second, n = from_planes(first), from_planes(second), np.frombuffer(n.as_buffer(), np.int64)
                known = second < IDS
                yield from sums(first, n, model.factors[np.minimum(n, DISCOUNTED + 1)] * n, np.where(known, common[np.where(known, second, 0).astype(np.int64)], 0))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second in zip(batch.column("first"), batch.column("second")):
                first, second = from_planes(first), from_planes(second)
                first, second = first[second >= IDS], second[second >= IDS]
                places = part_of(second, parts)
                for p, own in dealt(places, np.argsort(places, kind="stable"), parts):
                    yield pa.RecordBatch.from_pydict({"part": [p], "first": [planes(first[own])], "second": [planes(second[own])]})

    def answer(asked: pa.Table, table: pa.Table) -> pa.Table:
        if not asked.num_rows:
            return pa.schema([("part", pa.int64()), *((c, pa.binary()) for c in ("first", "totals", "kept", "below"))]).empty_table()
        first, second = joined(asked.column("first")), joined(asked.column("second"))
        order = np.argsort(first)
        below = joined(table.column("counts"), np.int64)[find(joined(table.column("keys"), np.uint64), second[order])] + 1
        return pa.Table.from_batches(sums(first[order], np.zeros(len(first), np.int64), np.zeros(len(first)), below))

    def add(group: pa.Table) -> pa.Table:
        first = joined(group.column("first"))
        order = np.argsort(first)
        columns = (joined(group.column(c), t)[order] for c, t in (("totals", np.int64), ("kept", float), ("below", np.int64)))
        return pa.Table.from_batches(sums(first[order], *columns))

    asked = pairs.select("first", "second").mapInArrow(ask, "part long, first binary, second binary")
    answers = asked.groupBy("part").cogroup(words.groupBy("part")).applyInArrow(answer, FIRSTS)
    firsts = pairs.select("first", "second", "counts").mapInArrow(own_sums, FIRSTS).unionByName(answers).groupBy("part").applyInArrow(add, FIRSTS)
    return write_buckets(firsts.withColumn("part", F.col("part") * 2), path, FIRSTS, "part", parts)


def train(texts: DataFrame, path: str, parts: int) -> Model:
    """Counts words and pairs of all ``texts`` into tables below ``path`` and fits the model's weights."""
    words = count_words(texts, parts, f"{path}/words")
    documents = texts.count()
    spoken, types = table_rows(words).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    tokens = spoken + documents
    least = max(1, tokens / SHARE)
    names, counts = collected(table_rows(words, least))
    model = Model(tokens, types + (documents > 0), documents, names, np.array([*counts, documents], np.int64))
    pairs = count_pairs(texts, model, parts, f"{path}/pairs")

    def by_count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in batch.column("counts"):
                numbers = np.bincount(np.minimum(np.frombuffer(n.as_buffer(), np.int64), DISCOUNTED + 2))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(numbers))), pa.array(numbers)], ["n", "pairs"])

    numbers = dict(pairs.select("counts").mapInArrow(by_count, "n long, pairs long").groupBy("n").sum("pairs").collect())
    model.factors = discounts([numbers.get(r, 0) for r in range(DISCOUNTED + 2)])

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, *sums in zip(*(batch.column(c) for c in ("first", "totals", "kept", "below"))):
                first = from_planes(first)
                own = first < IDS
                totals, backoff = (x[own] for x in model.weights(*(np.frombuffer(x.as_buffer(), t) for x, t in zip(sums, (np.int64, float, np.int64)))))
                yield pa.RecordBatch.from_arrays([pa.array(first[own].astype(np.int64)), pa.array(totals), pa.array(backoff)], ["first", "total", "backoff"])

    def frequent_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, second, n in zip(*(batch.column(c) for c in ("first", "second", "counts"))):
                n = np.frombuffer(n.as_buffer(), np.int64)
                own = n >= least
                first, second = from_planes(first)[own], from_planes(second)[own]
                yield pa.RecordBatch.from_arrays([pa.array(pair_keys(first, second).view(np.int64)), pa.array(model.seen(n[own]) - model.totals[first.astype(np.int64)])], ["key", "n"])

    weights = first_words(pairs, words, model, parts, f"{path}/firsts").select("first", "totals", "kept", "below").mapInArrow(frequent, "first long, total double, backoff double").toArrow()
    model.totals, model.backoff = np.zeros(len(names) + 2), np.zeros(len(names) + 2)
    first = weights.column("first").to_numpy()
    model.totals[first], model.backoff[first] = weights.column("total").to_numpy(), weights.column("backoff").to_numpy()
    model.pairs, model.pair_logs = collected(pairs.select("first", "second", "counts").mapInArrow(frequent_pairs, "key long, n double"))
    return model


def score(documents: DataFrame, model: Model, path: str, parts: int) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every row, by the tables below ``path``."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, number = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            for block in row_blocks(batch, "text"):
                n = block.num_rows
                first, second, rows = m.word_pairs(*block_words(block), n)
                known = second < IDS
                base = np.bincount(rows[known], np.log10(m.counts[second[known].astype(np.int64)] + 1.0), n)
                keys = pair_keys(first, second)
                place = find(m.pairs, keys)
                hot = place >= 0
                own = np.bincount(rows[hot], m.pair_logs[place[hot]], n)
                ids = block.column("doc_id").cast(pa.int64()).fill_null(0).to_numpy()
                nulls = block.column("doc_id").is_null().to_numpy(zero_copy_only=False)
                table = np.stack([np.bincount(rows, minlength=n), np.bincount(rows[known], minlength=n) - (m.texts == 0), base, own]).astype(float)
                yield message(-1 - number % parts, number, ids.tobytes() + nulls.tobytes(), b"", table.tobytes())
                first, second, rows = first[~hot], second[~hot], rows[~hot].astype(np.int32)
                places = pair_parts(first, keys[~hot], parts)
                order = np.argsort(places * 2 + (second < IDS), kind="stable")  # like with like compresses
                for p, chosen in dealt(places, order, 2 * parts):
                    yield message(p, number, planes(first[chosen]), planes(second[chosen]), rows[chosen].tobytes())
                number += 1

    def message(part: int, block: int, first: bytes, second: bytes, rows: bytes) -> pa.RecordBatch:
        return one_row(part=part, block=block, first=first, second=second, rows=rows)

    def sums(part: int, block: int, rows: np.ndarray, *values: np.ndarray) -> pa.RecordBatch:
        """Known words, base score and score to add to the rows of a block."""
        own, at = np.unique(rows, return_inverse=True)
        return message(-1 - part, block, b"", own.tobytes(), np.stack([np.bincount(at, v, len(own)) for v in values]).tobytes())

    def look_up(asked: pa.Table, tables: pa.Table) -> pa.Table:
        if not asked.num_rows or asked.column("part")[0].as_py() < 0:
            return asked
        m, part = shared.value, asked.column("part")[0].as_py()
        keys, counts, firsts, totals, backoff = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0)
        if tables.num_rows:
            cell = lambda name, dtype: np.frombuffer(tables.column(name)[0].as_buffer(), dtype)
            keys = pair_keys(from_planes(tables.column("first")[0]), from_planes(tables.column("second")[0]))
            order = np.argsort(keys)
            keys, counts = keys[order], cell("counts", np.int64)[order]
            if tables.column("word")[0].is_valid:
                firsts, totals = from_planes(tables.column("word")[0]), cell("totals", np.int64)
                total_logs, backoff = m.weights(totals, cell("kept", float), cell("below", np.int64))
        # A first word that was never seen has no total and leaves all to the second.
        counts, totals, backoff = np.append(counts, 0), np.append(totals, 0), np.append(backoff, 0)
        total_logs = np.append(total_logs, 0) if len(firsts) else np.zeros(1)
        out, unseen = [], []
        for block, first, second, rows in zip(*(asked.column(c) for c in ("block", "first", "second", "rows"))):
            block, first, second, rows = block.as_py(), from_planes(first), from_planes(second), np.frombuffer(rows.as_buffer(), np.int32)
            frequent, at = first < IDS, find(firsts, first)
            ids = np.where(frequent, first, 0).astype(np.int64)
            n = counts[find(keys, pair_keys(first, second))]
            seen, known = n > 0, second < IDS
            logs = np.where(frequent, m.backoff[ids], backoff[at])
            logs[seen] = m.seen(n[seen]) - np.where(frequent, m.totals[ids], total_logs[at])[seen]
            alone = ~seen & known
            logs[alone] += np.log10((m.counts[second[alone].astype(np.int64)] + 1) / m.size)
            own = np.where(frequent, 0, totals[at])
            out.append(sums(part, block, rows, own > 0, np.log10(own + 1.0), logs))
            left = np.flatnonzero(~seen & ~known)
            unseen.append((np.full(len(left), block), second[left], rows[left]))
        # All blocks together: one message for each partition, not one for each block and partition.
        blocks, second, rows = (np.concatenate(x) for x in zip(*unseen))
        places = part_of(second, parts)
        for p, chosen in dealt(places, np.argsort(places, kind="stable"), parts):
            out.append(message(p, 0, planes(blocks[chosen]), planes(second[chosen]), rows[chosen].tobytes()))
        return pa.Table.from_batches(out)

    def look_up_alone(asked: pa.Table, table: pa.Table) -> pa.Table:
        if not asked.num_rows or asked.column("part")[0].as_py() < 0:
            return asked
        m, part = shared.value, asked.column("part")[0].as_py()
        names = joined(table.column("keys"), np.uint64) if table.num_rows else np.zeros(0, np.uint64)
        counts = np.append(joined(table.column("counts"), np.int64) if table.num_rows else np.zeros(0, np.int64), 0)
        blocks, rows = joined(asked.column("first")).view(np.int64), joined(asked.column("rows"), np.int32)
        logs = np.log10((counts[find(names, joined(asked.column("second")))] + 1) / m.size)
        order = np.argsort(blocks, kind="stable")
        own = np.split(order, starts_of(blocks[order])[1:])
        return pa.Table.from_batches([sums(part, int(blocks[k[0]]), rows[k], 0 * logs[k], 0 * logs[k], logs[k]) for k in own])

    def gather(group: pa.Table) -> pa.Table:
        heads = [k.as_buffer() for k in group.column("first")]
        head = next(i for i, k in enumerate(heads) if len(k))
        sizes, known, base, own = np.frombuffer(group.column("rows")[head].as_buffer()).reshape(4, -1).copy()
        for i, (rows, cell) in enumerate(zip(group.column("second"), group.column("rows"))):
            if i != head:
                at = np.frombuffer(rows.as_buffer(), np.int32)
                for total, more in zip((known, base, own), np.frombuffer(cell.as_buffer()).reshape(3, -1)):
                    total[at] += more
        ids = np.frombuffer(heads[head], np.int64, len(sizes))
        nulls = np.frombuffer(heads[head], bool, len(sizes), 8 * len(sizes))
        columns = (sizes.astype(np.int64), known.astype(np.int64), base - sizes * np.log10(shared.value.size), own)
        return pa.table({"doc_id": pa.array(ids, mask=nulls), **dict(zip(("n_tokens", "n_known", "base_score", "score"), columns))})

    read = lambda name, schema: read_buckets(spark, f"{path}/{name}", schema, "part", parts)
    tables = read("pairs", PAIRS).join(read("firsts", FIRSTS).withColumnRenamed("first", "word"), "part", "left")
    asked = documents.select("doc_id", "text").mapInArrow(send, ASKED)
    answered = asked.groupBy("part").cogroup(tables.groupBy("part")).applyInArrow(look_up, ASKED)
    answered = answered.groupBy("part").cogroup(read("words", PACKED).groupBy("part")).applyInArrow(look_up_alone, ASKED)
    return answered.groupBy("block").applyInArrow(gather, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def corpus_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word and pair model scores of every document, learned from six sevenths of them.

    A null text is empty: it has an end only. Rows with a null doc_id are scored and not learned from.
    """
    documents, path = load_table(spark, base_dir, "documents").select("doc_id", "text"), run_folder(spark, "language_model")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(8, -(-size // PART_BYTES))
    with small_batches(spark), short_lived_shuffles(spark):
        model = train(documents.where(~held_out()), path, parts)
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
        rounds = [write_and_read(score(documents.where(turn == r), model, path, parts), f"{path}/scores/{r}") for r in range(ROUNDS)]
    scored = reduce(DataFrame.unionByName, rounds)
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(True)).alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
