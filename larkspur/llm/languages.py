"""The languages of a text, and how much of it each makes up.

Each language is a chain over bytes, learned from labelled texts: how likely a byte is after the
three before it in its word, smoothed with shorter contexts. A text is taken for a mixture, each of
its words being drawn from one language. Expectation-maximisation finds the shares that make the
text most likely. Then languages go, the one with the smallest share first, as long as the text's
log-likelihood falls by less than what a language has to be worth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larkspur.llm.arrays import BLOCK_BYTES, LOWER, mix, prefix_hashes, row_blocks, span_hashes, text_buffer, word_spans
from larkspur.session import load_table

#: Longest run of bytes that is counted, and what a shorter one weighs against it.
ORDER, SMOOTHING = 4, 5.0
#: Languages with at least 1 / MOST of the labelled texts are learned, so there are MOST at most.
MOST = 4096
#: Counters of all languages together, and of one at most.
CELLS, SLOTS = 1 << 24, 1 << 18
#: How many times likelier one language can make a word than another, as a natural logarithm.
#: So no single name or typing error decides.
REACH = 8.0
#: A language must raise a text's log-likelihood by this times the logarithm of its words.
WORTH = 4.0
ROUNDS = 12
UNKNOWN = "und"

#: Bytes between words: ASCII without letters.
_BETWEEN = np.arange(256) < 128
_BETWEEN[[*range(65, 91), *range(97, 123)]] = False

COUNTS = "lang int, part int, counts binary"
PART = 1 << 14
FOUND = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


def held_out() -> Column:
    """True for a quarter of the ids, which the model does not learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def counters(runs: np.ndarray, length: int, slots: int) -> np.ndarray:
    """The counter of each run of ``length`` bytes, given as a number."""
    return (mix(runs.astype(np.uint64) + (np.uint64(length) << np.uint64(40))) & np.uint64(slots - 1)).astype(np.int64)


class Words:
    """The different words of a block of texts, end to end with a blank before and after each."""

    def __init__(self, block: pa.RecordBatch):
        data, offsets = text_buffer(block.column("text"))
        data = LOWER[data]
        starts, ends, self.rows = word_spans(data, offsets, _BETWEEN)
        _, first, self.which = np.unique(span_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
        starts, self.sizes = starts[first], ends[first] - starts[first] + 1  # with the blank after the word
        self.blanks = np.concatenate([[0], np.cumsum(self.sizes)]).astype(np.int64)
        self.text = np.full(self.blanks[-1] + 1, 32, np.uint8)
        inside = np.ones(len(self.text), bool)
        inside[self.blanks] = False
        self.text[inside] = data[np.repeat(starts - self.blanks[:-1] - 1, self.sizes - 1) + np.flatnonzero(inside)]

    def runs(self, slots: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each length up to ``ORDER``: the counter of the run that ends at each byte, and whether
        there is one. No run begins before the blank in front of its word."""
        at = np.arange(len(self.text))
        room = at - self.blanks[np.searchsorted(self.blanks, at) - 1] + 1
        room[0] = 1
        code = np.zeros(len(at), np.uint64)
        for length in range(1, ORDER + 1):
            code[length - 1 :] |= self.text[: len(at) - length + 1].astype(np.uint64) << np.uint64(8 * (length - 1))
            yield counters(code, length, slots), room >= length


@dataclass
class LanguageModel:
    """What each language's runs of bytes were counted as, and how many bytes it learned from."""

    names: list[str]
    counts: np.ndarray
    sizes: np.ndarray

    def chances(self, words: Words) -> np.ndarray:
        """(word, language): how likely each word is, against the language that makes it likeliest."""
        logs = np.zeros((len(words.sizes), len(self.names)))
        runs = list(words.runs(self.counts.shape[1]))
        for language, (counts, size) in enumerate(zip(self.counts, self.sizes)):
            chance, before = np.full(len(words.text) - 1, 1 / 256), size
            for counter, there in runs:
                longer = (counts[counter[1:]] + SMOOTHING * chance) / (before + SMOOTHING)
                chance = np.where(there[1:], np.minimum(longer, 1), chance)
                before = counts[counter[:-1]]
            logs[:, language] = np.add.reduceat(np.log(chance), words.blanks[:-1])
        return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -REACH))


def shares(chances: np.ndarray, times: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, language) shares that make each text likeliest, and its log-likelihood then.

    Each row of ``chances`` stands for a word that occurs ``times`` in its text; texts are in order.
    """
    first = np.searchsorted(text, np.arange(len(allowed)))
    share = allowed / allowed.sum(axis=1, keepdims=True)
    total = np.add.reduceat(times, first)[:, None]
    for _ in range(ROUNDS):
        joint = chances * share[text]
        share = np.add.reduceat(joint * (times / joint.sum(axis=1))[:, None], first) / total
    return share, np.add.reduceat(times * np.log((chances * share[text]).sum(axis=1)), first)


def mixtures(chances: np.ndarray, times: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """(text, language) shares, zero for the languages that a text is not worth."""
    words = np.bincount(text, times, n_texts)

    def some(texts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        own = np.isin(text, texts)
        return shares(chances[own], times[own], np.searchsorted(texts, text[own]), allowed)

    share, fit = shares(chances, times, text, np.ones((n_texts, chances.shape[1]), bool))
    allowed = (share * words[:, None] >= 1) | (share == share.max(axis=1, keepdims=True))
    share = np.where(allowed.sum(axis=1, keepdims=True) > 1, share, allowed)
    open_ = np.flatnonzero(allowed.sum(axis=1) > 1)
    if len(open_):
        share[open_], fit[open_] = some(open_, allowed[open_])
    while len(open_):
        fewer = allowed[open_]
        fewer[np.arange(len(open_)), np.where(fewer, share[open_], 2).argmin(axis=1)] = False
        less, lower = some(open_, fewer)
        drop = fit[open_] - lower < WORTH * np.log(words[open_] + 1)
        open_, fewer, less, lower = open_[drop], fewer[drop], less[drop], lower[drop]
        allowed[open_], share[open_], fit[open_] = fewer, less, lower
        open_ = open_[fewer.sum(axis=1) > 1]
    return share


def learn_languages(documents: DataFrame) -> LanguageModel:
    """Counts the runs of bytes in all ``documents`` (text, lang) by language; a null lang teaches nothing."""
    known = documents.where(F.col("lang").isNotNull()).select("text", "lang")
    texts = known.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))
    least = (texts.agg(F.sum("n")).first()[0] or 0) / MOST
    names = sorted(r.lang for r in texts.where(F.col("n") >= least).select("lang").collect())
    slots = min(SLOTS, 1 << int(math.log2(CELLS // max(1, len(names)))))
    number = {name: k for k, name in enumerate(names)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for block in row_blocks(batch, "text"):
                words, languages = Words(block), np.array([number.get(x, -1) for x in block.column("lang").to_pylist()])
                spoken, runs = languages[words.rows], list(words.runs(slots))
                for language in np.unique(spoken[spoken >= 0]).tolist():
                    times = np.repeat(np.bincount(words.which[spoken == language], minlength=len(words.sizes)), words.sizes)
                    own = total.setdefault(language, np.zeros(slots))
                    for counter, there in runs:
                        own += np.bincount(counter[1:], times * there[1:], slots)
        for language, counts in total.items():
            for part in range(0, slots, PART):
                yield pa.RecordBatch.from_pydict({"lang": pa.array([language], pa.int32()), "part": pa.array([part], pa.int32()), "counts": [counts[part : part + PART].tobytes()]})

    def add(group: pa.Table) -> pa.Table:
        counts = sum(np.frombuffer(x.as_buffer()) for x in group.column("counts"))
        return group.select(["lang", "part"]).slice(0, 1).append_column("counts", pa.array([counts.tobytes()]))

    counts = np.zeros((len(names), slots), np.float32)
    for row in known.mapInArrow(count, COUNTS).groupBy("lang", "part").applyInArrow(add, COUNTS).toLocalIterator():
        part = np.frombuffer(row.counts)
        counts[row.lang, row.part : row.part + len(part)] = part
    return LanguageModel(names, counts, counts[:, counters(np.arange(256), 1, slots)].sum(axis=1))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The documents with ``lang_pred``, ``score`` and ``languages`` in place of any such columns.

    ``languages`` lists all languages of a text with their shares of its words, the largest first.
    ``lang_pred`` is the first of them and ``score`` its share, which is lower for short texts. A
    text that is null or has no letter is ``und``, of no language, with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = documents.drop("lang_pred", "score", "languages", "_letters")
    names = [f.name for f in documents.schema.fields]
    limit = max(1 << 12, 16 * BLOCK_BYTES // max(16, len(model.names)))  # a word takes some numbers for each language

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.array([*shared.value.names, UNKNOWN], object)
        for batch in batches:
            for block in row_blocks(batch, "text", limit):
                share = np.zeros((block.num_rows, len(known)))
                words = Words(block)
                if len(known) > 1 and len(words.sizes):
                    pairs, times = np.unique(words.rows * len(words.sizes) + words.which, return_counts=True)
                    texts, own = np.unique(pairs // len(words.sizes), return_inverse=True)
                    share[texts, :-1] = mixtures(shared.value.chances(words)[pairs % len(words.sizes)], times, own, len(texts))
                share[~block.column("_letters").to_numpy(zero_copy_only=False)] = 0
                best, n = share.argmax(axis=1), np.bincount(words.rows, minlength=block.num_rows)
                best[share.max(axis=1) == 0] = len(known) - 1
                score = share[np.arange(len(best)), best] * n / (n + 1)
                found = [[{"lang": known[k], "share": row[k]} for k in np.argsort(-row, kind="stable") if row[k] > 0] for row in share]
                kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
                columns = [*(block.column(c) for c in names), pa.array(known[best], pa.string()), pa.array(score), pa.array(found, kind)]
                yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score", "languages"])

    schema = StructType([*documents.schema.fields, *StructType.fromDDL(FOUND).fields])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn("_letters", letters).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Languages of every document, by a model that has learned from three quarters of them.

    Rows with a null doc_id count as held out.
    """
    documents = load_table(spark, base_dir, "documents")
    model = learn_languages(documents.where(~held_out()))
    found = identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out(), F.lit(True)).alias("held_out"), "lang_pred", "score", "languages")
