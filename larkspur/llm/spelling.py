"""Spelling variants: words that differ by one letter, grouped under their most frequent form.

Words with one error between them agree in their first or in their second half. So the vocabulary
is dealt out by halves, and every part is searched on its own with an FM-index, in which the words
stand between delimiters. The search goes through one half exactly, then through the other with one
error at most; what is found so far is always one interval of suffix ranks. The index reads words
from their first letter on, and a second one of the reversed words reads them from their last; as
both halves begin at a word's border, no search changes its direction.

All letters have one byte in Latin-1, which is how words are kept until they are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.llm.arrays import LOWER, prefix_hashes, row_blocks, span_hashes, text_buffer, word_spans
from larkspur.session import run_folder, write_and_read

#: Code points and occurrences that a word has at least, and how much more frequent its form must be.
LETTERS, TIMES, RATIO = 7, 2, 10
#: Letters of the words in one index, which takes about 200 bytes for each.
PART_LETTERS = 1 << 18
#: Words that are searched at once.
ASKED = 1 << 13

#: Bytes that stand in no word: all but A-Z, a-z and the lead byte of U+00C0 to U+00FF.
_OTHERS = np.ones(256, bool)
_OTHERS[[*range(65, 91), *range(97, 123), 0xC3]] = False


def latin_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts: their letters as Latin-1, lower-cased in A-Z, with start and end."""
    data = LOWER[data]
    second = np.zeros(len(data), bool)  # the byte after a lead byte
    second[1:] = data[:-1] == 0xC3
    letters = np.where(second, data + np.uint8(0x40), np.where(_OTHERS[data], np.uint8(0), data))
    kept = data != 0xC3
    place = np.concatenate([[0], np.cumsum(kept)])
    starts, ends, _ = word_spans(letters[kept], place[offsets], np.arange(256) == 0)
    return letters[kept], starts, ends


def vocabulary(documents: DataFrame) -> DataFrame:
    """(word, n): all words of ``LETTERS`` letters and ``TIMES`` occurrences or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in row_blocks(batch, "text"):
                letters, starts, ends = latin_words(*text_buffer(block.column("text")))
                long = ends - starts >= LETTERS
                starts, ends = starts[long], ends[long]
                _, first, counts = np.unique(span_hashes(prefix_hashes(letters), starts, ends), return_index=True, return_counts=True)
                text = letters.tobytes()
                words = [text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= TIMES)


class WordIndex:
    """FM-index of words, each between two delimiters, that is searched from a word's first letter on.

    A search puts letters before what it has found, so the words stand in it backwards.
    """

    def __init__(self, words: list[bytes], alphabet: np.ndarray):
        text = np.frombuffer(b"\0" + b"\0".join(w[::-1] for w in words) + b"\0", np.uint8)
        self.order = suffix_order(text)
        self.starts = np.flatnonzero(text == 0)
        before = np.searchsorted(alphabet, text[self.order - 1])
        seen = np.zeros((len(text) + 1, len(alphabet)), np.int32)
        seen[np.arange(1, len(text) + 1), before] = 1
        self.seen = np.cumsum(seen, axis=0, dtype=np.int32, out=seen)  # each letter's count before each rank
        self.first = np.concatenate([[0], np.cumsum(self.seen[-1])])[:-1]
        self.borders = np.flatnonzero(before == 0)

    def extend(self, low: np.ndarray, high: np.ndarray, letter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals with one more letter."""
        return self.first[letter] + self.seen[low, letter], self.first[letter] + self.seen[high, letter]

    def whole(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which intervals hold a whole word, and the numbers of these words."""
        found = self.seen[low, 0] < self.seen[high, 0]
        return found, np.searchsorted(self.starts, self.order[self.borders[self.seen[low[found], 0]]]) - 1

    def near(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray, halves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, word) for all words that begin with a query's first half and have one error after it.

        ``letters`` are numbers in the alphabet. In a run of equal letters, the last counts as the
        one that is missing or added, so no word is found twice.
        """
        asked = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.starts))
        step = 0
        while True:  # the first half, exactly
            open_ = np.flatnonzero((halves[asked] > step) & (low < high))
            if not len(open_):
                break
            low[open_], high[open_] = self.extend(low[open_], high[open_], letters[starts[asked[open_]] + step])
            step += 1
        open_ = low < high
        asked, low, high = asked[open_], low[open_], high[open_]
        at = starts[asked] + halves[asked]
        wrong = [np.zeros(0, np.int64)] * 4  # query, place, low, high of searches with an error behind them
        found = []
        while len(asked) or len(wrong[0]):
            query, place, a, b = wrong
            done = place == ends[query]
            whole, words = self.whole(a[done], b[done])
            found.append((query[done][whole], words))
            query, place, a, b = (x[~done] for x in wrong)
            a, b = self.extend(a, b, letters[place])
            more = [(query, place + 1, a, b)]
            # one error here: a letter of the query is missing, or another one stands in its place or before it
            inside = at < ends[asked]
            next_ = np.where(inside, letters[np.minimum(at, len(letters) - 1)], 0)
            after = np.where(at + 1 < ends[asked], letters[np.minimum(at + 1, len(letters) - 1)], 0)
            skip = inside & (next_ != after)
            more.append((asked[skip], at[skip] + 1, low[skip], high[skip]))
            who, letter = np.nonzero(self.seen[low] < self.seen[high])
            other = (letter > 0) & (letter != next_[who])
            who, letter = who[other], letter[other]
            a, b = self.extend(low[who], high[who], letter)
            more.append((asked[who], at[who], a, b))
            within = inside[who]
            more.append((asked[who][within], at[who][within] + 1, a[within], b[within]))
            wrong = [np.concatenate(x) for x in zip(*more)]
            wrong = [x[wrong[2] < wrong[3]] for x in wrong]
            # no error here
            asked, at, (low, high) = asked[inside], at[inside] + 1, self.extend(low[inside], high[inside], next_[inside])
            open_ = low < high
            asked, at, low, high = asked[open_], at[open_], low[open_], high[open_]
        queries, words = (np.concatenate(x) for x in zip(*found)) if found else (asked, asked)
        return queries, words


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Places of the text in the order of what follows up to the next zero; equals go by place."""
    n = len(text)
    at = np.arange(n)
    ends = np.minimum.accumulate(np.where(text == 0, at, n)[::-1])[::-1]
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | np.where(at + k < ends, text[np.minimum(at + k, n - 1)], 0).astype(np.uint64)
    known, longest = 8, int((ends - at).max())
    while True:
        order = np.argsort(key, kind="stable")
        if known >= longest:
            return order
        rank = np.zeros(n, np.uint64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        key = rank * np.uint64(n + 1) + np.where(at + known < ends, rank[np.minimum(at + known, n - 1)] + np.uint64(1), np.uint64(0))
        known *= 2


def search_part(part: pa.Table) -> pa.Table:
    """For each word asked about in a part: how many near words it holds, and the most frequent one."""
    backwards = part.column("side")[0].as_py() == 1
    held = part.filter(part.column("held"))
    counts = dict(zip(held.column("word").to_pylist(), held.column("n").to_pylist()))
    names = sorted(counts)
    asked = part.filter(part.column("asks")).column("word").to_pylist()
    out = [(np.zeros(0, np.int64),) * 3]
    if names and asked:
        flip = (lambda w: w[::-1]) if backwards else (lambda w: w)
        alphabet = np.unique(np.frombuffer(b"\0" + b"".join(names) + b"".join(asked), np.uint8))
        index, n = WordIndex([flip(w) for w in names], alphabet), np.array([counts[w] for w in names])
        for k in range(0, len(asked), ASKED):
            some = asked[k : k + ASKED]
            sizes = np.array([len(w) for w in some])
            ends = np.cumsum(sizes)
            letters = np.searchsorted(alphabet, np.frombuffer(b"".join(flip(w) for w in some), np.uint8))
            query, word = index.near(letters, ends - sizes, ends, (sizes + backwards) // 2)
            if backwards:  # words that have the first half too are found from the front
                new = np.array([not names[w].startswith(some[q][: len(some[q]) // 2]) for q, w in zip(query.tolist(), word.tolist())], bool)
                query, word = query[new], word[new]
            order = np.lexsort((word, -n[word], query))
            first = np.flatnonzero(np.r_[True, np.diff(query[order]) != 0][: len(order)])
            out.append((query[order][first] + k, word[order][first], np.diff(np.append(first, len(order)))))
    query, word, near = (np.concatenate(x) for x in zip(*out))
    return pa.table({
        "word": pa.array([asked[q] for q in query.tolist()], pa.binary()),
        "n_near": pa.array(near, pa.int64()),
        "form": pa.array([names[w] for w in word.tolist()], pa.binary()),
        "form_n": pa.array([counts[names[w]] for w in word.tolist()], pa.int64()),
    })


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n): how many words are one error away, and the most frequent of them.

    A word goes to the part of its own half, where it asks, and to those where words asking for it
    have theirs, as these may be a letter shorter or longer. Parts with more letters than an index
    takes are cut into blocks, and every two blocks meet.
    """
    size = F.octet_length("word")
    letters = words.agg(F.sum(size)).first()[0] or 0
    parts = max(1, math.ceil(8 * letters / PART_LETTERS))

    def half(side: int, length: Column, asks: Column) -> Column:
        start = F.lit(1) if side == 0 else size - length + 1
        return F.struct(F.lit(side).alias("side"), F.substring(F.col("word"), start, length).alias("half"), asks.alias("asks"))

    short = F.floor(size / 2).cast("int")
    odd = size % 2 == 1
    halves = F.array(
        half(0, short, F.lit(True)), half(0, F.when(odd, short + 1).otherwise(short - 1), F.lit(False)),
        half(1, short, ~odd), half(1, short + 1, odd),
    )
    sent = words.select("word", "n", F.explode(halves).alias("h")).select("word", "n", "h.side", "h.asks", F.pmod(F.xxhash64("h.half"), F.lit(parts)).alias("part"))
    sizes = sent.groupBy("side", "part").agg(F.ceil(F.sum(size) / PART_LETTERS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cell = lambda a, b: F.struct(a.alias("index"), b.alias("query"))
    cells = F.array_union(F.transform(every, lambda k: cell(F.col("own"), k)), F.when(F.col("asks"), F.transform(every, lambda k: cell(k, F.col("own")))).otherwise(F.array(cell(F.col("own"), F.col("own")))))
    placed = sent.join(sizes, ["side", "part"]).withColumn("own", own).withColumn("cell", F.explode(cells))
    placed = placed.select("side", "part", "cell", "word", "n", (F.col("cell.index") == F.col("own")).alias("held"), (F.col("asks") & (F.col("cell.query") == F.col("own"))).alias("asks"))
    found = placed.groupBy("side", "part", "cell").applyInArrow(search_part, "word binary, n_near long, form binary, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def last_forms(forms: DataFrame, path: str) -> DataFrame:
    """(word, root): where each word's chain of forms (word, form) ends.

    A form is ``RATIO`` times as frequent as its word, which bounds a chain: five doublings follow
    32 forms, more than any count of 64 bits allows.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for step in range(5):
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_and_read(roots.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"{path}/{step}")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return roots.select("word", "root")


def spelling_groups(documents: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every frequent word of the documents.

    Words are runs of letters up to U+00FF, lower-cased in A-Z. ``form`` is the most frequent word
    with one letter more, less or other, if it is ten times as frequent; of equals, the first in
    code-point order. ``root`` is the last of a word's forms, or itself. A null text has no words.
    Rows that are repeated count again; columns other than ``text`` are ignored.
    """
    path = run_folder(documents.sparkSession, "spelling")
    words = write_and_read(vocabulary(documents), f"{path}/words")
    near = write_and_read(near_words(words), f"{path}/near")
    known = words.join(near, "word", "left").withColumn("real", F.col("form_n") >= RATIO * F.col("n"))
    known = known.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), *(F.when(F.col("real"), F.col(c)).alias(c) for c in ("form", "form_n")))
    forms = write_and_read(known.where("form is not null").select("word", "form"), f"{path}/forms")
    text = lambda c: F.decode(c, "ISO-8859-1")
    return known.join(last_forms(forms, f"{path}/roots"), "word", "left").select(
        text(F.col("word")).alias("word"), text(F.col("form")).alias("form"), text(F.coalesce("root", "word")).alias("root"), "n", "n_near", "form_n"
    )

