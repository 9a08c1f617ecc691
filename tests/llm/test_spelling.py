"""Spelling groups against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from larkspur.llm import spelling


def one_error(a, b):
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and len(b) - len(a) < 2 and (a[k + 1 :] == b[k + 1 :] if len(a) == len(b) else a[k:] == b[k + 1 :])


def made_up_words():
    """Invented words with misspelt forms, runs of equal letters, and chains of ever rarer variants."""
    pick = random.Random(2)
    words = Counter()
    for _ in range(60):
        word = "".join(pick.choices("abéÿz", k=pick.randint(6, 11)))
        words[word] += pick.choice([1, 2, 40, 200])
        for _ in range(8):
            at = pick.randrange(len(word))
            words[word[:at] + pick.choice(["", "a", "é", word[at] * 2]) + word[at + 1 :]] += pick.choice([1, 2, 3, 30])
    words.update({"aaaaaaa": 3, "aaaaaaaa": 50, "aaaaaaaaa": 600, "baaaaaaaa": 600})
    return words


def expected(words):
    words = {w: n for w, n in words.items() if n >= 2 and len(w) >= 7}
    near = {w: [x for x in words if one_error(w, x)] for w in words}
    best = {w: min(x, key=lambda v: (-words[v], v)) for w, x in near.items() if x}
    form = {w: x for w, x in best.items() if words[x] >= 10 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w, ""), root(w), n, len(near[w]), words[form[w]] if w in form else -1) for w, n in words.items())


def result(table):
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, -1 if r.form_n is None else r.form_n) for r in table.collect())


@pytest.mark.parametrize("letters", [1 << 18, 300])
def test_groups(spark, letters, monkeypatch):
    monkeypatch.setattr(spelling, "PART_LETTERS", letters)  # small parts are cut into blocks that meet
    words = made_up_words()
    spoken = [w for w, n in words.items() for _ in range(n)]
    random.Random(1).shuffle(spoken)
    texts = [(" ".join(spoken[k : k + 90]) + ".", "clash") for k in range(0, len(spoken), 90)]
    table = spark.createDataFrame([*texts, (None, "clash"), ("", "clash"), ("1 \n—", "clash")], "text string, word string")
    found = result(spelling.spelling_groups(table.repartition(3)))
    assert found == expected(words) and any(r[1] != r[2] and r[1] for r in found)


def test_words_are_runs_of_letters(spark):
    texts = ["Straßen-ÄRGERLICH,straßenÄrgerlich x×÷ABCDEFG œuvreuvre", "x×÷abcdefg 1straßen1 uvreuvre Ärgerlich", "ärgerlich ÄRGERLICH"]
    found = result(spelling.spelling_groups(spark.createDataFrame([(t,) for t in texts], "text string")))
    small = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})
    words = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", t.translate(small)))
    assert found == expected(words) and len(found) >= 4


def test_very_long_word(spark):
    """A run of letters of any length is a word."""
    word = "".join(random.Random(6).choices("abcd", k=30_000))
    rows = [(w,) for w in (word, word, word[:9] + word[10:], word[:9] + word[10:], word[:29_000] + "x" + word[29_001:]) for _ in range(2)]
    found = result(spelling.spelling_groups(spark.createDataFrame(rows, "text string")))
    assert sorted(r[4] for r in found) == [1, 1, 2]


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "text string")).count() == 0
