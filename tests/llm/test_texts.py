"""Near-copies, repeated passages, language model, rules, licences, quality and vectors by brute force."""

import hashlib
import math
import random
import re
import textwrap
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larkspur.llm import arrays, host_rules, language_model, licenses, quality, repeats, vectors
from larkspur.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, n long, key string, kept string"


def made_up_texts() -> list[str | None]:
    """Invented prose with exact copies, near-copies, a shared passage, one text twice over, and odd rows."""
    pick = random.Random(5)
    prose = lambda n: " ".join("".join(pick.choices(["ba", "ti", "ro", "ne", "su", "é"], k=pick.randint(1, 4))) for _ in range(n))
    base, passage = prose(200), prose(120)
    edited = [" ".join(w if pick.random() > 0.01 else "Changed" for w in base.split()) for _ in range(12)]
    texts = [base, base, base.upper(), *edited, *(f"{prose(60)}\n{passage}\n{prose(50)}" for _ in range(5)), *(prose(150) for _ in range(10))]
    return [*texts, passage + passage, None, "", " \n ", "one", "one two", "one two", "a b c d e " * 300]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, None if k % 7 == 0 else f"host{k % 3}", 5, "clash", "clash") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def base_dir(documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    return scratch


@pytest.fixture
def empty_dir(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    return scratch


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(99, 98), (50, 50)], "a long, b long")
    assert dict(connected_components(edges).collect()) == {**{k: 0 for k in range(41)}, 98: 98, 99: 98}


@pytest.mark.parametrize("indexed", [20_000, 0])
def test_repeated_passages(documents, texts, indexed, monkeypatch):
    monkeypatch.setattr(repeats, "INDEXED", indexed)
    raw = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + 400] for b in raw for i in range(len(b) - 399))
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    for k, b in enumerate(raw):
        cut = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 399):
            if counts[b[i : i + 400]] > 1:
                cut[i : i + 400] = True
        assert bytes(found[k].kept) == bytes(x for x, c in zip(b, cut) if not c)
        assert (found[k].n_removed, found[k].n_spans) == (cut.sum(), (cut[:-1] & ~np.r_[False, cut[:-2]][: len(b)]).sum())
        assert found[k].key == "clash"


def test_segments_spread_over_all_parts():
    data = np.random.default_rng(5).integers(97, 123, 1 << 19, dtype=np.uint8)
    anchors = repeats.segments(data, np.array([0, len(data)]))["anchor"]
    assert np.bincount(repeats.anchor_parts(anchors, 8), minlength=8).max() < len(anchors) / 4


def peak_bytes(work, *args) -> int:
    tracemalloc.start()
    work(*args)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return peak


def test_steps_return_the_memory_they_freed():
    """An idle worker does not hold what its last step took, even with something still in use at the end of it."""
    held = []

    def step(batches):
        for batch in batches:
            work = [np.ones(12_000) for _ in range(2_000)]  # 190 MB in pieces
            held.append(np.ones(12_000))
            del work
            yield batch

    def used():
        with open("/proc/self/status") as lines:
            return next(int(x.split()[1]) // 1024 for x in lines if x.startswith("RssAnon"))

    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2]})
    arrays.return_memory()
    before = used()
    assert list(arrays.frugal(step)(iter([batch, batch]))) == [batch, batch]
    assert used() - before < 60


def test_scoring_leaves_no_shuffle_files_and_goes_in_rounds(spark, documents, scratch, monkeypatch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    key, held, whole = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", [], language_model.score

    def score(texts, *args):
        held.append((spark.conf.get(key), texts.count()))
        return whole(texts, *args)

    monkeypatch.setattr(language_model, "score", score)
    former = spark.conf.get(key, None)
    assert language_model.corpus_scores(spark, scratch).count() == documents.count()
    assert {h[0] for h in held} == {"true"} and max(h[1] for h in held) < documents.count() == sum(h[1] for h in held)
    assert spark.conf.get(key, None) == former


def test_scoring_does_not_shuffle_the_counts(documents, scratch):
    scored = language_model.score(documents, language_model.train(documents, scratch, 8), scratch, 8)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 3  # pairs of the texts, words of unseen pairs, sums per text


@pytest.mark.parametrize("share", [60_000, 50, 1])
def test_language_model(documents, texts, scratch, share, monkeypatch):
    monkeypatch.setattr(language_model, "SHARE", share)  # how many words are frequent changes no result
    held = {r.doc_id for r in documents.where(language_model.held_out()).collect()}
    spoken = [[None, *WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "</s>"] for t in texts]
    learned = [w for k, w in enumerate(spoken) if k not in held]
    single, pairs = Counter(w for t in learned for w in t[1:]), Counter(p for t in learned for p in zip(t, t[1:]))
    size, numbers = single.total() + len(single) + 1, Counter(pairs.values())
    factors = language_model.discounts([numbers[r] for r in range(7)])
    after = {}
    for (a, b), n in pairs.items():
        after.setdefault(a, {})[b] = n
    alone = lambda w: (single[w] + 1) / size

    def chance(a, b):
        if a not in after:
            return alone(b)
        total, kept = sum(after[a].values()), sum(n * factors[min(n, 6)] for n in after[a].values())
        total += kept > total - 1e-9
        if b in after[a]:
            return after[a][b] * factors[min(after[a][b], 6)] / total
        return (1 - kept / total) / (1 - sum(map(alone, after[a]))) * alone(b)

    for a in [None, *list(single)[:20]]:
        assert abs(sum(chance(a, b) for b in [*single, "never seen"]) - 1) < 1e-9
    model = language_model.train(documents.where(~language_model.held_out()), scratch, 8)
    scored = language_model.score(documents, model, scratch, 8).collect()
    assert len(scored) == len(texts) and all(math.isfinite(r.score) and r.score < 0 for r in scored)
    for r in scored:
        t = spoken[r.doc_id]
        assert (r.n_tokens, r.n_known) == (len(t) - 1, sum(w in single for w in t[1:]))
        assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in t[1:]))
        assert r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(t, t[1:])))


def test_host_rules(base_dir, spark, texts):
    signs = [*texts, "a #b\n\n \t\n\na #b\na #b \n|x| <" + " more words" * 9]
    rows = [(k, t, "host") for k, t in enumerate(signs)]
    found = host_rules.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    for r in found:
        text = signs[r.doc_id] or ""
        w = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4))
        repeated = {k + j for k in range(len(w) - 4) if runs[tuple(w[k : k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.base_failed and r.kept)
    bad = host_rules.host_verdicts(spark.createDataFrame([(r.source, r.fails) for r in found], "source string, fails boolean")).first().bad
    assert all(r.kept == (not r.base_failed and not (bad and r.fails)) for r in found)


def test_long_runs_of_blanks(spark):
    text = "a" + " " * 1_000_000 + "b" + "\n" * 1_000_000
    row = host_rules.measure_texts(spark.createDataFrame([(1, text, "x")], "doc_id long, text string, source string")).first()
    assert (row.n_words, row.n_lines) == (2, 1)


def test_bad_hosts_are_judged_by_their_shrunk_share(spark):
    rows = [("good", k % 20 == 0) for k in range(400)] + [("bad", k % 10 != 0) for k in range(400)] + [("new", True)]
    found = dict(host_rules.host_verdicts(spark.createDataFrame(rows, "source string, fails boolean")).collect())
    assert found["bad"] and not found["good"]


def test_licences(spark, scratch):
    mit = licenses.NOTICES["mit"]
    rows = ["Under the MIT License or mit-license.", f"x\n{mit.upper()} foo\ny", " ".join(mit.split()[:8]), None, "cc by"]
    spark.createDataFrame(enumerate(rows), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = sorted(licenses.license_labels(spark, scratch).collect())
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in found] == [(2, 2, 5, "mit"), (0, None, None, "mit"), (0, None, None, ""), (0, None, None, ""), (1, 0, 0, "cc-by")]


@pytest.mark.parametrize("label", licenses.NOTICES)
def test_wrapped_licences(spark, scratch, label):
    notice = licenses.NOTICES[label]
    wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(notice, 40))
    scattered = " ".join(f"{w} {'filler ' * 9}" for w in notice.split())
    rows = [f"{'before ' * 90}\n{wrapped}\n{'after ' * 90}", wrapped, scattered]
    spark.createDataFrame(enumerate(rows), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    texts = spark.read.parquet(f"{scratch}/documents.parquet").withColumn("tokens", licenses.words(F.col("text")))
    found = licenses.matching_passages(texts).where(F.col("label") == label).collect()
    assert sorted((r.doc_id, r.containment) for r in found) == [(0, 1.0), (1, 1.0)]


def test_licences_split_texts_once(spark, base_dir):
    plan = licenses.license_labels(spark, base_dir)._jdf.queryExecution().executedPlan().toString()
    assert "translate(" not in plan  # words are read as stored, not made again


def test_words_are_runs_of_letters_digits_and_signs_beyond_ascii(spark):
    texts = [None, "", " ", "a", "--A-b  C9\x00d\n", "".join(map(chr, range(1, 300))), "É\u00a0é\u3000\u212a ǅ,🙂x.\u0301", *(f"x{chr(c)}Y" for c in range(128))]
    read = spark.createDataFrame(enumerate(texts), "n int, text string").select("n", "text", licenses.words(F.col("text")).alias("words"))
    for r in read.collect():
        lower = None if r.text is None else re.sub("[A-Z]", lambda m: m[0].lower(), r.text)
        assert r.words == (None if lower is None else re.findall(r"[0-9a-z\x80-\U0010ffff]+", lower))
    assert "regexp" not in read._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_fewer_words_find_the_same_licences(spark, texts, threshold):
    notices = [n.split() for n in licenses.NOTICES.values()]
    parts = [" ".join(n[: len(n) * k // 10]) for n in notices for k in (3, 7, 8, 9, 10)]
    rows = [*enumerate([*texts, *parts, "", " ".join(parts)]), (None, parts[4]), (None, "to"), (1, parts[9])]
    read = spark.createDataFrame(rows, "doc_id long, text string").select("doc_id", licenses.words(F.coalesce("text", F.lit(""))).alias("tokens"))
    fewer = licenses.keep_words_that_count(read, licenses.NOTICES, threshold)
    assert fewer.agg(F.sum(F.size("tokens"))).first()[0] < read.agg(F.sum(F.size("tokens"))).first()[0] / 2
    whole, cut = (sorted(map(str, licenses.matching_passages(t, licenses.NOTICES, threshold).collect())) for t in (read, fewer))
    assert whole == cut and whole


def test_quality_network_learns(spark):
    pick = random.Random(1)
    good = [" ".join(pick.choices(["some", "plain", "words", "here"], k=pick.randint(5, 200))) for _ in range(150)]
    rows = [(k, t if k % 2 else t.replace(" ", "%% "), k % 2) for k, t in enumerate(good)] + [(999, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality.fit_network(table.drop("quality"), table.select("doc_id", "quality"))
    found = quality.score_texts(table, network).where(quality.held_out() & F.col("quality").isNotNull()).collect()
    assert all((r.quality_score >= quality.ACCEPT) == bool(r.quality) for r in found)


def test_neighbours(spark):
    random_rows = np.random.default_rng(4).standard_normal((600, 32)).round(3)
    random_rows[7] = random_rows[8] = random_rows[9]  # ties
    rows = [(k, r.tolist()) for k, r in enumerate(random_rows)] + [(700, None), (720, [0.0] * 32), (740, [math.nan] * 32), (760, [None] * 32), (780, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(table.repartition(3), table.where("vec_id % 20 = 0")).collect()
    near = {(r.query_id, r.vec_id) for r in found}
    own = {}
    for r in found:
        assert r.score == pytest.approx(random_rows[r.query_id] @ random_rows[r.vec_id], abs=1e-12)
        own.setdefault(r.query_id, []).append(r)
    for rows in own.values():
        assert [r.rank for r in sorted(rows, key=lambda r: (-r.score, r.vec_id))] == list(range(1, 21))
    exact = set()
    for q in range(0, 600, 20):
        score = random_rows @ random_rows[q]
        exact |= {(q, int(v)) for v in [v for v in np.lexsort((np.arange(600), -score)) if v != q][:20]}
    assert len(near) == len(exact) and len(near & exact) >= 0.9 * len(exact)
