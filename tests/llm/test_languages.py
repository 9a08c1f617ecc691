"""Languages of made-up texts: held-out accuracy, mixtures and odd rows."""

import random

import pytest
from pyspark.sql import functions as F

from larkspur.llm.languages import document_languages, held_out, identify_languages, learn_languages

#: Syllables of three invented languages.
SOUNDS = {"aa": ["ba", "na", "lo", "mi"], "bb": ["schu", "ert", "ing", "zö"], "cc": ["ion", "que", "éta", "lo"]}
SCHEMA = "doc_id long, text string, lang string, score string, languages string, _letters string"


def prose(pick, lang, words):
    return " ".join("".join(pick.choices(SOUNDS[lang], k=pick.randint(2, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    pick = random.Random(3)
    langs = [pick.choice(list(SOUNDS)) for _ in range(300)]
    rows = [(k, prose(pick, lang, pick.randint(3, 120)), lang, "clash", "clash", "clash") for k, lang in enumerate(langs)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_held_out_texts(spark, documents, scratch):
    documents.write.parquet(f"{scratch}/documents.parquet")
    found = document_languages(spark, scratch).join(documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(found) == 300 and sum(r.held_out for r in found) == documents.where(held_out()).count() > 40
    assert all(r.lang_pred == r.lang and 0.5 < r.score < 1 for r in found)


def test_mixtures_and_odd_texts(spark, documents):
    pick = random.Random(4)
    half = prose(pick, "aa", 60) + ". " + prose(pick, "bb", 30)
    texts = [half, prose(pick, "cc", 80) + " schuert", "bananalo " * 40_000, None, "", " 12 %% \n", "—…", "É"]
    rows = spark.createDataFrame([(None, t, None, "clash", "clash", "clash") for t in texts], SCHEMA).withColumn("n", F.monotonically_increasing_id())
    found = [r for r in sorted(identify_languages(rows.coalesce(1), learn_languages(documents)).collect(), key=lambda r: r.n)]
    assert [(x.lang, round(x.share, 1)) for x in found[0].languages] == [("aa", 0.7), ("bb", 0.3)]
    assert [x.lang for x in found[1].languages] == ["cc"]  # one foreign word is no second language
    assert found[2].lang_pred == "aa" and found[2].score > 0.99
    assert [(r.lang_pred, r.score, r.languages) for r in found[3:7]] == [("und", 0.0, [])] * 4
    assert found[7].lang_pred in SOUNDS


def test_nothing_to_learn_from(spark, documents, scratch):
    unknown = documents.withColumn("lang", F.lit(None).cast("string"))
    found = identify_languages(documents.limit(5), learn_languages(unknown)).collect()
    assert {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    documents.limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert document_languages(spark, scratch).count() == 0
