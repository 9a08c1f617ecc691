"""Each stage of the corpus pipeline over made-up texts, with null and repeated ids, and the whole run."""

import random

import pytest

import corpus_pipeline as pipeline
from larkspur.session import load_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, words):
    return " ".join("".join(pick.choices(["ba", "ti", "ro", "ne", "su"], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    pick, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    good = [prose(pick, 120) for _ in range(120)]
    poor = [t.replace(" ", " %% ") for t in (prose(pick, 100) for _ in range(60))]
    passage = prose(pick, 60)
    shared = [f"{prose(pick, 80)} {passage} {prose(pick, 80)}" for _ in range(4)]
    rows = [(k, t) for k, t in enumerate([*good, *poor, *shared])]
    rows += [(500, good[0] + " end"), (None, good[1] + " end"), (None, prose(pick, 90)), (2, prose(pick, 90)), (501, None)]
    spark.createDataFrame([(k, t, "en", "host", len(t or "")) for k, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(k, int(not 120 <= k < 180), 0) for k in range(180)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages(spark, base_dir):
    docs = load_table(spark, base_dir, "documents")
    columns, seen = docs.columns, {}
    for name, stage in pipeline.STAGES:
        docs = stage(spark, docs, base_dir).cache()
        seen[name] = docs.collect()
        if name != "packing":
            assert docs.columns == columns
    ids = {name: [r.doc_id for r in rows] for name, rows in seen.items()}
    assert not any(120 <= (k or 0) < 180 for k in ids["quality_classifier"]) and set(range(120)) <= set(ids["quality_classifier"])
    assert 501 not in ids["quality_rules"] and set(range(120)) <= set(ids["quality_rules"])
    copies = ids["near_copies"]
    assert (copies.count(0) + copies.count(500), copies.count(1) + copies.count(None), copies.count(2)) == (1, 2, 2)
    before, after = ({r.doc_id: r.text for r in seen[n] if r.doc_id is not None and r.doc_id != 2} for n in ("near_copies", "repeated_passages"))
    changed = {k for k in after if after[k] != before[k]}
    assert changed == set(range(180, 184)) and all(300 < len(after[k]) < len(before[k]) - 250 for k in changed)
    assert {r.doc_id for r in seen["packing"]} == set(ids["repeated_passages"])


def test_run(spark, base_dir):
    pieces = pipeline.run(spark, base_dir).collect()
    assert len({r.doc_id for r in pieces}) > 110 and all(r.offset + r.length <= 2048 for r in pieces)


@pytest.mark.parametrize("stage", [pipeline.keep_by_rules, pipeline.keep_one_of_near_copies])
def test_texts_stay_where_they_are(spark, base_dir, stage):
    """The few hosts or copies to drop come to the texts, so these are not written once more by a shuffle."""
    plan = stage(spark, load_table(spark, base_dir, "documents"), base_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
