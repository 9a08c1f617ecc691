"""The manifest against a tree that is built in one piece."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from larkspur.llm.manifest import COLUMNS, dataset_manifest, leaf_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, path string, received string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    texts = [None if v is None else str(v) for v in values]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(digests):
    """The root, and for each leaf the lists of siblings before and after it on every level."""
    steps, groups = [[] for _ in digests], [[k] for k in range(len(digests))]
    while len(digests) > 1:
        for k, leaves in enumerate(groups):
            first = k - k % 8
            for x in leaves:
                steps[x].append((digests[first:k], digests[k + 1 : first + 8]))
        digests = [digest(*digests[k : k + 8]) for k in range(0, len(digests), 8)]
        groups = [sum(groups[k : k + 8], []) for k in range(0, len(groups), 8)]
    return digests[0], steps


@pytest.fixture(scope="module")
def rows():
    many = [(k, f"s{k % 3}", "en", k, f"Text {k}") for k in range(4700)]  # more than one block
    few = [(9000 + k, None, lang, None, "Ünd") for lang in (None, "", "de", "zz", "é", "x1", "x2", "x3", "x4") for k in range(3)]
    return [*many, *few, (9999, "s", "alone", 3, None), (None, "s", "de", 1, "no id"), (1, "s1", "en", 1, "Text 1"), (2, "s2", "en", 2, "same id, other text")]


def test_manifest(spark, rows):
    table = spark.createDataFrame([(*r, "clash", leaf(*r[:4], r[4] and r[4].lower())) for r in rows], "doc_id long, source string, lang string, n_chars long, text string, path string, received string")
    leaves = {}
    for r in rows:
        leaves.setdefault(r[2], []).append((r[0] is not None, r[0] or 0, leaf(r[0], r[1], r[2], r[3], r[4]), leaf(*r[:4], r[4] and r[4].lower())))
    order = sorted(leaves, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([x[2] for x in sorted(leaves[lang])]) for lang in order}
    root, above = tree([trees[lang][0] for lang in order])
    expected = []
    for lang, top in zip(order, above):
        for (named, doc, own, received), steps in zip(sorted(leaves[lang]), trees[lang][1]):
            proof, folded = "", received
            for before, after in steps + top:
                proof += "".join(before + after)
                folded = digest(*before, folded, *after)
            expected.append((doc if named else None, own, trees[lang][0], root, digest(proof), folded, folded == root))
    found = [tuple(r) for r in dataset_manifest(table.repartition(5)).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[6] for r in found} == {True, False}


def test_rows_match_themselves(spark):
    one = spark.createDataFrame([(1, "a", None, None, "x")], "doc_id long, source string, lang string, n_chars long, text string")
    (row,) = dataset_manifest(one).collect()
    assert row.verified and row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")


def test_no_rows(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA).drop("received")).count() == 0


def test_leaf_digest(spark):
    row = spark.createDataFrame([(5, None, "fr", 3, "été")], "doc_id long, source string, lang string, n_chars long, text string")
    assert row.select(leaf_digest([F.col(c) for c in COLUMNS])).first()[0] == digest("1:5", "-", "2:fr", "1:3", "5:été")
