"""A Merkle manifest of a dataset: one hash for all rows, and for each row the proof that it is in it.

Rows are the leaves, hashed by value. Each language has a tree of its own, whose nodes have up to
eight children; a tree over the languages joins them. No tree fits one machine, so digests travel
forward in time: a node sends its digest to its parent, and Spark's sorted shuffle is the priority
queue on disk that holds the messages until the parent's turn, in the order of the parents' labels.
A message goes up four levels at once, as a block of 4,096 nodes fits one group. A sweep in the
opposite order then sends the proofs down: each node adds its siblings to what its parent received.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larkspur.operators.ranking import with_position
from larkspur.operators.sizing import maybe_broadcast
from larkspur.session import run_folder, write_and_read

#: Children of a node, and levels that a block spans.
CHILDREN, LEVELS = 8, 4
BLOCK = CHILDREN**LEVELS
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]

PROOF = "tree long, place long, path string, subroot string, root string"
RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(values: list[Column]) -> Column:
    """Hash of a row: each value after its length in bytes, or a dash where it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def height(nodes: int) -> int:
    """Levels above ``nodes`` nodes until one is left."""
    levels = 0
    while CHILDREN**levels < nodes:
        levels += 1
    return levels


def block_levels(digests: list[str], nodes: int) -> list[list[str]]:
    """A block's digests on each of its levels, in a tree that has ``nodes`` nodes on the lowest."""
    rows = [digests]
    for _ in range(min(LEVELS, height(nodes))):
        rows.append([digest("".join(rows[-1][k : k + CHILDREN])) for k in range(0, len(rows[-1]), CHILDREN)])
    return rows


def paths_down(rows: list[list[str]], above: str) -> list[str]:
    """For each node of the lowest level: the siblings before and after it, level by level to the root."""
    paths = [above]
    for row in reversed(rows[:-1]):
        first = [k - k % CHILDREN for k in range(len(row))]
        paths = [f"{''.join(row[f:k])},{''.join(row[k + 1 : f + CHILDREN])};{paths[k // CHILDREN]}" for k, f in enumerate(first)]
    return paths


def fold(leaf: str, path: str) -> str:
    """The root that a leaf and its siblings lead to."""
    for level in path.split(";")[:-1]:
        before, after = level.split(",")
        leaf = digest(before + leaf + after)
    return leaf


def in_order(block: pa.Table) -> pa.Table:
    return block.sort_by("place")


def climb(nodes: DataFrame, path: str) -> list[DataFrame]:
    """The nodes (tree, place, nodes, digest) and, block by block, those above them, up to one for each tree."""

    def send(block: pa.Table) -> pa.Table:
        block = in_order(block)
        tree, place, count = (block.column(c)[0].as_py() for c in ("tree", "place", "nodes"))
        top = block_levels(block.column("digest").to_pylist(), count)[-1]
        return pa.table({"tree": [tree], "place": [place // BLOCK], "nodes": [-(-count // BLOCK)], "digest": top})

    found = [nodes]
    while (found[-1].agg(F.max("nodes")).first()[0] or 0) > 1:
        blocks = found[-1].select("tree", "place", "nodes", "digest").groupBy("tree", F.floor(F.col("place") / BLOCK))
        found.append(write_and_read(blocks.applyInArrow(send, "tree long, place long, nodes long, digest string"), f"{path}/{len(found)}"))
    return found


def descend(nodes: DataFrame, above: DataFrame, schema: str, finish) -> DataFrame:
    """Hands the paths of (tree, place) in ``above`` on to the blocks of ``nodes`` below them."""

    def receive(block: pa.Table, received: pa.Table) -> pa.Table:
        block = in_order(block)
        top = received.to_pylist()[0]
        rows = block_levels(block.column("digest").to_pylist(), block.column("nodes")[0].as_py())
        return finish(block, paths_down(rows, top["path"]), top)

    blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    return blocks.cogroup(above.withColumn("block", F.col("place")).groupBy("tree", "block")).applyInArrow(receive, schema)


def send_down(levels: list[DataFrame], above: DataFrame, path: str) -> DataFrame:
    """Brings the paths from the roots to the blocks of the lowest level."""

    def keep(block: pa.Table, paths: list[str], top: dict) -> pa.Table:
        n = block.num_rows
        return pa.table({"tree": block.column("tree"), "place": block.column("place"), "path": paths, "subroot": pa.array([top["subroot"]] * n, pa.string()), "root": [top["root"]] * n})

    for k in range(len(levels) - 2, 0, -1):
        above = write_and_read(descend(levels[k], above, PROOF, keep), f"{path}/{k}")
    return above


def prove(block: pa.Table, paths: list[str], top: dict) -> pa.Table:
    """Result rows: each leaf's proof, and the root that follows from the row as received."""
    n = block.num_rows
    folded = [fold(leaf, path) for leaf, path in zip(block.column("received").to_pylist(), paths)]
    return pa.table({
        "doc_id": block.column("doc_id"),
        "leaf": block.column("digest"),
        "subroot": [top["subroot"]] * n,
        "root": [top["root"]] * n,
        "proof_sha256": [digest(path.replace(",", "").replace(";", "")) for path in paths],
        "folded_root": folded,
        "verified": [f == top["root"] for f in folded],
    })


def dataset_manifest(documents: DataFrame) -> DataFrame:
    """Leaf, roots and proof of every row of ``documents``, and whether the row as received passes.

    ``documents`` may have a column ``received`` with the leaf digest of the row as it was received
    (``leaf_digest`` computes it); without one, rows are checked against themselves. Leaves stand in
    the order of ``lang``, null first, then of ``doc_id``, null first; rows that share a doc_id go by
    digest. Other columns are ignored. An empty table has no rows here and no root.
    """
    path = run_folder(documents.sparkSession, "manifest")
    leaf = leaf_digest([F.col(c) for c in COLUMNS])
    check = F.col("received") if "received" in documents.columns else leaf
    rows = documents.select("lang", "doc_id", leaf.alias("digest"), check.alias("received"))
    rows = with_position(rows, [F.col("lang").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("digest")], "rank", 0)
    trees = write_and_read(rows.groupBy("lang").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("nodes")), f"{path}/trees")
    placed = rows.join(maybe_broadcast(trees.withColumnRenamed("lang", "own")), F.col("lang").eqNullSafe(F.col("own")))
    leaves = write_and_read(placed.select("tree", (F.col("rank") - F.col("tree")).alias("place"), "nodes", "doc_id", "digest", "received"), f"{path}/leaves")

    levels = climb(leaves, f"{path}/up")
    subroots = with_position(levels[-1].select("tree", "digest"), [F.col("tree")], "place", 0)
    joined = write_and_read(subroots.select(F.lit(0).cast("long").alias("tree"), "place", F.lit(trees.count()).cast("long").alias("nodes"), "digest", F.col("tree").alias("own")), f"{path}/subroots")
    tops = climb(joined, f"{path}/top")

    root = tops[-1].select("tree", "place", F.lit("").alias("path"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    named = "tree long, place long, path string, subroot string, root string"

    def name(block: pa.Table, paths: list[str], top: dict) -> pa.Table:
        n = block.num_rows
        return pa.table({"tree": block.column("own"), "place": pa.array([0] * n, pa.int64()), "path": paths, "subroot": block.column("digest"), "root": [top["root"]] * n})

    above = write_and_read(descend(joined, send_down(tops, root, f"{path}/top_down"), named, name), f"{path}/named")
    return descend(leaves, send_down(levels, above, f"{path}/down"), RESULT, prove)

