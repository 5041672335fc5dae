"""Fingerprint a dataset by Merkle trees, and prove that a row belongs to it.

Each language has a tree over its rows; the trees' roots are the leaves of one
more tree, whose root stands for the whole dataset. Only every eighth level is
written down. To prove a row, the levels in between are computed again from
the kept level below, one aligned subtree of 256 nodes at a time, and let go
as soon as the siblings on each path have been read off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyroll.llm.frames import let, partitions, read, stored

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels from one kept level to the next.
SKIP = 8
NODE = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def row_hash(*values: Column) -> Column:
    """The hash of a row: each value as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def parents(nodes: Column) -> Column:
    """The level above: each two neighbours hashed together, a last one without a neighbour alone."""
    pairs = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(pairs, lambda i: digest(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))))


def subtree(nodes: Column, steps: Column) -> Column:
    """All levels from ``nodes`` up to ``steps`` levels above."""
    return F.aggregate(F.array_repeat(F.lit(0), steps), F.array(nodes),
                       lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))))


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Give ``leaves`` their place ``at`` in their ``tree``, from 0, and the tree's ``size``.

    Rows are dealt out by range; each range is numbered by itself and starts
    after what the tree has in earlier ranges. So no tree meets in one task.
    """
    n = partitions(leaves.sparkSession)
    ranges = stored(leaves.repartitionByRange(n, "tree", *order).withColumn("range", F.spark_partition_id()), "merkle-leaves")
    tree = Window.partitionBy("tree")
    first = ranges.groupBy("tree", "range").agg(F.count("*").alias("n")).select(
        "tree", "range", F.coalesce(F.sum("n").over(tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(tree).alias("size"))
    nth = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    return ranges.withColumn("at", nth).join(first, ["tree", "range"]).withColumn("at", F.col("at") + F.col("before")).drop("range", "before")


def subtrees(level: DataFrame) -> DataFrame:
    """The aligned subtrees of a kept level: ``tree``, ``at`` in the next kept level, ``size`` of the
    tree there, the subtree's ``rows`` in order and all its ``levels`` of hashes."""
    rest = [c for c in level.columns if c not in ("tree", "size")]
    groups = level.groupBy("tree", F.shiftright("at", SKIP).alias("group")).agg(
        F.max("size").alias("size"), F.array_sort(F.collect_list(F.struct("at", *[c for c in rest if c != "at"]))).alias("rows"))
    # A whole subtree is climbed to its top; the only one of a tree just until one node remains.
    needed = F.when(F.col("size") == 1, 0).otherwise(F.length(F.bin(F.col("size") - 1)))
    levels = subtree(F.transform("rows", lambda r: r["hash"]), F.least(needed, F.lit(SKIP)).cast("int"))
    return groups.select("tree", F.col("group").alias("at"), F.ceil(F.col("size") / 2 ** SKIP).alias("size"), "rows", levels.alias("levels"))


def build(leaves: DataFrame) -> list[DataFrame]:
    """The kept levels of every tree, from the leaves up to one row per tree.

    ``leaves`` has ``tree``, ``at``, ``size`` and ``hash``, and any further
    columns to carry along with a leaf. Every level is on shared storage.
    """
    levels = [stored(leaves, "merkle-level")]
    while len(levels) == 1 or not levels[-1].where("size > 1").isEmpty():
        top = F.element_at(F.element_at("levels", -1), 1)
        levels.append(stored(subtrees(levels[-1]).select("tree", "at", "size", top.alias("hash")), "merkle-level"))
    return levels


def prove(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with the siblings on their paths, ``steps``, an array of (left, right) from the leaf up.

    A side without a sibling is empty. ``above`` has one row per ``tree``: the
    ``steps`` that follow on the tree's root, and columns to add to its leaves.
    """
    above = above.withColumn("at", F.lit(0).cast("long"))
    for level in levels[-2::-1]:
        def steps(levels: Column, i: Column) -> Column:
            def step(nodes: Column, height: Column) -> Column:
                place = F.call_function("shiftright", i, height)
                return F.struct(F.when(place % 2 == 1, F.get(nodes, place - 1)).otherwise("").alias("left"),
                                F.when(place % 2 == 0, F.coalesce(F.get(nodes, place + 1), F.lit(""))).otherwise("").alias("right"))
            return F.transform(F.slice(levels, 1, F.size(levels) - 1), step)

        each = let(F.col("levels"), lambda kept: F.transform("rows", lambda row, i: F.struct(row.alias("row"), steps(kept, i).cast(NODE).alias("steps"))))
        further = above.withColumnRenamed("steps", "further")
        found = subtrees(level).drop("size").join(further, ["tree", "at"]).drop("at").withColumn("each", F.explode(each)).drop("rows", "levels")
        above = found.select(*[c for c in found.columns if c not in ("each", "further")], "each.row.*",
                             F.concat("each.steps", "further").alias("steps"))
        if level is not levels[0]:
            above = above.drop("hash")
    return above


def fold(leaf: Column, steps: Column) -> Column:
    """The root that a leaf's hash leads to."""
    return F.aggregate(steps, leaf, lambda node, s: digest(s["left"], node, s["right"]))


def manifest(leaves: DataFrame, order: list[str]) -> tuple[list[DataFrame], list[DataFrame]]:
    """Kept levels of each ``tree`` and of the tree over their roots.

    ``leaves`` has ``tree``, a struct of one value, ``hash`` and the columns of
    ``order``, which put the leaves of a tree in order, nulls first. Trees are
    ordered by their value, null first and text by its UTF-8 bytes. An empty
    table has no trees and no root. Equal rows are separate leaves.
    """
    trees = build(numbered(leaves, [*order, "hash"]))
    roots = trees[-1].select(F.struct(F.lit("all")).alias("tree"), F.col("tree").alias("member"), "hash")
    return trees, build(numbered(roots, ["member"]))


def prove_rows(trees: list[DataFrame], top: list[DataFrame]) -> DataFrame:
    """Every leaf of a :func:`manifest` with ``subroot``, ``root`` and the ``steps`` between leaf and root."""
    root = top[-1].select("tree", F.col("hash").alias("root"), F.array().cast(NODE).alias("steps"))
    subroots = prove(top, root).select(F.col("member").alias("tree"), F.col("hash").alias("subroot"), "root", "steps")
    return prove(trees, subroots)


def merkle_manifest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's proof of membership, and whether it holds once some documents' sizes were tampered with."""
    docs = read(spark, folder, "documents")
    values = {c: F.col(c) for c in COLUMNS}
    changed = row_hash(*(values | {"n_chars": F.col("n_chars") + 1}).values())
    leaves = docs.select(F.struct("lang").alias("tree"), "doc_id", row_hash(*values.values()).alias("hash"),
                         F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, changed).alias("changed"))
    proofs = prove_rows(*manifest(leaves, ["doc_id"]))
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["left"], s["right"])), "")
    return proofs.select("doc_id", F.col("hash").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.coalesce("changed", "hash"), F.col("steps")).alias("folded_root")).withColumn("verified", F.expr("folded_root = root"))
