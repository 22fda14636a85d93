"""A manifest of a dataset: every row is a leaf of a Merkle tree, whose root changes with any change of a row.

Rows with one value of the tree column form a tree, in order of their ids; the roots of these trees, in order of
that value, are the leaves of one more.  A tree is built in aligned blocks of ``BLOCK`` nodes, each by one builder,
and the roots of the blocks are the nodes of the next tier.  A builder appends nodes to its log as it completes
them, children before parents.  So a node's place in the log follows from the sizes of the subtrees before it, and
the siblings that prove a row are looked up by place, without a search and without links between nodes.

A node without a sibling is hashed by itself, unless it is the last one left.  Digests are SHA-256, as hexadecimal
text.  Null values count as such, also in the id and the tree column.  Rows that repeat an id are leaves of their
own, next to each other.  Texts of any length are hashed whole.  An empty dataset has no root and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.common import broadcast_within, staged

#: Columns of a document that its leaf covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Levels that one builder completes, and the nodes that it starts from.
LEVELS = 10
BLOCK = 1 << LEVELS


def leaves(docs: DataFrame, id_col: str = "doc_id", tree_col: str = "lang", fields: Sequence[str] = FIELDS) -> DataFrame:
    """id, tree and digest of every row; each field counts with its size in bytes, so that no two rows read alike."""

    def written(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), tree.alias("tree"), F.sha2(F.concat(*map(written, fields)), 256).alias("digest"))


def _numbered(nodes: DataFrame) -> DataFrame:
    """Add each node's place in its tree (pos) and the tree's size (n).

    Nodes are dealt out by range, so a large tree is sorted by many tasks; only their row counts meet.
    """
    order = ["tree", "row", "digest"]
    sorted_nodes = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    # The identifier holds the task in its upper bits and counts the task's rows in the lower 33.
    sorted_nodes = staged(sorted_nodes.withColumn("at", F.monotonically_increasing_id()), "manifest_order")
    sorted_nodes = sorted_nodes.withColumn("task", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    tasks = sorted_nodes.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count("*").alias("rows")).select(
        "tree", "task", (F.sum("rows").over(tree.orderBy("task")) - F.col("rows") - F.col("first")).alias("shift"),
        F.sum("rows").over(tree).alias("n"))
    return sorted_nodes.join(broadcast_within(staged(tasks, "manifest_tasks"), 128), ["tree", "task"]).select(
        "tree", (F.col("at") + F.col("shift")).alias("pos"), "n", "digest", "row")


def append_log(nodes: Sequence[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are completed; ``levels`` above the first ones."""
    log, waiting = [], [""] * levels
    for i, node in enumerate(nodes):
        log.append(node)
        for level in range(levels):
            right = i >> level & 1
            if not right and i < len(nodes) - 1:
                waiting[level] = node
                break
            node = sha256(((waiting[level] if right else "") + node).encode()).hexdigest()
            log.append(node)
    return log


@F.pandas_udf(T.ArrayType(T.StringType()))
def _append_logs(nodes: pd.Series, levels: pd.Series) -> pd.Series:
    return pd.Series([append_log(*x) for x in zip(nodes, levels, strict=True)], dtype=object)


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """Build the trees of numbered nodes: the blocks of every tier with their logs, lowest tier first."""
    tiers = []
    while not tiers or tiers[-1].where(F.col("n") > BLOCK).take(1):
        if tiers:
            nodes = tiers[-1].select("tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"),
                                     F.col("top").alias("digest"), F.lit(None).cast("string").alias("row"))
        blocks = nodes.groupBy("tree", "n", F.shiftright("pos", LEVELS).alias("block")).agg(
            F.array_sort(F.collect_list(F.struct("pos", "digest", "row"))).alias("below"))
        levels = F.when(F.col("n") > 1, F.least(F.length(F.bin(F.col("n") - 1)), F.lit(LEVELS))).otherwise(0)
        blocks = blocks.withColumn("levels", levels).withColumn("log", _append_logs("below.digest", "levels"))
        tiers.append(staged(blocks.withColumn("top", F.element_at("log", -1)), "manifest_log"))
    return tiers


def _place(level: Column, index: Column, size: Column) -> Column:
    """Where a block of ``size`` first nodes logs node ``index`` of ``level``, from 0.

    Before it come the subtrees to its left with the parents that these completed, and its own subtree.
    """
    left = F.call_function("shiftleft", index, level)
    own = F.least(size - left, F.call_function("shiftleft", F.lit(1), level)) - 1
    return 2 * left - F.bit_count(index) + level + 2 * own - F.bit_count(own)


def _proved(tier: DataFrame, above: DataFrame) -> DataFrame:
    """Paths to the root of all nodes that the blocks of ``tier`` start from, given those of the blocks.

    A step of a path holds what to put before and after a node to hash its parent.
    """
    size = F.size("below")

    def step(i: Column, level: Column) -> Column:
        index = F.call_function("shiftright", i, level)
        other, right = index.bitwiseXOR(F.lit(1)), index.bitwiseAND(F.lit(1)) == 1
        there = F.call_function("shiftleft", other, level) < size
        sibling = F.when(there, F.get("log", _place(level, other, size))).otherwise("")
        return F.struct(F.when(right, sibling).otherwise("").alias("before"), F.when(right, "").otherwise(sibling).alias("after"))

    levels = F.slice(F.array(*map(F.lit, range(LEVELS))), F.lit(1), F.col("levels"))
    nodes = F.transform("below", lambda node, i: F.struct(
        node["pos"].alias("pos"), node["digest"].alias("digest"), node["row"].alias("row"),
        F.concat(F.transform(levels, lambda level: step(i, level)), F.col("path")).alias("path")))
    above = above.select("tree", F.col("pos").alias("block"), "subroot", "root", "path")
    return tier.join(above, ["tree", "block"]).select("tree", "subroot", "root", F.inline(nodes))


def proofs(found: DataFrame) -> DataFrame:
    """Prove rows given by id, tree and digest: adds subroot (root of the row's tree), root, and path.

    Any further columns of ``found`` are kept.
    """
    row = F.struct("id", *[c for c in found.columns if c not in ("id", "tree", "digest")])
    trees = _grown(_numbered(found.select("tree", "digest", row.alias("row"))))
    tops = trees[-1].select(F.lit("").alias("tree"), F.col("top").alias("digest"), F.col("tree").alias("row"))
    forest = _grown(_numbered(tops))
    path = F.array().cast("array<struct<before:string,after:string>>")
    nodes = forest[-1].select("tree", F.col("block").alias("pos"), F.lit("").alias("subroot"), F.col("top").alias("root"), path.alias("path"))
    for tier in reversed(forest):
        nodes = _proved(tier, nodes)
    nodes = nodes.select(F.col("row").alias("tree"), F.lit(0).cast("long").alias("pos"), F.col("digest").alias("subroot"), "root", "path")
    for tier in reversed(trees):
        nodes = _proved(tier, nodes)
    return nodes.select("row.*", "tree", "digest", "subroot", "root", "path")


def folded(digest: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf leads to along a path."""
    start = F.col(digest) if isinstance(digest, str) else digest
    return F.aggregate(path, start, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def verify(docs: DataFrame, copy: DataFrame, id_col: str = "doc_id", tree_col: str = "lang",
           fields: Sequence[str] = FIELDS) -> DataFrame:
    """Check a copy of ``docs`` against their manifest, row by row.

    Returns ``id_col``, leaf, subroot, root, proof_sha256 (a digest of the siblings on the row's path), folded_root (what
    the copy's row leads to) and verified.  A row that the copy lacks is not verified; of rows that repeat an id
    there, the one with the greatest digest counts.
    """
    seen = leaves(copy, id_col, tree_col, fields).groupBy(F.col("id").alias("seen_id")).agg(F.max("digest").alias("seen"))
    found = leaves(docs, id_col, tree_col, fields)
    found = found.join(seen, found["id"].eqNullSafe(seen["seen_id"]), "left").drop("seen_id")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    checked = proofs(found).withColumn("folded_root", folded("seen"))
    return checked.select(
        F.col("id").alias(id_col), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
