"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of one tree per group, and the roots of the groups are leaves
of a last tree.  Each run of ``FANOUT`` neighbouring nodes becomes one parent,
until one node is left.  A row's proof is the list of its siblings on the way
up; with it anyone can tell whether a copy of the row belongs to the dataset.

Leaves lie in blocks that are whole subtrees.  The levels above the blocks are
built by a butterfly exchange: in each round up to ``FANOUT`` blocks swap the
roots of the subtrees that they stand for, and each of them hashes their parent
for itself.  A block so meets all siblings of its ancestors on the way up, and
nothing has to travel down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 over the fields, each as its UTF-8 length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return _hash(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the siblings in ``proof``."""
    return F.aggregate(proof, leaf, lambda node, level: _hash(F.concat(level["left"], node, level["right"])))


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``position`` in their tree and its number of leaves, ``total``.

    Sorted partitions number their own rows; only the counts of each tree in
    each partition are summed up.
    """
    order = ["tree", "key", "leaf"]
    placed = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id())
                         .withColumn("part", F.shiftright("place", 33)))
    runs = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("count"))
    tree = Window.partitionBy("tree")
    runs = runs.select("tree", "part", F.sum("count").over(tree).alias("total"), (
        F.sum("count").over(tree.orderBy("part")) - F.col("count") - F.col("first")).alias("shift"))
    return placed.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift"))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda i: _hash(F.array_join(F.slice(level, i * FANOUT + 1, FANOUT), "")))


def _blocks(leaves: DataFrame) -> DataFrame:
    """Subtrees of up to ``BLOCK`` leaves: ``(tree, block, blocks, members, levels, root)``.

    ``levels`` are the nodes of the subtree below its root.
    """
    blocks = _numbered(leaves).groupBy("tree", "total", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", "leaf", "row"))).alias("members"))
    blocks = blocks.withColumn("level_0", F.col("members.leaf"))
    for i in range(BLOCK_LEVELS):
        blocks = blocks.withColumn(f"level_{i + 1}", _parents(F.col(f"level_{i}")))
    # A tree ends below the full height of a block if it has one node there.
    height = sum((F.col("total") > FANOUT ** i).cast("int") for i in range(BLOCK_LEVELS))
    levels = F.array(*[f"level_{i}" for i in range(BLOCK_LEVELS + 1)])
    return blocks.select("tree", "block", F.ceil(F.col("total") / BLOCK).alias("blocks"), "members",
                         F.slice(levels, F.lit(1), height).alias("levels"), levels[height][0].alias("root"))


def _siblings(nodes: Column, at: Column) -> Column:
    """The nodes beside place ``at`` of one run, joined on either side."""
    return F.struct(F.array_join(F.slice(nodes, F.lit(1), at), "").alias("left"),
                    F.array_join(F.slice(nodes, at + 2, F.lit(FANOUT)), "").alias("right"))


def _swap_roots(state: DataFrame, step: int) -> DataFrame:
    """One round of the exchange between blocks that stand for subtrees of ``step`` blocks.

    Partners have the same place in neighbouring subtrees.  The last subtree of
    a tree may hold fewer blocks; those then also send their root to the
    partners of the missing ones.
    """
    node, lane = F.floor(F.col("block") / step), F.col("block") % step
    present = F.least(F.lit(step), F.col("blocks") - node * step)
    unfinished = F.col("blocks") > step
    sent = state.select("*", node.alias("node"), lane.alias("own"), F.explode(
        F.when(unfinished, F.sequence(lane, F.lit(step - 1).cast("long"), present)).otherwise(F.array(lane))).alias("lane"))
    met = sent.groupBy("tree", "blocks", F.floor(F.col("node") / FANOUT).alias("parent"), "lane").agg(
        F.array_sort(F.collect_list(F.struct("node", "root", "block", "path", (F.col("own") == F.col("lane")).alias("own"))))
        .alias("met"))
    roots = F.col("met.root")
    return (met.select("tree", "blocks", roots.alias("roots"),
                       F.when(unfinished, _hash(F.array_join(roots, ""))).otherwise(roots[0]).alias("root"),
                       F.posexplode("met").alias("at", "one"))
            .where("one.own").select("tree", F.col("one.block").alias("block"), "blocks", "root",
                                     F.when(unfinished, F.concat("one.path", F.array(_siblings(F.col("roots"), F.col("at")))))
                                     .otherwise(F.col("one.path")).alias("path")))


def _proven(leaves: DataFrame) -> DataFrame:
    """The blocks of ``leaves`` with the root of their tree and their own ``path`` to it."""
    blocks = materialize(_blocks(leaves))
    state = blocks.select("tree", "block", "blocks", "root", F.expr("array()").cast(
        "array<struct<left: string, right: string>>").alias("path"))
    step, most = 1, blocks.agg(F.max("blocks")).first()[0] or 0
    while step < most:
        state = _swap_roots(state, step)
        step *= FANOUT
    return blocks.drop("root", "blocks").join(state.drop("blocks"), ["tree", "block"])


def _rows(blocks: DataFrame, *columns: str) -> DataFrame:
    """The leaves of all blocks, each with its whole proof and the named columns of its block."""
    def proof(at: Column) -> Column:
        def level(nodes: Column, i: Column) -> Column:
            place = F.floor(at / F.pow(F.lit(FANOUT), i)).cast("int")
            run = F.slice(nodes, place - place % FANOUT + 1, F.lit(FANOUT))
            return _siblings(run, place % FANOUT)
        return F.concat(F.transform("levels", level), F.col("path"))

    members = F.transform("members", lambda m, i: F.struct(m["row"].alias("row"), m["leaf"].alias("leaf"), proof(i).alias("proof")))
    return blocks.select(*columns, F.inline(members))


def merkle_proofs(rows: DataFrame, group: str, key: str, leaf: str = "leaf") -> DataFrame:
    """``rows`` with their ``subroot``, the ``root`` of all and their ``proof``.

    Every group has a tree over the hashes in column ``leaf``, ordered by
    ``key``; the groups follow by the bytes of their names, rows without a
    group first.  ``proof`` holds per level the joined siblings ``left`` and
    ``right`` of the node, for :func:`fold`.  Repeated rows are leaves of their
    own, rows without a key come first, and an empty table has no proofs.
    Columns of ``rows`` that are named like the results are replaced.
    """
    # Names start with a mark, so that no name is equal to a missing one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(f"`{key}`").alias("key"), F.col(f"`{leaf}`").alias("leaf"),
                         F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    groups = _proven(leaves)
    subroots = groups.where("block = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree").alias("row"))
    top = _rows(_proven(subroots), "root").select(
        F.col("row.tree").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("proof").alias("above"))
    joined = groups.drop("root").join(top, "tree").withColumn("path", F.concat("path", "above"))
    kept = [F.col(f"row.`{c}`") for c in rows.columns if c not in ("subroot", "root", "proof")]
    return _rows(joined, "subroot", "root").select(*kept, "subroot", "root", "proof")
