"""Connected components of a link table, computed with joins."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize

# Fewer links than this are not worth a task of their own.
LINKS_A_TASK = 1 << 16


def _merge_local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one batch of links: a link from each node to its root."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = parent[up]
                x = up
            return x

        for a, b in zip(batch["node"].tolist(), batch["root"].tolist(), strict=True):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
        found = [(x, root(x)) for x in parent]
        yield pd.DataFrame([f for f in found if f[0] != f[1]], columns=["node", "root"], dtype="int64")


def _merged(links: DataFrame) -> DataFrame:
    """The stored ``links``, merged in no more tasks than their number calls for.

    Links come from joins with many partitions that are nearly empty.  Together
    they meet in one batch, and a small table is settled without any shuffle.
    """
    count = links.coalesce(links.sparkSession.sparkContext.defaultParallelism).count()
    gathered = links.coalesce(max(1, -(-count // LINKS_A_TASK)))
    return materialize(gathered.mapInPandas(_merge_local, "node long, root long"))


def _settled(links: DataFrame) -> bool:
    """Whether each node has one link, to a root that has none: no link can change any more."""
    ends = links.select(F.inline(F.array(F.struct(F.col("node").alias("at"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("root").alias("at"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return ends.groupBy("at").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1 and up > 0").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """``(node, root)``: each linked node but the smallest, and the smallest node it reaches.

    ``links`` has two columns of node numbers.  Links inside a batch are merged
    by union-find, which leaves at most one per node.  Then two steps alternate
    until every node is linked to its root alone: every node points its larger neighbours, then its
    smaller ones, at the smallest node it knows.  The work per round is a
    grouped minimum and a join, so a node with very many links stays spread.
    """
    links = links.toDF("node", "root").where("node <> root")
    links = _merged(materialize(links.mapInPandas(_merge_local, "node long, root long")))
    while not _settled(links):
        both = links.select(F.inline(F.array(F.struct(F.col("node").alias("at"), F.col("root").alias("other")),
                                             F.struct(F.col("root").alias("at"), F.col("node").alias("other")))))
        least = both.groupBy("at").agg(F.min(F.least("at", "other")).alias("least"))
        down = (both.where("other > at").join(least, "at")
                .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())
        least = down.groupBy("node").agg(F.min("root").alias("least"))
        joined = down.join(least, "node")
        links = _merged(materialize(
            joined.where("root <> least").select("root", "least")
            .union(joined.select("node", "least")).toDF("node", "root").distinct()))
    return links
