"""Approximate nearest neighbours by NN-descent and greedy graph search.

The index is a graph that links each vector to near ones.  It starts from
groups around sampled pivots and improves by the rule that a neighbour of a
neighbour is likely a neighbour: around each vector, those linked to it are
compared with each other, and closer links replace farther ones.  A query walks
the graph from its nearest pivot to ever closer vectors.  Equal vectors are one
node, so a vector that very many rows share costs no more than any other.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.operators.rows import materialize
from tallyframe.sources.tables import read_table

LINKS = 32       # links per node
JOINED = 16     # of these, and of those that point at a node, so many meet in a round
POOL = 256       # nodes that a query keeps while it searches
PIVOTS = 2048    # sampled vectors that start the graph and the searches; more in large graphs
GROUP = 256      # nodes that are compared with each other at the start
CHANGED = 0.001  # rounds end once at most this share of the links is new

LINK = T.StructType([T.StructField("node", T.LongType()), T.StructField("other", T.LongType()),
                     T.StructField("distance", T.FloatType())])


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1) if len(lists) else np.empty((0, 1))


@F.arrow_udf(T.DoubleType())
def euclidean(a: pa.Array, b: pa.Array) -> pa.Array:
    """The distance of two vectors in double precision."""
    gap = _matrix(a).astype(np.float64) - _matrix(b).astype(np.float64)
    return pa.array(np.sqrt((gap * gap).sum(axis=1)))


def _nearest_pivots(pivots: list, several: int) -> Column:
    ids = np.array([p.node for p in pivots], np.int64)
    at = np.array([p.vector for p in pivots], np.float32)

    @F.arrow_udf("array<long>")
    def nearest(vectors: pa.Array) -> pa.Array:
        out = []
        for part in np.array_split(_matrix(vectors), len(vectors) // 1024 + 1):
            far = (at * at).sum(1) - 2 * part @ at.T
            out += ids[np.argsort(far, axis=1, kind="stable")[:, :several]].tolist()
        return pa.array(out, pa.list_(pa.int64()))

    return nearest("vector")


@F.arrow_udf(T.ArrayType(LINK))
def _closer_links(groups: pa.Array) -> pa.Array:
    """Links between members of each group that beat a member's farthest link."""
    found, sizes = [], []
    members = groups.flatten()
    nodes = members.field("node").to_numpy()
    reach = members.field("reach").to_numpy()
    vectors = _matrix(members.field("short")) * members.field("scale").to_numpy()[:, None]
    start = 0
    for size in groups.value_lengths().to_pylist():
        own, v = nodes[start:start + size], vectors[start:start + size]
        square = (v * v).sum(1)
        far = np.sqrt(np.maximum(square[:, None] + square - 2 * v @ v.T, 0))
        far[own[:, None] == own] = np.inf
        best = np.argpartition(far, min(LINKS, size - 1), axis=1)[:, :LINKS] if size > 1 else np.empty((size, 0), int)
        row = np.repeat(np.arange(size), best.shape[1])
        other = best.reshape(-1)
        keep = far[row, other] < reach[start:start + size][row]
        found.append((own[row[keep]], own[other[keep]], far[row[keep], other[keep]]))
        sizes.append(int(keep.sum()))
        start += size
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    links = pa.StructArray.from_arrays(
        [pa.array(columns[0]), pa.array(columns[1]), pa.array(columns[2].astype(np.float32))], ["node", "other", "distance"])
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes, dtype=np.int64)], pa.int32()), links)


def _first(rows: DataFrame, key: str, order: list[str], several: int) -> DataFrame:
    """The first rows of each key; Spark cuts each task's rows before the shuffle."""
    place = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= several).drop("_place")


def _shortened(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their vectors as single bytes and a scale.

    Precise enough to choose links by, and a quarter of the data to shuffle;
    a search measures the original vectors.
    """
    scale = F.array_max(F.transform("vector", F.abs)) / 127
    short = F.transform("vector", lambda x: F.round(x / F.col("scale")).cast("byte"))
    return nodes.withColumn("scale", scale.cast("float")).withColumn("short", short).drop("vector")


def _compare(grouped: DataFrame, key: list[str]) -> DataFrame:
    member = F.struct("node", "reach", "scale", "short")
    return (grouped.groupBy(*key).agg(F.collect_list(member).alias("members")).where("size(members) > 1")
            .select(F.explode(_closer_links("members")).alias("link")).select("link.*"))


class NeighbourGraph:
    """``nodes`` of ``(node, vector)``, ``copies`` of ``(node, id)`` and ``links``."""

    def __init__(self, vectors: DataFrame, id_col: str, vector_col: str, copies: int):
        rows = usable_vectors(vectors, id_col, vector_col)
        # The first ids of each distinct vector are all that a search can return.
        self.copies = materialize(_first(rows, "vector", ["id"], copies).withColumn(
            "node", F.min("id").over(Window.partitionBy("vector"))))
        self.nodes = materialize(self.copies.where("node = id").select("node", "vector"))
        count = self.nodes.count()
        self.pivots = (self.nodes.orderBy(F.xxhash64("node")).limit(
            min(max(PIVOTS, 4 * isqrt(count)), count // 64 + 1)).collect())
        if not count:
            self.links = self.nodes.selectExpr("node", "node as other", "cast(0 as float) as distance")
            return
        self.short = materialize(_shortened(self.nodes))
        near = self.nodes.select("node", F.explode(_nearest_pivots(self.pivots, 3)).alias("pivot")).join(
            self.short.withColumn("reach", F.lit(float("inf")).cast("float")), "node")
        sizes = near.groupBy("pivot").agg((F.count("*") / GROUP + 1).cast("long").alias("parts"))
        parts = near.join(sizes, "pivot").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")))
        marked = lambda found, fresh: found.select("node", "other", "distance", F.lit(fresh).alias("fresh"))
        links = self._best(marked(_compare(parts, ["pivot", "part"]), True))
        while links.where("fresh").count() > CHANGED * LINKS * count:
            links = self._best(marked(links, False).union(marked(_compare(self._around(links), ["centre"]), True)))
        self.links = links

    @staticmethod
    def _best(links: DataFrame) -> DataFrame:
        return materialize(_first(links.groupBy("node", "other").agg(F.min("distance").alias("distance"),
                                                                 F.min("fresh").alias("fresh")),
                                  "node", ["distance", "other"], LINKS))

    @staticmethod
    def both_ways(links: DataFrame, several: int = LINKS) -> DataFrame:
        """Each node's nearest links, and the nearest of those that point at it."""
        ahead = _first(links, "node", ["distance", "other"], several)
        back = _first(links, "other", ["distance", "node"], several)
        return ahead.select("node", "other").union(back.select("other", "node")).distinct()

    def _around(self, links: DataFrame) -> DataFrame:
        reach = links.groupBy("node").agg(F.when(F.count("*") >= LINKS, F.max("distance")).otherwise(
            F.lit(float("inf"))).cast("float").alias("reach"))
        known = self.short.join(reach, "node", "left").fillna(float("inf"), "reach")
        around = self.both_ways(links, JOINED).toDF("centre", "node")
        return around.join(known, "node")

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """``(query_id, rank, id, score)``: the nearest ids found for ``(query_id, vector)``.

        A row with the query's own id is no answer to it.
        """
        asked = materialize(queries.toDF("query", "vector"))
        if not self.pivots:
            return asked.selectExpr("query as query_id", "0 as rank", "query as id", "0D as score").limit(0)
        links = materialize(self.both_ways(self.links))
        start = asked.select("query", F.explode(_nearest_pivots(self.pivots, 3)).alias("node"))
        # A query's own vector may be a node, also where the query's id is none of the kept copies.
        own = self.nodes.select("node", F.xxhash64("vector").alias("hash"))
        start = start.union(asked.select("query", F.xxhash64("vector").alias("hash")).join(own, "hash")
                            .select("query", "node")).distinct()
        pool = materialize(self._measured(start, asked).withColumn("walked", F.lit(False)))
        while not pool.where("not walked").isEmpty():
            ahead = pool.where("not walked").select("query", "node")
            reached = (ahead.join(links, "node").select("query", F.col("other").alias("node")).distinct()
                       .join(pool.select("query", "node"), ["query", "node"], "left_anti"))
            pool = materialize(_first(
                pool.withColumn("walked", F.lit(True)).union(
                    self._measured(reached, asked).withColumn("walked", F.lit(False))),
                "query", ["distance", "node"], POOL))
        answers = pool.join(self.copies.select("node", "id"), "node").where("id <> query")
        rank = F.row_number().over(Window.partitionBy("query").orderBy("distance", "id"))
        return (answers.withColumn("rank", rank).where(F.col("rank") <= k)
                .select(F.col("query").alias("query_id"), "rank", "id", F.col("distance").alias("score")))

    def _measured(self, pairs: DataFrame, asked: DataFrame) -> DataFrame:
        return (pairs.join(self.nodes.withColumnRenamed("vector", "at"), "node").join(asked, "query")
                .select("query", "node", euclidean("vector", "at").alias("distance")))


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can be compared.

    Leaves out null ids, and vectors that are null, empty, zero or hold null or
    non-finite components.  Of vectors of several lengths the commonest counts.
    """
    rows = vectors.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector_col}`").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes.size if sizes else 0))


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    graph = NeighbourGraph(vectors, "vec_id", "embedding", copies=11)
    queries = usable_vectors(vectors, "vec_id", "embedding").where("id % 100 = 0")
    return graph.search(queries, 10).withColumnRenamed("id", "vec_id")
