"""Keyed counts, nested maps, map merging and per-group rankings.

Aggregations stay flat (key, subkey, value) until the very end: Spark then
combines partial results map-side before the shuffle, and a key's map is only
built once its entries are final.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_key(df: DataFrame, key: str | Sequence[str], weight: str | None = None,
                 name: str = "count") -> DataFrame:
    """Rows per key, or the sum of partial counts in ``weight``."""
    keys = [key] if isinstance(key, str) else list(key)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight).cast("bigint")
    return df.groupBy(*keys).agg(agg.alias(name))


def nest_to_map(df: DataFrame, key: str, subkey: str, value: str,
                name: str = "map") -> DataFrame:
    """Gather each key's ``(subkey, value)`` rows into one map column.

    Entries are ordered by subkey bytes.  The rows must already be unique per
    (key, subkey); every key's map lives in one row, like any nested value.
    """
    entry = F.struct(F.col(subkey).alias("key"), F.col(value).alias("value"))
    return (df.groupBy(key)
              .agg(F.map_from_entries(F.array_sort(F.collect_list(entry))).alias(name)))


def merge_maps(df: DataFrame, key: str, map_col: str, name: str | None = None) -> DataFrame:
    """Add maps of one key entry by entry (partial results merge into one)."""
    flat = df.select(key, F.explode(map_col).alias("_sub", "_val"))
    summed = flat.groupBy(key, "_sub").agg(F.sum("_val").alias("_val"))
    return nest_to_map(summed, key, "_sub", "_val", name or map_col)


def explode_map(df: DataFrame, key: str, map_col: str, subkey: str, value: str) -> DataFrame:
    """Long form of a map column: one ``(key, subkey, value)`` row per entry."""
    return df.select(key, F.explode(map_col).alias(subkey, value))


def top_k_per_group(df: DataFrame, group: str | Sequence[str], order: Sequence[Column],
                    k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order`` with their 1-based rank.

    ``row_number() <= k`` lets Spark cut each group to k rows inside every
    task before the shuffle (window group limit), so a hot group costs at most
    k rows per task.
    """
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
              .where(F.col(rank_name) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The global first ``k`` rows by ``order``, ranked 1..k.

    The limit runs as a distributed take-ordered (each task keeps k rows), and
    only those k rows are ranked.
    """
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_name, F.row_number().over(w))
