"""Unquoted text outputs (``key<TAB>value`` and ``(KEY,count)`` lines).

Spark's CSV writer quotes empty keys and escapes quotes, so lines are built
with ``concat`` and written with the text writer instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _to_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kv_lines(df: DataFrame, key: str | Column, value: str | Column) -> DataFrame:
    """``key<TAB>value`` lines (column ``value``) plus the key to order by."""
    k = _to_col(key).cast("string")
    return df.select(F.concat(k, F.lit("\t"), _to_col(value).cast("string")).alias("value"),
                     k.alias("_key"))


def order_by_key(df: DataFrame, key: str | Column) -> DataFrame:
    """Rows ordered by the key's bytes (Spark compares strings as UTF-8 bytes)."""
    return df.orderBy(_to_col(key).cast("string"))


def write_kv_text(df: DataFrame, key: str | Column, value: str | Column, path: str,
                  single_file: bool = False, mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines ordered by the key's bytes.

    The default writes range-sorted part files (part order follows key order);
    ``single_file`` gives the one sorted file a single reducer would write.
    An existing output folder is an error unless ``mode`` says otherwise.
    """
    lines = kv_lines(df, key, value)
    ordered = lines.repartition(1).sortWithinPartitions("_key") if single_file else lines.orderBy("_key")
    ordered.select("value").write.mode(mode).text(path)


def write_tuple_text(df: DataFrame, key: str, value: str, path: str,
                     mode: str = "errorifexists") -> None:
    """Write ``(KEY,count)`` lines in any order."""
    (df.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value"))
       .write.mode(mode).text(path))


def write_lines(df: DataFrame, column: str, path: str, mode: str = "errorifexists") -> None:
    df.select(F.col(column).alias("value")).write.mode(mode).text(path)
