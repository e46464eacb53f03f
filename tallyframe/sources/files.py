"""Text file sources: lines, lines tagged with their file, word lists and
records framed between two literal tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.text import decoded_file_name


def _paths(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def scan_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of a file, folder or glob (any URI Spark reads) as ``line``."""
    return spark.read.text(_paths(paths)).withColumnRenamed("value", "line")


def scan_lines_with_file(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines tagged with the base name of their file: ``(file, line)``."""
    df = spark.read.text(_paths(paths))
    return df.select(decoded_file_name(F.col("_metadata.file_name")).alias("file"),
                     F.col("value").alias("line"))


def scan_word_list(spark: SparkSession, path: str) -> DataFrame:
    """A word list, one verbatim entry per line (nothing trimmed or folded)."""
    return spark.read.text(path).withColumnRenamed("value", "word")


def scan_tagged_records(spark: SparkSession, paths: str | Sequence[str],
                        start: str, end: str) -> DataFrame:
    """Splittable scan of records between two literal tags in uncompressed text files.

    The files are read with the end tag as the separator, so the reader's own
    split handling gives every piece to exactly one task however the files are
    split.  A piece holds at most one record, from its first start tag on;
    start tags after that are part of the record.  What lies before it, such as
    the rest of a record that a rotated log begins with, is dropped.

    What follows a file's last end tag is a truncated record or none at all.
    The reader does not tell it from a complete piece, but the sizes do: with
    an end tag after every piece, such a file would be longer than it is.
    """
    value = F.col("value")
    pieces = spark.read.option("lineSep", end).text(_paths(paths)).select(
        "value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
        F.struct(F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("piece")).alias("at"))
    closed = F.sum(F.octet_length(value) + len(end.encode()))
    tails = (pieces.groupBy("path").agg((closed > F.max("size")).alias("open"), F.max("at").alias("at"))
             .where("open").select("path", "at"))
    # At most a row per file, as in the file listing that the driver holds anyway.
    whole = pieces.join(F.broadcast(tails), ["path", "at"], "left_anti")
    first = F.locate(start, value)
    return whole.where(first > 0).select(F.concat(F.substring(value, first, F.length(value)), F.lit(end)).alias("record"))


def union_inputs(dfs: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL of any number of inputs with the same columns, by name."""
    if not dfs:
        raise ValueError("no inputs")
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out
