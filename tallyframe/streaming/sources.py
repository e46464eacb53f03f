"""Streaming sources over parquet tables, and ordered replay of history."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import wall_micros
from tallyframe.sources.tables import table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


# New files that a micro-batch reads at most, so that a first run over a large
# table does not take all of it at once.
FILES_PER_BATCH = 1000


def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream of its parquet files.

    A folder table is read as it grows; a single-file table is picked out of
    ``root`` with a file-name filter.  The schema comes from the table itself.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = (spark.readStream.schema(schema).format("parquet")
              .option("maxFilesPerTrigger", str(max_files_per_trigger)))
    if _is_dir(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(root.rstrip("/"))


def arrival_slices(df: DataFrame, time_col: str, slices: int = 8) -> Iterator[DataFrame]:
    """Cut a table into up to ``slices`` parts by arrival time, oldest first.

    Appended one after another to a stream's source they replay history, for
    a backfill or to check lateness rules.  The bounds are approximate
    quantiles of ``time_col`` (a wall time), so the parts are balanced; every
    row falls into exactly one, and each part's filter reaches the scan.
    """
    probs = [i / slices for i in range(1, slices)]
    cuts = df.select(wall_micros(F.col(time_col)).alias("_t")).approxQuantile("_t", probs, 0.001)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    bounds = [F.timestamp_add("MICROSECOND", F.lit(int(cut)), epoch) for cut in sorted(set(cuts))]
    at = F.col(time_col)
    if not bounds:
        yield df
        return
    yield df.where(at.isNull() | (at < bounds[0]))
    for low, high in zip(bounds, bounds[1:]):
        yield df.where((at >= low) & (at < high))
    yield df.where(at >= bounds[-1])
