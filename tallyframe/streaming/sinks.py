"""Exactly-once micro-batch sinks.

Both sinks write each micro-batch under its own ``epoch=N`` folder with
dynamic partition overwrite, so a micro-batch replayed after a failure
replaces its own earlier output instead of adding to it.  Running totals are
kept as a change log: each epoch holds only the keys it updated, with their
new full values, and a reader takes each key's row from its latest epoch.
Work per micro-batch is proportional to the keys it touched, not to the
size of the whole table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def append_epochs(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch under ``epoch=N``."""
    def apply(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(epoch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("epoch").parquet(path))
    return apply


def record_updates(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink for ``update`` mode: the epoch's changed keys."""
    return append_epochs(path)


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current table of a change log: each key's row from its latest epoch.

    Keys compare null-safely (a null key is one key), as grouping does.
    """
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    # Epochs without rows leave no file to take a schema from.
    updates = spark.read.schema(f"{schema}, epoch long").parquet(path)
    w = Window.partitionBy(*keys).orderBy(F.col("epoch").desc())
    latest = updates.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.drop("_r", "epoch")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
