"""Erase users from an archive kept as files, rewriting only the files that hold them.

The archive is a folder of Parquet files with a sub-folder per archive file,
named by ``file_path``.  An erasure first commits the rows that stay in the
touched files to a log inside the folder, then overwrites those files from it.
A run that stops in between is finished by the next one, from the same
log.  No copy of an erased row is left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize
from tallyframe.session import fresh_dir
from tallyframe.sinks.stored import StoredTable
from tallyframe.sources.tables import read_table

# A file that lost all rows keeps one that is not ``present``, since Spark only overwrites folders that get rows.
SCHEMA = "id long, username string, present boolean, file_path string"


def _overwrite_files(rows: DataFrame, path: str) -> None:
    (rows.repartition("file_path").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("file_path").parquet(path))


def store_archive_files(archive: DataFrame, path: str) -> None:
    """Store the rows ``(file_path, id, username)``, replacing files that are there already."""
    _overwrite_files(archive.select("id", "username", F.lit(True).alias("present"), "file_path"), path)


def read_archive_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows ``(file_path, id, username)``."""
    return spark.read.schema(SCHEMA).parquet(path).where("present").select("file_path", "id", "username")


def _finish_erasure(log: StoredTable, path: str) -> None:
    """Overwrite the touched files, if the last erasure in the log has not done so."""
    last = log.commits()[-1:]
    if last and "kept" in last[0]["parts"]:
        _overwrite_files(log.read_state("kept"), path)
        log.commit({})


def erase_archived_users(ids: DataFrame, path: str) -> DataFrame:
    """Erase the users whose ids are in the first column of ``ids`` from the archive at ``path``.

    Returns ``(file_path, removed, kept)`` for each file that held one.  Rows
    without an id stay, and null, repeated or unknown ids change nothing.
    """
    spark = ids.sparkSession
    log = StoredTable(spark, f"{path}/_erasures")
    _finish_erasure(log, path)
    wanted = ids.select(F.col(ids.columns[0]).cast("long").alias("id")).where("id is not null").distinct()
    archive = read_archive_files(spark, path)
    touched = materialize(archive.join(wanted, "id", "left_semi").groupBy("file_path").agg(F.count("*").alias("removed")))
    if touched.isEmpty():
        return touched.withColumn("kept", F.lit(0).cast("long"))
    # The join leaves rows with a null id in place.
    kept = archive.join(touched, "file_path", "left_semi").join(wanted, "id", "left_anti")
    kept = materialize(kept.select("id", "username", F.lit(True).alias("present"), "file_path"))
    left = touched.join(kept.groupBy("file_path").agg(F.count("*").alias("kept")), "file_path", "left").fillna(0, ["kept"])
    left = materialize(left.select("file_path", "removed", "kept"))
    emptied = left.where("kept = 0").select(F.lit(None).cast("long").alias("id"), F.lit(None).cast("string").alias("username"),
                                           F.lit(False).alias("present"), "file_path")
    log.commit({"kept": kept.unionByName(emptied)})
    _finish_erasure(log, path)
    return left


def run_erase_archived_users(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive, then erase the site's users who no longer have a name."""
    path = fresh_dir(spark, "erase_archived_users")
    store_archive_files(read_table(spark, root, "user_archive"), path)
    return erase_archived_users(read_table(spark, root, "site_users").where("username is null").select("id"), path)
