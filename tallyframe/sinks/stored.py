"""Tables kept current by applying new input files, with a log of what was applied.

A stored table lives in one folder:

* ``v00000001/<part>/`` ... one parquet folder per part and committed version;
* ``_log/00000001.json`` ... one commit record per version naming the input
  files and batches it applied and the parts it wrote.

A version's data is written first and becomes visible only when its commit
record is created, which fails if the record already exists.  A run that
stops between the two leaves an uncommitted folder that the next run simply
rewrites, so every batch is applied exactly once however often a job is
stopped and restarted.  Parts are either *state* (the latest committed
version holds the whole table) or *appended* (the table is the union of the
part over all committed versions).
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class StoredTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.path).getFileSystem(conf)
        self._commits: list[dict] | None = None

    # -------------------------------------------------------------- log
    def _log_dir(self):
        return self._Path(f"{self.path}/_log")

    def commits(self) -> list[dict]:
        """Commit records in version order (read once per object)."""
        if self._commits is None:
            self._commits = self._read_commits()
        return list(self._commits)

    def _read_commits(self) -> list[dict]:
        log_dir = self._log_dir()
        if not self._fs.exists(log_dir):
            return []
        records = []
        for status in self._fs.listStatus(log_dir):
            name = status.getPath().getName()
            if not name.endswith(".json"):
                continue
            stream = self._fs.open(status.getPath())
            try:
                data = bytes(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
                             .toByteArray(stream))
            finally:
                stream.close()
            records.append(json.loads(data.decode("utf-8")))
        return sorted(records, key=lambda r: r["version"])

    def version(self) -> int:
        commits = self.commits()
        return commits[-1]["version"] if commits else 0

    def applied_batches(self) -> list[str]:
        return [b for c in self.commits() for b in c["batches"]]

    def applied_files(self) -> set[str]:
        """Input files of which every batch was applied."""
        return {f for c in self.commits() if not c["left"] for f in c["files"]}

    def unfinished(self) -> tuple[list[str], list[str]]:
        """The input files that a stopped run was applying, and the batches it left."""
        last = self.commits()[-1:]
        return (last[0]["files"], last[0]["left"]) if last and last[0]["left"] else ([], [])

    def _part_path(self, version: int, part: str) -> str:
        return f"{self.path}/v{version:08d}/{part}"

    # -------------------------------------------------------------- read
    def read_state(self, part: str) -> DataFrame | None:
        """The latest committed version of a state part, or None."""
        for c in reversed(self.commits()):
            if part in c["parts"]:
                return self.spark.read.parquet(self._part_path(c["version"], part))
        return None

    def read_appended(self, part: str) -> DataFrame | None:
        """The union of an appended part over all committed versions."""
        paths = [self._part_path(c["version"], part) for c in self.commits()
                 if part in c["parts"]]
        return self.spark.read.parquet(*paths) if paths else None

    # -------------------------------------------------------------- write
    def commit(self, parts: dict[str, DataFrame], batches: Iterable[str] = (), files: Iterable[str] = (),
               left: Iterable[str] = ()) -> int:
        """Write ``parts`` as the next version.

        Records that ``batches`` of the input ``files`` were applied and which are ``left``.
        """
        version = self.version() + 1
        for part, df in parts.items():
            df.write.mode("overwrite").parquet(self._part_path(version, part))
        record = {"version": version, "batches": [str(b) for b in batches],
                  "parts": sorted(parts), "files": list(files), "left": list(left)}
        target = self._Path(f"{self.path}/_log/{version:08d}.json")
        stream = self._fs.create(target, False)
        try:
            stream.write(bytearray(json.dumps(record).encode("utf-8")))
        finally:
            stream.close()
        self._commits = None
        return version


def apply_new_files(table: StoredTable, rows: DataFrame, batch: Column, within: Callable[[list[str]], Column],
                    build: Callable[[DataFrame], dict[str, DataFrame]], batches_per_commit: int,
                    max_commits: int | None = None) -> None:
    """Apply the rows of input files that ``table`` has not seen yet, oldest batch first.

    ``rows`` is a table read from files, which are never rewritten once they
    are there; those applied before are not read again.  Each row of a new file
    belongs to the batch that ``batch`` names, and rows of no batch are left out.
    ``build`` returns the parts of the next version, given the rows of up to
    ``batches_per_commit`` consecutive batches, which ``within`` selects.
    ``max_commits`` stops early, as a scheduled run with a time budget would;
    the next run resumes.
    """
    # Rows name local files with one slash, the listing with three.
    present = {f.replace("file:///", "file:/", 1) for f in rows.inputFiles()}
    if not present:
        raise ValueError("the rows must be read from files")
    commits = 0
    while max_commits is None or commits < max_commits:
        files, left = table.unfinished()
        if not left:
            files = sorted(present - table.applied_files())
        if not files:
            return
        fresh = rows.where(F.col("_metadata.file_path").isin(files))
        if not left:  # days, months or years: a short list
            found = fresh.select(batch.cast("string").alias("batch")).where("batch is not null").distinct()
            left = sorted(r.batch for r in found.collect())
        group, left = left[:batches_per_commit], left[batches_per_commit:]
        table.commit(build(fresh.where(within(group))) if group else {}, group, files, left)
        commits += 1
