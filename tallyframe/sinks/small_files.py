"""Very many small text files, each opened by the task that needs it.

Spark's own writer makes a folder and a commit for each value that has a file of
its own, and its reader first lists all files in one process.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize

# Files read before their texts are passed on.
READ_TOGETHER = 500


def write_small_files(texts: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``text`` to a file below ``folder``; returns ``group``, ``file`` and its ``path``.

    ``file`` numbers the files of a ``group``, which share a folder.  A task
    that runs again writes the same files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        made = set()
        for batch in batches:
            paths = []
            for group, file, text in zip(*(batch.column(c) for c in ("group", "file", "text")), strict=True):
                place = f"{root}/{hashlib.sha256(group.as_py().encode()).hexdigest()}"
                if place not in made:
                    store.create_dir(place)
                    made.add(place)
                paths.append(f"{place}/{file}.txt")
                with store.open_output_stream(paths[-1], compression=None) as out:
                    out.write(text.as_buffer())
            yield pa.record_batch([batch.column("group"), batch.column("file"), pa.array(paths, pa.string())], ["group", "file", "path"])

    rows = texts.select("group", F.col("file").cast("int").alias("file"), F.col("text").cast("binary").alias("text"))
    return materialize(rows.mapInArrow(write, "group string, file int, path string"))


def read_small_files(files: DataFrame, folder: str) -> DataFrame:
    """``group``, ``file`` and the ``text`` of each file that :func:`write_small_files` returned for ``folder``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for start in range(0, batch.num_rows, READ_TOGETHER):
                part, texts = batch.slice(start, READ_TOGETHER), []
                for path in part.column("path").to_pylist():
                    with store.open_input_stream(path, compression=None) as file:
                        texts.append(file.read())
                yield pa.record_batch([part.column("group"), part.column("file"), pa.array(texts, pa.binary())], ["group", "file", "text"])

    return files.mapInArrow(read, "group string, file int, text binary").withColumn("text", F.col("text").cast("string"))
