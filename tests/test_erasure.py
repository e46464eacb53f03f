"""Erasing users from stored archive files."""

from __future__ import annotations

import pytest

from conftest import rows
from tallyframe.plans import erasure

# Made-up users.
ARCHIVE = [("y=1/a", 1, "ann"), ("y=1/a", 2, "bob"), ("y=1/a", None, "nobody"), ("y=1/b", 1, "ann"), ("y=2/c", 3, None),
           ("y=2/c", 3, None), ("7", 4, "dan")]


@pytest.fixture()
def stored(spark, tmp_out):
    erasure.store_archive_files(spark.createDataFrame(ARCHIVE, "file_path string, id long, username string"), tmp_out)
    return tmp_out


def file_names(spark, path):
    return {f for f in spark.read.schema(erasure.SCHEMA).parquet(path).inputFiles()}


def test_only_files_with_erased_users_are_rewritten(spark, stored):
    before = file_names(spark, stored)
    ids = spark.createDataFrame([(1,), (1,), (99,), (None,)], "id long")
    assert rows(erasure.erase_archived_users(ids, stored)) == [("y=1/a", 1, 2), ("y=1/b", 1, 0)]
    left = erasure.read_archive_files(spark, stored)
    assert sorted(map(tuple, left.collect()), key=str) == sorted([r for r in ARCHIVE if r[1] != 1], key=str)
    assert len(before & file_names(spark, stored)) == 2  # y=2/c and 7
    assert rows(erasure.erase_archived_users(ids, stored)) == []


def test_a_stopped_erasure_is_finished_by_the_next_run(spark, stored, monkeypatch):
    ids = spark.createDataFrame([(3,), (2,)], "id long")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        def stop(*_):
            raise OSError("stopped")
        patch.setattr(erasure, "_overwrite_files", stop)
        erasure.erase_archived_users(ids, stored)
    assert rows(erasure.erase_archived_users(ids, stored)) == []
    assert {r.id for r in erasure.read_archive_files(spark, stored).collect()} == {1, None, 4}
