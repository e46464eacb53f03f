"""Stored tables: new files, stops and restarts give the whole result (all rows made up for the tests)."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import sales, text, upserts
from tallyframe.sinks.stored import StoredTable

LINES = "path string, line_no long, line string, ingested_at string"
LEDGER = "source_file string, line_no long, received_at string, line string"


def _deliver(spark, folder, rows, schema):
    """Add a file of rows to the table in ``folder`` and read the table; ``*_at`` columns are times."""
    df = spark.createDataFrame(rows, schema)
    for c in df.columns:
        if c.endswith("_at"):
            df = df.withColumn(c, F.col(c).cast("timestamp_ntz"))
    df.coalesce(1).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture()
def lines(spark, tmp_out):
    rows = [(f"/c/f{i % 3}.txt", i, f"w{i} w{m} The x{i * m % 4}", f"2013-{m:02d}-0{1 + i % 3} 10:00:00")
            for m in range(1, 6) for i in range(6)]
    return _deliver(spark, f"{tmp_out}/lines", rows, LINES)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_merge_resumes(spark, tmp_out, lines):
    whole = _as_dict(text.word_count(lines), "word", "count")
    path = os.path.join(tmp_out, "wc")
    upserts.word_count_merge(lines, path, months_per_commit=1, max_commits=2)
    assert StoredTable(spark, path).applied_batches() == ["2013-01", "2013-02"]
    assert StoredTable(spark, path).applied_files() == set()
    got = upserts.word_count_merge(lines, path, months_per_commit=2)
    assert _as_dict(got, "word", "count") == whole and got.count() == len(whole)
    again = upserts.word_count_merge(lines, path)
    assert _as_dict(again, "word", "count") == whole
    assert StoredTable(spark, path).version() == 4


def test_uncommitted_version_is_ignored(spark, tmp_out, lines):
    path = os.path.join(tmp_out, "wc2")
    upserts.word_count_merge(lines, path, months_per_commit=1, max_commits=1)
    # A run that wrote data but stopped before its commit record.
    spark.createDataFrame([("junk", 99)], "word string, count long") \
        .write.parquet(os.path.join(path, "v00000002", "counts"))
    got = upserts.word_count_merge(lines, path)
    assert _as_dict(got, "word", "count") == _as_dict(text.word_count(lines), "word", "count")


def test_index_refresh_keeps_latest_versions(spark, tmp_out, lines):
    stops = spark.createDataFrame([("the",)], "word string")
    latest = lines.join(lines.groupBy("path").agg(F.max("ingested_at").alias("ingested_at")),
                        ["path", "ingested_at"], "left_semi")
    want = {(r["word"], r["file"]): r["count"] for r in text.term_file_counts(latest, stops).collect()}
    path = os.path.join(tmp_out, "idx")
    upserts.inverted_index_refresh(lines, stops, path, days_per_commit=4, max_commits=3)
    got = upserts.inverted_index_refresh(lines, stops, path, days_per_commit=5)
    assert {(r["word"], r["file"]): r["count"] for r in got.collect()} == want


def test_sales_merge_and_user_latest(spark, tmp_out):
    rows = [(f"f{d % 3}", d, f"2013-01-{d:02d} 08:00:00", f"01/{d:02d}/2013\tS{d % 2}\tC{d % 3}\t{d}.5")
            for d in range(1, 20)]
    ledger = _deliver(spark, f"{tmp_out}/ledger", rows, LEDGER)
    want = {(r["shop"], r["category"]): r["total"] for r in sales.sales_totals_long(ledger).collect()}
    path = os.path.join(tmp_out, "st")
    upserts.sales_totals_merge(ledger, path, days_per_commit=4, max_commits=2)
    got = upserts.sales_totals_merge(ledger, path, days_per_commit=5)
    assert {(r["shop"], r["category"]): r["total"] for r in got.collect()} == want and got.count() == len(want)

    archive = _deliver(spark, f"{tmp_out}/archive", [
        ("/a/regyear=2011/p", 1, "old"), ("/a/regyear=2012/p", 1, "b"), ("/a/regyear=2012/q", 1, "a"),
        ("/a/regyear=2011/p", 2, None), ("/a/regyear=2011/p", None, "x"), ("/b/regyear=2013/p", 3, None),
        ("/b/regyear=2013/p", 3, None)], "file_path string, id long, username string")
    upath = os.path.join(tmp_out, "ul")
    upserts.user_archive_latest(archive, upath, years_per_commit=1, max_commits=1)
    got = upserts.user_archive_latest(archive, upath, years_per_commit=1)
    assert sorted(tuple(r) for r in got.select("id", "username", "regyear").collect()) == \
        [(1, "b", 2012), (2, None, 2011), (3, None, 2013)]


def test_later_files_of_an_applied_month_count(spark, tmp_out):
    path = os.path.join(tmp_out, "late")
    for row in [("/a", 1, "x", "2013-01-01"), ("/b", 1, "x y", "2013-01-09"), ("/b", 2, "x", "2013-01-02")]:
        lines = _deliver(spark, f"{tmp_out}/late lines", [row], LINES)
        got = upserts.word_count_merge(lines, path)
        assert _as_dict(got, "word", "count") == _as_dict(text.word_count(lines), "word", "count")


def test_a_run_reads_new_files_alone(spark, tmp_out):
    folder, path = f"{tmp_out}/lines", f"{tmp_out}/counts"
    upserts.word_count_merge(_deliver(spark, folder, [("/a", 1, "old", "2013-01-01")], LINES), path)
    old = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
    lines = _deliver(spark, folder, [("/a", 2, "new old", "2013-01-01")], LINES)
    with open(f"{folder}/{old}", "wb") as f:
        f.write(b"no longer readable")
    assert _as_dict(upserts.word_count_merge(lines, path), "word", "count") == {"old": 2, "new": 1}


def test_rows_must_come_from_files(spark, tmp_out):
    with pytest.raises(ValueError):
        upserts.word_count_merge(spark.createDataFrame([], LINES), tmp_out)


def test_older_deliveries_and_years_do_not_replace_newer_ones(spark, tmp_out):
    stops = spark.createDataFrame([], "word string")
    path, found = os.path.join(tmp_out, "older"), []
    for row in [("/a", 1, "new", "2013-02-01"), ("/a", 1, "old", "2013-01-01"), ("/a", 1, "", "2013-03-01")]:
        index = upserts.inverted_index_refresh(_deliver(spark, f"{tmp_out}/lines", [row], LINES), stops, path)
        found.append([r.word for r in index.collect()])
    assert found == [["new"], ["new"], [""]]

    users = "file_path string, id long, username string"
    path = os.path.join(tmp_out, "years")
    upserts.user_archive_latest(_deliver(spark, f"{tmp_out}/users", [("/a/regyear=2012/p", 1, "kept")], users), path)
    archive = _deliver(spark, f"{tmp_out}/users", [("/a/regyear=2010/p", 1, "older"), ("/a/regyear=2010/p", 2, "only")], users)
    got = upserts.user_archive_latest(archive, path).select("id", "username", "regyear").collect()
    assert sorted(map(tuple, got)) == [(1, "kept", 2012), (2, "only", 2010)]


@pytest.mark.parametrize("seed,days", [(1, 1), (2, 2), (3, 9)])
def test_corrected_totals_whatever_the_order_of_deliveries(spark, tmp_out, seed, days):
    rnd = random.Random(seed)
    deliveries = []
    for file in ("a", "b", "c"):
        for day in rnd.sample(range(1, 9), 3):
            amounts = [rnd.choice(["1.5", "2", "NaN", "Infinity", "n/a", "7"]) for _ in range(rnd.randrange(1, 5))]
            rows = [(file, n, f"2013-01-0{day}", f"01/01/2013\tS{n % 2}\tC{rnd.randrange(2)}\t{a}") for n, a in enumerate(amounts)]
            deliveries.append([*rows, rows[0], (file, 9, f"2013-01-0{day}", "bad line")])
    rnd.shuffle(deliveries)
    for part in (deliveries[:4], deliveries[4:5], deliveries[5:]):
        ledger = _deliver(spark, f"{tmp_out}/ledger", [r for rows in part for r in rows], LEDGER)
        upserts.sales_corrected_totals(ledger, f"{tmp_out}/t", days, max_commits=2)
        got = upserts.sales_corrected_totals(ledger, f"{tmp_out}/t", days)
    best = {}
    for rows in deliveries:
        best[rows[0][0]] = max(best.get(rows[0][0], rows), rows, key=lambda r: r[0][2])
    kept = spark.createDataFrame([r for rows in best.values() for r in dict.fromkeys(rows)], LEDGER)
    plain = lambda df: sorted((r.shop, r.category, "NaN" if math.isnan(r.total) else r.total, r.lines) for r in df.collect())
    assert plain(got) == plain(sales.sales_totals_long(kept))
    rejects = upserts.corrected_rejects(spark, f"{tmp_out}/t").first()
    assert rejects.asDict() == sales.sales_reject_counts(kept).first().asDict()


def test_corrected_totals_keep_sums_and_not_lines_between_steps(spark, tmp_out, monkeypatch):
    kept = []
    monkeypatch.setattr(upserts, "materialize", lambda df: kept.append(df.count()) or df)
    rows = [("a", n, "2013-01-01", "01/01/2013\tS\tC\t2") for n in range(50)]
    got = upserts.sales_corrected_totals(_deliver(spark, f"{tmp_out}/ledger", rows, LEDGER), f"{tmp_out}/t")
    assert [tuple(r) for r in got.collect()] == [("s", "c", 100.0, 50)] and kept == [1]


def test_archive_follows_the_database(spark, tmp_out):
    schema = "id long, username string, regdate string"
    users = lambda rows: spark.createDataFrame(rows, schema).withColumn("regdate", F.col("regdate").cast("timestamp_ntz"))
    old = spark.createDataFrame([(1, "a", 2011), (1, "a", 2011), (2, "b", 2011), (2, "b2", 2012), (3, None, 2013), (4, "d", 2010),
                                 (None, "x", 2010), (7, "g", 2014)], "id long, username string, regyear int")
    path, change = f"{tmp_out}/archive", lambda df: sorted(map(tuple, df.collect()))
    first = users([(1, "a", "2011-05-01"), (2, "b", "2011-01-01"), (3, "c", "2013-12-31 23:59:59"), (4, "d", None), (5, None, "2014-01-01")])
    assert change(upserts.sync_user_archive(first, path, old)) == [
        (2, "move", 2012, "b2", 2011, "b"), (3, "rename", 2013, None, 2013, "c"), (4, "delete", 2010, "d", None, None),
        (5, "insert", None, None, 2014, None), (7, "delete", 2014, "g", None, None)]
    assert change(upserts.sync_user_archive(first, path, old)) == []
    second = users([(1, "a", "2011-05-01"), (2, "b", "2011-01-01"), (5, None, "2013-01-01")])
    # A run that wrote a year but stopped before its commit record.
    spark.createDataFrame([(9, "junk")], "id long, username string").write.parquet(f"{path}/v00000002/regyear=2011")
    assert change(upserts.sync_user_archive(second, path)) == [
        (3, "delete", 2013, "c", None, None), (5, "move", 2014, None, 2013, None)]
    table = StoredTable(spark, path)
    assert change(upserts.archived_users(table)) == [(1, "a", 2011), (2, "b", 2011), (5, None, 2013)]
    assert table.commits()[-1]["parts"] == ["changes", "regyear=2013", "regyear=2014"]
