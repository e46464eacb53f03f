"""Streaming jobs: results equal the batch jobs across micro-batches and restarts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import sales, text
from tallyframe.streaming import jobs
from tallyframe.streaming.sources import arrival_slices, table_stream


def replay_in_order(df, time_col, path, slices):
    """One file a slice, so that a stream taking a file at a time sees them in order."""
    parts = list(arrival_slices(df, time_col, slices))
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(path)
    return len(parts)


def _lines(spark):
    rows = [(f"/c/f{i % 4}.txt", i, f"w{i % 11} W{i % 3}\tx y{i % 2}", f"2013-0{1 + i % 6}-01 00:00:00")
            for i in range(120)]
    return spark.createDataFrame(rows, "path string, line_no long, line string, ingested_at string") \
        .withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def test_word_count_stream_with_restart(spark, tmp_out):
    lines = _lines(spark)
    src = os.path.join(tmp_out, "src")
    first = lines.where(F.month("ingested_at") <= 3)
    rest = lines.where(F.month("ingested_at") > 3)
    assert replay_in_order(first, "ingested_at", f"{src}/corpus_lines.parquet", 3) == 3
    table = os.path.join(tmp_out, "wc")
    jobs.streaming_word_count(table_stream(spark, src, "corpus_lines", 1), table)
    # New files arrive; the restarted query picks up only those.
    replay_in_order(rest, "ingested_at", f"{src}/corpus_lines.parquet", 3)
    jobs.streaming_word_count(table_stream(spark, src, "corpus_lines", 1), table)
    got = {r["word"]: r["count"] for r in jobs.running_word_table(spark, table).collect()}
    assert got == {r["word"]: r["count"] for r in text.word_count(lines).collect()}


def test_sales_stream_keeps_rejects(spark, tmp_out):
    rows = [(f"f{i % 2}", i, f"2013-01-{1 + i % 9:02d} 00:00:00",
             "bad line" if i % 10 == 0 else f"01/01/2013\tS{i % 3}\tc\t{'x' if i % 7 == 0 else i}")
            for i in range(90)]
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, received_at string, line string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    src = os.path.join(tmp_out, "src")
    replay_in_order(ledger, "received_at", f"{src}/shop_ledger.parquet", 4)
    table = os.path.join(tmp_out, "st")
    jobs.streaming_sales_totals(table_stream(spark, src, "shop_ledger", 1), table)
    stored = jobs.running_sales_table(spark, table)
    ok = {(r["shop"], r["category"]): (r["total"], r["lines"])
          for r in stored.where("status = 'ok'").collect()}
    want = {(r["shop"], r["category"]): (r["total"], r["lines"])
            for r in sales.sales_totals_long(ledger).collect()}
    assert ok == want
    rej = {r["status"]: r["lines"] for r in stored.where("status != 'ok'").collect()}
    counts = sales.sales_reject_counts(ledger).collect()[0]
    assert rej == {"bad_line": counts["bad_line"], "bad_amount": counts["bad_amount"]}


def test_watermark_drops_late_records(spark, tmp_out):
    def rec(ts, host="h"):
        return (f"<Event xmlns='n'><EventID>1</EventID><TimeCreated SystemTime='{ts}'/>"
                f"<Computer>{host}</Computer></Event>")
    # Spark drops input rows behind the watermark of the previous micro-batch,
    # so the late record arrives two batches after time has moved on.
    pages = spark.createDataFrame([
        ("/l", 0, "2013-05-01 00:00:00", rec("2013-05-01T00:01:00.0000000Z") + rec("2013-05-01T00:02:00Z")),
        ("/l", 1, "2013-05-02 00:00:00", rec("2013-05-02T00:00:00.0Z")),
        ("/l", 2, "2013-05-03 00:00:00", rec("2013-05-03T00:00:00Z")),
        ("/l", 3, "2013-05-04 00:00:00", rec("2013-05-04T00:00:00Z") + rec("2013-05-01T00:03:00Z")),
        ("/l", 4, "2013-05-05 00:00:00", rec("2013-05-05T00:00:00Z")),
    ], "log_path string, page_no long, received_at string, body string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    src = os.path.join(tmp_out, "src")
    replay_in_order(pages, "received_at", f"{src}/event_log_pages.parquet", 6)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    stream = jobs.event_window_counts(table_stream(spark, src, "event_log_pages", 1))
    jobs.run_windowed(stream, out, ck)
    got = {str(r["window_start"]): r["events"] for r in spark.read.parquet(out).collect()}
    assert got["2013-05-01 00:00:00"] == 2
    assert "2013-05-02 00:00:00" in got


def test_sales_windows_drop_late_lines(spark, tmp_out):
    # Batches arrive daily; one line in the last batch is dated a week back.
    rows = []
    for day in range(1, 7):
        for shop in ("A", "B"):
            rows.append(("f", day * 10 + len(rows), f"2013-03-{day:02d} 23:00:00",
                         f"03/{day:02d}/2013\t{shop}\tc\t{day}"))
    rows.append(("f", 999, "2013-03-06 23:00:00", "02/27/2013\tA\tc\t100"))
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, received_at string, line string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    src = os.path.join(tmp_out, "src")
    replay_in_order(ledger, "received_at", f"{src}/shop_ledger.parquet", 7)
    out, ck = os.path.join(tmp_out, "out"), os.path.join(tmp_out, "ck")
    jobs.run_windowed(jobs.sales_day_windows(table_stream(spark, src, "shop_ledger", 1), "1 day"),
                      out, ck)
    got = {(str(r["sale_date"]), r["shop"]): (r["total"], r["lines"])
           for r in spark.read.parquet(out).collect()}
    assert ("2013-02-27", "a") not in got
    # Every emitted day equals the batch daily totals of the on-time lines.
    on_time = ledger.where(F.col("line_no") != 999)
    want = {(str(r["sale_date"]), r["shop"]): (r["total"], r["lines"])
            for r in sales.sales_daily_totals(on_time).collect()}
    assert got and all(want[k] == v for k, v in got.items())


def test_replay_returns_open_windows_and_drops_late_lines(spark, tmp_out):
    rows = [("f", d, f"2013-03-{d:02d} 23:00:00", f"03/{d:02d}/2013\tA\tc\t{d}") for d in range(1, 13)]
    rows.append(("f", 99, "2013-03-12 23:00:00", "02/01/2013\tA\tc\t100"))
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, received_at string, line string") \
        .withColumn("received_at", F.col("received_at").cast("timestamp_ntz"))
    ledger.write.parquet(f"{tmp_out}/shop_ledger.parquet")
    got = {r.sale_date.isoformat(): r.total for r in jobs.run_sales_windowed_stream(spark, tmp_out).collect()}
    assert got == {f"2013-03-{d:02d}": float(d) for d in range(1, 13)}


def test_replay_of_a_table_without_usable_rows_is_empty(spark, tmp_out):
    ledger = spark.createDataFrame([("f", 1, "no sale", None)],
                                   "source_file string, line_no long, line string, received_at timestamp_ntz")
    ledger.write.parquet(f"{tmp_out}/shop_ledger.parquet")
    assert jobs.run_sales_windowed_stream(spark, tmp_out).collect() == []
