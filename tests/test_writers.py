"""Tables and text files written by the jobs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import events, sales, text


def _parts(folder):
    return "".join(open(os.path.join(folder, f)).read() for f in sorted(os.listdir(folder))
                   if f.startswith("part-"))


def test_tuple_lines(spark, tmp_out):
    lines = spark.createDataFrame([("b a, B",), ("",)], "line string")
    out = os.path.join(tmp_out, "t")
    text.write_word_tuples(text.word_count_alnum(lines), out)
    assert sorted(_parts(out).splitlines()) == ["(,1)", "(A,1)", "(B,2)"]


def test_clean_and_quarantine_tables(spark, tmp_out):
    ledger = spark.createDataFrame(
        [("f", 1, "01/02/2013\tS\tC\t1.5"), ("f", 2, "header line"), ("f", 3, "x\tS\tC\tbad")],
        "source_file string, line_no long, line string") \
        .withColumn("received_at", F.lit("2013-01-03 00:00:00").cast("timestamp_ntz"))
    clean, quarantine = os.path.join(tmp_out, "clean"), os.path.join(tmp_out, "q")
    sales.write_clean_and_quarantine(ledger, clean, quarantine)
    got = spark.read.parquet(clean).collect()
    assert [(r["line_no"], r["shop"], r["amount"], str(r["sale_date"])) for r in got] == \
        [(1, "s", 1.5, "2013-01-02")]
    q = sorted((r["line_no"], r["status"], r["line"]) for r in spark.read.parquet(quarantine).collect())
    assert q == [(2, "bad_line", "header line"), (3, "bad_amount", "x\tS\tC\tbad")]


def test_events_and_quarantine_tables(spark, tmp_out):
    good = ("<Event xmlns='n'><EventID>5</EventID><TimeCreated SystemTime='2013-01-01T00:00:00Z'/>"
            "<Computer>h</Computer></Event>")
    pages = spark.createDataFrame([("/l", 0, good + good.replace(">5<", "><"))],
                                  "log_path string, page_no long, body string") \
        .withColumn("received_at", F.lit("2013-01-01 00:00:00").cast("timestamp_ntz"))
    records = events.frame_event_records(pages)
    rec_path = os.path.join(tmp_out, "records")
    events.write_event_records(records, rec_path)
    assert spark.read.parquet(rec_path).count() == 2
    ev, q = os.path.join(tmp_out, "ev"), os.path.join(tmp_out, "q")
    events.write_events_and_quarantine(records, ev, q)
    assert [r["event_id"] for r in spark.read.parquet(ev).collect()] == [5]
    assert [r["reason"] for r in spark.read.parquet(q).collect()] == ["bad_id"]


def test_part_files_are_range_sorted(spark, tmp_out):
    words = [f"{chr(97 + i % 26)}{i % 7}{'é' if i % 5 == 0 else ''}" for i in range(3000)]
    lines = spark.createDataFrame([(" ".join(words[i:i + 30]),) for i in range(0, 3000, 30)],
                                  "line string").repartition(6)
    out = os.path.join(tmp_out, "wc")
    # Tiny input: keep AQE from merging the sort's ranges into one file.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        text.write_word_counts(text.word_count(lines), out)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = [f for f in sorted(os.listdir(out)) if f.startswith("part-")]
    keys = [l.split("\t")[0] for l in _parts(out).splitlines()]
    assert len(parts) > 1
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8")) and len(keys) == len(set(keys))
