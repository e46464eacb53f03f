"""Record framing, element text and the event reports (log records made up for the tests)."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tallyframe.functions.xml import tag_attribute
from tallyframe.plans import events
from tallyframe.sources.files import scan_tagged_records

REC = "<Event><System><EventID>4672</EventID></System></Event>"


def _records(spark, recs):
    return spark.createDataFrame([(r,) for r in recs], "record string")


def test_element_text_and_counts(spark):
    recs = [REC.replace("4672", v) for v in ["4672"] * 4 + ["4673"] * 4]
    counts = {r["value"]: r["count"] for r in events.event_counts(_records(spark, recs)).collect()}
    assert counts == {"4672": 4, "4673": 4}


@pytest.mark.parametrize("record,value", [
    ("<Event><EventID> a&amp;b</EventID></Event>", " a&amp;b"),
    ("<Event><EventID></EventID></Event>", ""),
    ("<Event><EventID>1</EventID><EventID>2</EventID></Event>", "1"),
    ('<Event><EventID Qualifiers="16384">7036</EventID></Event>', "7036"),
    ("<Event><EventIDs>9</EventIDs></Event>", None),
    ("<Event><System/></Event>", None),
])
def test_element_cases(spark, record, value):
    got = events.element_values(_records(spark, [record])).collect()[0]["value"]
    assert got == value


def test_stats_count_missing(spark):
    recs = [REC, REC, "<Event><x/></Event>", REC.replace("4672", "")]
    s = events.event_stats(_records(spark, recs)).collect()[0]
    assert (s["num_events"], s["num_event_ids"], s["missing"]) == (3, 2, 1)


def _page(body):
    return ("/l/a.xml", 0, body)


def test_framing_in_a_column(spark):
    body = ("<?xml version='1.0'?>\n<Events>\n<Event xmlns='a'><EventID>1</EventID></Event>"
            "<!-- note --><Event xmlns='a'>\n<EventID>2</EventID>\n</Event>"
            "<Event xmlns='a'><EventID>3</Event")
    pages = spark.createDataFrame([_page(body), _page(body)], "log_path string, page_no long, body string") \
        .withColumn("received_at", F.lit("2014-01-01 00:00:00").cast("timestamp_ntz"))
    recs = events.frame_event_records(pages).collect()
    assert [r["record_no"] for r in recs] == [1, 2, 1, 2]
    assert recs[1]["record"] == "<Event xmlns='a'>\n<EventID>2</EventID>\n</Event>"
    q = events.event_record_quality(pages).collect()[0]
    assert (q["pages"], q["records"], q["truncated"], q["missing_id"], q["bad_id"]) == (2, 4, 2, 0, 0)


def test_file_scan_is_split_invariant(spark, tmp_out):
    path = os.path.join(tmp_out, "log.xml")
    parts = ["<?xml version='1.0'?><Events>\n"]
    for i in range(300):
        parts.append(f"<Event xmlns='n'>\n  <EventID>{i % 7}</EventID>\n  <Data>{'x' * (i % 50)}</Data>\n</Event>\n")
    parts.append("<Event xmlns='n'><EventID>99</EventID>")  # truncated tail
    with open(path, "w") as fh:
        fh.write("".join(parts))
    results = []
    for max_bytes in ("128", "4096", "134217728"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", max_bytes)
        recs = scan_tagged_records(spark, path, "<Event xmlns=", "</Event>")
        results.append(sorted(r["record"] for r in recs.collect()))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(results[0]) == 300
    assert results[0] == results[1] == results[2]


def test_typed_fields_and_quarantine(spark):
    good = ("<Event xmlns='n'><System><Provider Name='Net'/><EventID Qualifiers='1'> 4624\n</EventID>"
            "<Level>4</Level><TimeCreated SystemTime='2013-01-04T00:23:48.8150019Z'/>"
            "<EventRecordID>1000</EventRecordID><Computer>h1</Computer></System><EventData>"
            "<Data Name='SubjectUserName'>u1</Data><Data Name='Message'>a &lt;b&gt; &amp;amp;</Data>"
            "</EventData></Event>")
    bad_id = good.replace(" 4624\n", "46x")
    no_time = good.replace("SystemTime='2013-01-04T00:23:48.8150019Z'", "")
    pages = spark.createDataFrame([("/l", 0, good + bad_id + no_time)],
                                  "log_path string, page_no long, body string") \
        .withColumn("received_at", F.lit("2014-01-01 00:00:00").cast("timestamp_ntz"))
    recs = events.frame_event_records(pages)
    ev = events.extract_event_fields(recs).collect()
    assert len(ev) == 1
    e = ev[0]
    assert (e["event_id"], e["host"], e["level"], e["record_id"], e["provider"], e["user"]) == \
        (4624, "h1", 4, 1000, "Net", "u1")
    assert str(e["created_at"]) == "2013-01-04 00:23:48.815001"
    assert e["message"] == "a <b> &amp;"
    reasons = sorted(r["reason"] for r in events.event_quarantine(recs).collect())
    assert reasons == ["bad_id", "bad_time"]


def test_sessions_cross_day_boundaries(spark):
    times = ["2013-01-01 23:50:00", "2013-01-02 00:10:00", "2013-01-02 00:39:59",
             "2013-01-02 01:20:00", "2013-01-02 01:20:00", "2013-01-03 00:00:00"]
    ev = spark.createDataFrame([("h", t) for t in times] + [(None, times[0])],
                               "host string, created_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    got = sorted((str(r["session_start"]), str(r["session_end"]), r["events"])
                 for r in events.event_host_sessions(ev).collect())
    assert got == [("2013-01-01 23:50:00", "2013-01-02 00:39:59", 3),
                   ("2013-01-02 01:20:00", "2013-01-02 01:20:00", 2),
                   ("2013-01-03 00:00:00", "2013-01-03 00:00:00", 1)]


@pytest.mark.parametrize("gap", [30, 10])
def test_sessions_match_brute_force(spark, gap):
    import datetime as dt
    import random
    rnd = random.Random(5 + gap)
    base = dt.datetime(2013, 6, 1)
    steps = [dt.timedelta(minutes=gap), dt.timedelta(minutes=gap, microseconds=1),
             dt.timedelta(0), dt.timedelta(minutes=7), dt.timedelta(hours=5)]
    rows = []
    for host in ("a", "b"):
        t = base
        for _ in range(300):
            t += rnd.choice(steps)
            rows.append((host, t))
    rnd.shuffle(rows)
    want = set()
    for host in ("a", "b"):
        times = sorted(t for h, t in rows if h == host)
        start = prev = times[0]
        n = 0
        for t in times:
            if t - prev > dt.timedelta(minutes=gap):
                want.add((host, start, prev, n))
                start, n = t, 0
            prev = t
            n += 1
        want.add((host, start, prev, n))
    ev = spark.createDataFrame(rows, "host string, created_at timestamp_ntz")
    got = {(r["host"], r["session_start"], r["session_end"], r["events"])
           for r in events.event_host_sessions(ev, gap_minutes=gap).collect()}
    assert got == want


def test_missing_element_policy(spark):
    recs = _records(spark, [REC, "<Event><System/></Event>"])
    assert {r["value"]: r["count"] for r in events.event_counts(recs).collect()} == {"4672": 1}
    with pytest.raises(Exception):
        events.event_counts(recs, on_missing="raise").collect()


def test_a_file_that_starts_inside_a_record_gives_only_whole_ones(spark, tmp_out):
    whole = "".join(f"<Event xmlns='n'><EventID>{i}</EventID></Event>\n" for i in range(40))
    for name in ("a", "b"):
        with open(f"{tmp_out}/{name}.xml", "w") as f:
            f.write("<EventID>777</EventID></Event>" + whole + "<Event xmlns='n'><EventID>888</Eve")
    try:
        for size in ("64", "700", "134217728"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            counts = events.event_counts(scan_tagged_records(spark, tmp_out, "<Event xmlns=", "</Event>"))
            assert {r["value"]: r["count"] for r in counts.collect()} == {str(i): 2 for i in range(40)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_only_the_named_fields_are_parsed(spark, data_dir):
    plan = events.run_event_host_sessions(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "Computer" in plan and "Message" not in plan and "EventRecordID" not in plan


def test_tag_attribute_reads_whole_attributes(spark):
    # Made-up tags: other names that end alike, a > inside quotes, both quotes, none at all.
    tags = [("<Provider EventSourceName='x' Name = \"a>b\"/>", "a>b"), ("<Provider Guid=\"Name='no'\" Name=''>", ""),
            ("<Provider name='x'/><Provider Name='y'/>", None), ("<Providers Name='x'/>", None)]
    found = spark.createDataFrame(tags, "record string, want string").select(
        tag_attribute("record", "Provider", "Name").alias("got"), "want").collect()
    assert [r.got for r in found] == [r.want for r in found]


def test_a_start_tag_inside_an_open_record_is_part_of_it(spark, tmp_out):
    """Made-up logs whose records repeat the start tag, in columns and in files of any split size."""
    record = lambda i: f"<Event xmlns='n'><EventID>{i}</EventID>" + "<Event xmlns='m'><EventID>9</EventID>" * (i % 3) + "</Event>"
    bodies = ["junk</Event>" + "\n".join(map(record, range(n, n + 40))) + tail for n, tail in
              ((0, ""), (40, "\n"), (80, "<Event xmlns='n'><EventID>9</EventID><Event xmlns="), (120, record(1)[:-1]))]
    want = sorted(map(record, range(160)))
    pages = spark.createDataFrame([("l", i, None, b) for i, b in enumerate(bodies)],
                                  "log_path string, page_no long, received_at timestamp_ntz, body string")
    assert sorted(r.record for r in events.frame_event_records(pages).collect()) == want
    quality = events.event_record_quality(pages).first()
    assert (quality.records, quality.truncated) == (160, 4)

    for i, body in enumerate(bodies):
        with open(f"{tmp_out}/{i}.xml", "w") as f:
            f.write(body)
    try:
        for size in ("50", "64", "333", "134217728"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found = scan_tagged_records(spark, tmp_out, "<Event xmlns=", "</Event>")
            assert sorted(r.record for r in found.collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_events_before_shutdown_count_records_within_the_span(spark):
    minute = lambda m: datetime.datetime(2020, 1, 1) + datetime.timedelta(minutes=m)
    seen = [("h", 7, 50), ("h", 7, 55), ("h", 41, 110), ("h", 41, 110), ("h", 8, 110), ("h", 41, 170), ("h", 8, 171),
            ("g", 8, 100), ("g", 41, 161), (None, 41, 10)]
    records = [("log", 1, i, e, minute(m), h) for i, (h, e, m) in enumerate(seen)]
    found = events.events_before_shutdown(spark.createDataFrame(
        [*records, records[2]], "log_path string, page_no long, record_no int, event_id int, created_at timestamp_ntz, host string"))
    # Before a record at 110 or 171, the span reaches back to 50 or 111, both included.
    assert rows(found) == [(7, 2, 2 / 4, 4 / 9), (8, 1, 1 / 4, 1 / 9), (41, 1, 1 / 4, 2 / 9)]
