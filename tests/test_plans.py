"""Plan shapes: no Python stages, pruned scans, pushed filters, broadcast side inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import events, sales, text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    plan = _plan(text.run_word_count(spark, root))
    assert "ReadSchema: struct<line:string>" in plan
    plan = _plan(sales.run_sales_totals(spark, root))
    assert "ReadSchema: struct<line:string>" in plan


def test_hot_groups_are_split(spark):
    # Pair emission for a long set is spread by a round-robin exchange.
    lines = spark.createDataFrame([("/a", " ".join(f"w{i}" for i in range(600)))],
                                  "path string, line string")
    stops = spark.createDataFrame([("x",)], "word string")
    plan = _plan(text.word_cooccurrence(lines, stops, block_size=64))
    assert "RoundRobinPartitioning" in plan


def test_hour_keeps_wall_clock_type(spark):
    ev = spark.createDataFrame([(1, "2013-03-10 02:59:59.999999")], "event_id int, created_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        out = events.event_hourly_counts(ev)
        assert dict(out.dtypes)["hour"] == "timestamp_ntz"
        assert str(out.collect()[0]["hour"]) == "2013-03-10 02:00:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
