"""Topic mixtures, shop segments, forecasts and anomaly flags on planted data."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import models


def test_forecast_recovers_a_linear_series(spark):
    start = dt.date(2013, 1, 1)
    rows = []
    for i in range(60):
        d = start + dt.timedelta(days=i)
        rows.append(("f", i, f"{d:%m/%d/%Y}\tShopA\tc\t{10 + 2 * i}"))
        rows.append(("f", 100 + i, f"{d:%m/%d/%Y}\tShopB\tc\t5"))
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    got = {(r["shop"], r["sale_date"]): r["forecast"]
           for r in models.sales_forecast(ledger, horizon_days=7).collect()}
    assert len(got) == 14
    first = start + dt.timedelta(days=60)
    assert got[("shopa", first)] == pytest.approx(10 + 2 * 60, abs=1e-6)
    assert got[("shopb", first + dt.timedelta(days=3))] == pytest.approx(5, abs=1e-6)


def test_planted_spike_is_flagged(spark):
    rows = []
    for day in range(1, 15):
        n = 40 if day == 9 else 4 + day % 2
        for j in range(n):
            rows.append(("h1", f"2013-03-{day:02d} 10:{j % 60:02d}:00"))
        rows.append(("h2", f"2013-03-{day:02d} 11:00:00"))
    ev = spark.createDataFrame(rows, "host string, created_at string") \
        .withColumn("created_at", F.col("created_at").cast("timestamp_ntz"))
    flagged = models.event_count_anomalies(ev).collect()
    assert [(r["host"], str(r["hour"])) for r in flagged] == [("h1", "2013-03-09 10:00:00")]


def test_topics_and_segments(spark):
    lines = spark.createDataFrame(
        [(f"/d/{i}.txt", ("apple banana cherry " if i % 2 else "engine wheel brake ") * 3)
         for i in range(8)], "path string, line string")
    stops = spark.createDataFrame([("the",)], "word string")
    mix = models.topic_model_files(lines, stops, topics=2, max_iter=30)
    sums = {r["file"]: r["s"] for r in mix.groupBy("file").agg(F.sum("weight").alias("s")).collect()}
    assert len(sums) == 8 and all(abs(s - 1) < 1e-6 for s in sums.values())
    top = {}
    for r in mix.collect():
        if r["weight"] > top.get(r["file"], (None, -1))[1]:
            top[r["file"]] = (r["topic"], r["weight"])
    fruit = {top[f"{i}.txt"][0] for i in range(8) if i % 2}
    cars = {top[f"{i}.txt"][0] for i in range(8) if not i % 2}
    # Documents with disjoint vocabularies land in different dominant topics.
    assert len(fruit) == 1 and len(cars) == 1 and fruit != cars
    rows = [("f", i, f"01/01/2013\tS{i % 6}\t{'a' if i % 6 < 3 else 'b'}\t{1 + i % 4}")
            for i in range(60)] + [("f", 99, "01/01/2013\tS0\tb\t1")]
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, line string")
    seg = {r["shop"]: r["segment"] for r in models.shop_spend_clusters(ledger, segments=2).collect()}
    assert len(seg) == 6
    assert seg["s1"] == seg["s2"] and seg["s3"] == seg["s4"] != seg["s1"]


def test_forecast_holds_up_on_held_out_days(spark, data_dir):
    import os
    from tallyframe.plans import sales
    ledger = spark.read.parquet(os.path.join(data_dir, "sf0.1", "shop_ledger.parquet"))
    finite = ~F.isnan("total") & (F.abs("total") != float("inf"))
    daily = sales.sales_daily_totals(ledger).where(finite)
    end = daily.select(F.max("sale_date")).first()[0]
    cut = end - dt.timedelta(days=28)
    dated = F.call_function("try_to_date", F.get(F.split("line", "\t"), 0), F.lit("MM/dd/yyyy"))
    train = ledger.where(dated.isNull() | (dated <= F.lit(cut)))
    forecast = models.sales_forecast(train, horizon_days=28)
    held_out = daily.where(F.col("sale_date") > F.lit(cut))
    mean = daily.where(F.col("sale_date") <= F.lit(cut)).groupBy("shop").agg(F.avg("total").alias("m"))
    r = held_out.join(forecast, ["shop", "sale_date"]).join(mean, "shop").agg(
        F.avg(F.abs(F.col("total") - F.col("forecast"))).alias("model"),
        F.avg(F.abs(F.col("total") - F.col("m"))).alias("mean"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] > 100
    # The fitted model must not do materially worse than each shop's plain mean.
    assert r["model"] <= 1.02 * r["mean"]


def test_a_jump_within_few_days_is_an_anomaly(spark):
    from tallyframe.plans.models import event_count_anomalies
    rows = [(1, "h", f"2013-01-{d:02d} 10:00:00") for d in range(1, 11) for _ in range(1000 if d == 10 else 5)]
    events = spark.createDataFrame(rows, "event_id int, host string, created_at string").withColumn(
        "created_at", F.col("created_at").cast("timestamp_ntz"))
    assert [(r["count"], r.expected) for r in event_count_anomalies(events).collect()] == [(1000, 5.0)]


def test_every_word_and_category_counts(spark):
    counts = spark.createDataFrame([("d", f"w{i}", 2) for i in range(500)] + [("e", "rare", 3)],
                                   "file string, word string, count long")
    sums = {r.file: float(r.features.values.sum()) for r in models.document_term_vectors(counts, 64).collect()}
    assert sums == {"d": 1000.0, "e": 3.0}
    lines = [("f", i, f"01/01/2013\tS\tc{i}\t{10 if i == 299 else 1}") for i in range(300)]
    lines += [("f", 301, "01/01/2013\tZ\ta\t5"), ("f", 302, "01/01/2013\tZ\tb\t-5")]
    ledger = spark.createDataFrame(lines, "source_file string, line_no long, line string")
    got = {r.shop: r for r in models.shop_category_shares(ledger, 16).collect()}
    assert got["s"].top_category == "c299" and got["s"].top_share == pytest.approx(10 / 309)
    assert sum(got["s"].shares) == pytest.approx(1)
    assert got["z"].total == 0 and got["z"].top_category == "a" and got["z"].top_share is None
