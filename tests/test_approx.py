"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import events, sales, text


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_words_within_two_percent(spark, folder):
    est = text.run_approx_distinct_words(spark, folder).collect()[0]["distinct_words"]
    exact = text.run_word_count(spark, folder).count()
    assert abs(est - exact) <= 0.02 * exact


def test_heavy_hitters_bounds(spark, folder):
    counts = {r["word"]: r["count"] for r in text.run_word_count(spark, folder).collect()}
    n = sum(counts.values())
    got = {r["word"]: r["est_count"] for r in text.run_approx_top_words(spark, folder).collect()}
    for word, c in counts.items():
        if c * 1000 >= n:
            assert word in got
    for word, est in got.items():
        assert counts[word] * 2000 >= n
        assert abs(est - counts[word]) <= n / 10000


def test_hosts_per_event_within_five_percent(spark, folder):
    ev = events.run_extract_event_fields(spark, folder).where(F.col("host").isNotNull())
    exact = {r["event_id"]: r["n"] for r in
             ev.groupBy("event_id").agg(F.count_distinct("host").alias("n")).collect()}
    est = {r["event_id"]: r["hosts"] for r in
           events.run_approx_distinct_hosts_per_event(spark, folder).collect()}
    assert set(est) == set(exact)
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_quantile_ranks(spark, folder):
    got = {r["category"]: r for r in sales.run_sales_amount_quantiles(spark, folder).collect()}
    amounts = {}
    for r in sales.valid_sales(sales._ledger(spark, folder)).collect():
        a = r["amount"]
        if not (math.isnan(a) or math.isinf(a)):
            amounts.setdefault(r["category"], []).append(a)
    assert set(got) == set(amounts)
    for cat, values in amounts.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[cat][col]
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            # Some position holding an equal value lies within 0.01 n of q n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
