"""Ledger parsing, rejects, totals and their text form."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import rows
from tallyframe.operators.aggregate import merge_maps
from tallyframe.functions.render import render_sorted_map
from tallyframe.plans import sales

T = "\t"


def _ledger(spark, lines):
    return spark.createDataFrame([(l,) for l in lines], "line string")


def test_valid_line_is_parsed_and_lower_cased(spark):
    got = sales.valid_sales(_ledger(spark, ["10/10/2014\tShop1\tDrinks\t716.12"])).collect()
    assert [tuple(r) for r in got] == [("shop1", "drinks", 716.12)]


@pytest.mark.parametrize("line,status", [
    ("10/10/2015 Unable to connect to database", "bad_line"),
    ("10/10/2014\tShop1\tDrinks\ttest", "bad_amount"),
    ("d\tS\tC\t", "bad_line"),
    ("d\tS\tC\t1\tx", "bad_line"),
    ("", "bad_line"),
    ("d\tS\tC\t1,234.56", "bad_amount"),
    ("d\tS\tC\tinf", "bad_amount"),
    ("d\tS\tC\tnan", "bad_amount"),
    ("d\tS\tC\tn/a", "bad_amount"),
    ("d\tS\tC\t1\t\t\r", "bad_line"),
])
def test_rejects(spark, line, status):
    parsed = sales.parse_sales(_ledger(spark, [line])).collect()[0]
    assert parsed["status"] == status
    counts = sales.sales_reject_counts(_ledger(spark, [line])).collect()[0]
    assert counts[status] == 1 and counts["valid"] == 0


@pytest.mark.parametrize("line,expected", [
    ("d\tS\tC\t1,5", ("s", "c", 1.5)),
    ("d\tS\tC\t1,234", ("s", "c", 1.234)),
    ("d\tS\tC\t -1e3 ", ("s", "c", -1000.0)),
    ("d\tS\tC\t2f\t\t", ("s", "c", 2.0)),
    ("\t\t\t1", ("", "", 1.0)),
    ("d\tS\tC\t1.5d", ("s", "c", 1.5)),
    ("d\tS\tC\t0x1p3", ("s", "c", 8.0)),
    ("d\tS\tC\t-Infinity", ("s", "c", float("-inf"))),
])
def test_valid_amount_spellings(spark, line, expected):
    got = tuple(sales.valid_sales(_ledger(spark, [line])).collect()[0])
    assert got == expected


def test_nan_is_a_valid_amount(spark):
    got = sales.valid_sales(_ledger(spark, ["d\tS\tC\tNaN"])).collect()[0]
    assert math.isnan(got["amount"])


def test_merge_maps_and_render(spark):
    parts = spark.createDataFrame(
        [("shop1", {"drinks": 10.1}), ("shop1", {"chips": 11.1}),
         ("shop1", {"chips": 12.1}), ("shop1", {"drinks": 13.1})],
        "shop string, totals map<string,double>")
    merged = merge_maps(parts, "shop", "totals").collect()[0]["totals"]
    assert merged == pytest.approx({"chips": 23.2, "drinks": 23.2})
    m = spark.createDataFrame([({"Hello": 1.3, "GoodBye": 1.4},), ({},), ({"src10": 1.0, "src1": 2.0},)],
                              "m map<string,double>")
    texts = [r[0] for r in m.select(render_sorted_map(F.col("m"))).collect()]
    assert texts == ["{{GoodBye:1.4},{Hello:1.3}}", "{}", "{{src1:2.0},{src10:1.0}}"]


def test_sales_job_and_text_output(spark, tmp_out):
    lines = []
    for shop in ("Shop1", "Shop2"):
        for cat in ("Drinks", "Chips"):
            lines.append(f"10/10/2014\t{shop}\t{cat}\t716.12")
            lines.append(f"10/10/2014\t{shop.lower()}\t{cat.lower()}\t716.12")
    totals = sales.sales_totals(_ledger(spark, lines))
    out = os.path.join(tmp_out, "totals")
    sales.write_sales_totals(totals, out, single_file=True)
    got = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out))
                  if f.startswith("part-"))
    assert got == ("shop1\t{{chips:1432.24},{drinks:1432.24}}\n"
                   "shop2\t{{chips:1432.24},{drinks:1432.24}}\n")


def test_statuses_add_up(spark):
    lines = ["d\tS\tC\t1", "bad", "d\tS\tC\tx", "d\tS\tC\t2", "\t\t\t"]
    c = sales.sales_reject_counts(_ledger(spark, lines)).collect()[0]
    assert (c["bad_line"], c["bad_amount"], c["valid"]) == (2, 1, 2)


def test_dates_and_reports(spark):
    rows = [("f", 1, "02/29/2012\tA\tx\t1"), ("f", 2, "02/30/2012\tA\tx\t2"),
            ("f", 3, "2012-03-01\tA\tx\t3"), ("f", 4, "03/01/2013\tA\tx\t4"),
            ("f", 5, "03/02/2013\tA\ty\t5")]
    ledger = spark.createDataFrame(rows, "source_file string, line_no long, line string") \
        .withColumn("received_at", F.lit("2014-01-01 00:00:00").cast("timestamp_ntz"))
    clean = {r["line_no"]: r["sale_date"] for r in sales.clean_sales_lines(ledger).collect()}
    assert str(clean[1]) == "2012-02-29" and clean[2] is None and clean[3] is None
    running = [(str(r["sale_date"]), r["running_total"])
               for r in sales.sales_running_totals(ledger).orderBy("sale_date").collect()]
    assert running == [("2012-02-29", 1.0), ("2013-03-01", 5.0), ("2013-03-02", 10.0)]
    yoy = {(r["category"], r["year"]): (r["prev_total"], r["growth"])
           for r in sales.sales_yoy_growth(ledger).collect()}
    assert yoy[("x", 2013)] == (1.0, 3.0) and yoy[("x", 2012)] == (None, None)
    roll = {(str(r["month"]), r["category"]): r["lines"]
            for r in sales.sales_monthly_rollup(ledger).collect()}
    assert roll[("None", None)] == 3 and roll[("2013-03-01", None)] == 2


def test_totals_text_round_trips(spark, data_dir):
    import re
    folder = os.path.join(data_dir, "sf0.01")
    totals = {r["shop"]: r["totals"] for r in sales.run_sales_totals(spark, folder).collect()}
    texts = {r["shop"]: r["totals_text"] for r in sales.run_sales_totals_text(spark, folder).collect()}
    assert set(texts) == set(totals)
    number = re.compile(r"^(NaN|-?Infinity|-?\d+\.\d+(E-?\d+)?)$")
    for shop, text in texts.items():
        assert text.startswith("{{") and text.endswith("}}")
        entries = [e.rsplit(":", 1) for e in text[2:-2].split("},{")]
        keys = [k for k, _ in entries]
        assert keys == sorted(keys, key=lambda k: k.encode())
        for key, value in entries:
            assert number.match(value), value
            got = float(value.replace("Infinity", "inf"))
            want = totals[shop][key]
            assert (math.isnan(got) and math.isnan(want)) or got == want


def test_restatements_keep_past_books_as_they_were(spark):
    at = lambda *d: datetime.datetime(*d)
    ledger = [("a", 1, at(2020, 1, 31, 23, 59), "01/05/2020\tx\ty\t1"), ("a", 1, at(2020, 1, 31, 23, 59), "01/05/2020\tx\ty\t1"),
              ("b", 1, at(2020, 2, 1), "01/06/2020\tx\ty\t10"), ("b", 2, at(2020, 2, 1), "01/06/2020\tx\ty\tNaN"),
              ("a", 1, at(2020, 4, 2), "01/05/2020\tx\ty\t2"), ("a", 2, at(2020, 4, 2), "13/05/2020\tx\ty\t2"),
              ("a", 1, at(2020, 4, 3), "02/05/2020\tx\ty\t4"), ("c", 1, at(2020, 6, 1), "no sale")]
    books = sales.sales_restatements(spark.createDataFrame(
        ledger, "source_file string, line_no long, received_at timestamp, line string"))
    day = datetime.date
    assert rows(books) == [
        (day(2020, 1, 1), day(2020, 1, 1), 1.0, 1), (day(2020, 2, 1), day(2020, 1, 1), 11.0, 2),
        (day(2020, 4, 1), day(2020, 1, 1), 10.0, 1), (day(2020, 4, 1), day(2020, 2, 1), 4.0, 1),
        (day(2020, 6, 1), day(2020, 1, 1), 10.0, 1), (day(2020, 6, 1), day(2020, 2, 1), 4.0, 1)]
