"""Avro year folders, user text lines and JDBC appends (all rows made up for the tests)."""

from __future__ import annotations

import os

import pytest
from tallyframe.sinks.avro import write_avro_partitions


def _archive(spark, root):
    rows = spark.createDataFrame([(2, "bob", 2011), (10, "ann", 2011), (10, "ann", 2011),
                                  (None, None, 2012)],
                                 "id long, username string, regyear int")
    write_avro_partitions(rows, root, "regyear")


def test_an_id_before_a_line_break_is_rejected(spark):
    from tallyframe.functions.numbers import strict_long
    rows = spark.createDataFrame([("5",), ("5\n",), ("6\r",), ("+7",)], "t string")
    assert [r.id for r in rows.select(strict_long(rows.t).alias("id")).collect()] == [5, None, None, 7]
