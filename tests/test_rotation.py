"""Rotated logs against a search of each log's whole text (made up for the test)."""

from __future__ import annotations

import random
import re

import pytest

from tallyframe.operators.rotation import rotated_records


@pytest.mark.parametrize("size", [5, 6, 11, 40, 1000])
def test_records_continue_in_the_next_files(spark, size):
    rnd = random.Random(size)
    pieces = ["<E ", "</E>", "a", "é", "\n", "<", "</E", "E>", "<E a</E>", "x" * 30]
    files, want = [], []
    for log in ("one", "two", "three", "short", "none"):
        text = "".join(rnd.choice(pieces) for _ in range({"short": 1, "none": 0}.get(log, 400)))
        if log == "three":
            text = text.replace("</E>", "")[:900] + "</E>" + text
        parts = [text[i:i + size] for i in range(0, len(text), size)]
        files += [(log, n, p) for n, p in enumerate(parts, 2)]
        for number, m in enumerate(re.finditer("(?s)<E .*?</E>", text), 1):
            want.append((log, number, m.start() // size + 2, (m.end() - 1) // size + 2, m.group()))
    rnd.shuffle(files)
    got = rotated_records(spark.createDataFrame(files, "log string, file int, text string"), "<E ", "</E>")
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert rotated_records(spark.createDataFrame([], "log string, file int, text string"), "<E ", "</E>").count() == 0
