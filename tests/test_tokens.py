"""Token rules: whitespace tokens and normalised (Java split) tokens."""

from __future__ import annotations

from collections import Counter

import pytest

from tallyframe.plans import text

# (line, whitespace tokens, upper alnum tokens, upper alpha tokens)
CASES = [
    ("Hello, world!", ["Hello,", "world!"], ["HELLO", "WORLD"], ["HELLO", "WORLD"]),
    ("a\tb", ["a", "b"], ["AB"], ["AB"]),
    ("", [], [""], [""]),
    ("  ", [], [], []),
    (" x ", ["x"], ["", "X"], ["", "X"]),
    ("---", ["---"], [""], [""]),
    ("R2-D2 café", ["R2-D2", "café"], ["R2D2", "CAF"], ["RD", "CAF"]),
    ("42 up", ["42", "up"], ["42", "UP"], ["", "UP"]),
    ("a\x0bb c\x0cd", ["a\x0bb c", "d"], ["ABCD"], ["ABCD"]),
]


def _counts(df):
    return Counter({r["word"]: r["count"] for r in df.collect()})


@pytest.mark.parametrize("line,ws,alnum,alpha", CASES)
def test_token_rules(spark, line, ws, alnum, alpha):
    lines = spark.createDataFrame([(line,)], "line string")
    assert _counts(text.word_count(lines)) == Counter(ws)
    assert _counts(text.word_count_alnum(lines)) == Counter(alnum)
    assert _counts(text.word_count_alpha(lines)) == Counter(alpha)


def test_units_cut_at_line_breaks(spark):
    # CR LF, lone CR and LF cut units; a final terminator opens no unit.
    lines = spark.createDataFrame([("ab\r\ncd\ref\n",), ("\n",), ("x\n\ny",)], "line string")
    got = _counts(text.word_count_alnum(lines))
    assert got == Counter({"AB": 1, "CD": 1, "EF": 1, "": 2, "X": 1, "Y": 1})


def test_whitespace_count_is_split_invariant(spark):
    data = [(f"w{i % 7} x{i % 3}\tw{i % 5}",) for i in range(200)]
    one = _counts(text.word_count(spark.createDataFrame(data, "line string").coalesce(1)))
    many = _counts(text.word_count(spark.createDataFrame(data, "line string").repartition(9)))
    assert one == many
    assert sum(one.values()) == 600
