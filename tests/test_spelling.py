"""Suggestions for misspelled words."""

from __future__ import annotations

import random
import time

from conftest import rows
from tallyframe.plans.spelling import PATTERN_LETTERS, spelling_suggestions


def one_edit(a, b):
    """Whether one letter inserted, deleted or replaced turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i:] == b[i + 1:] or len(a) == len(b) and a[i + 1:] == b[i + 1:])


def test_suggestions_match_all_pairs(spark):
    rnd = random.Random(3)
    words = {"", "A", "AAA", "AAAA", "AAAAA", "ABAB", "BABA"}
    for size in [3, 4, 5, 6, PATTERN_LETTERS - 1, PATTERN_LETTERS, PATTERN_LETTERS + 1, 3000]:
        for _ in range(6):
            word = "".join(rnd.choice("AB") for _ in range(size))
            i = rnd.randrange(size)
            words |= {word, word[:i] + word[i + 1:], word[:i] + "C" + word[i + 1:], word[:i] + "C" + word[i:]}
    counts = {w: rnd.choice([1, 2, 10, 20, 300]) for w in sorted(words)}
    want = []
    for w, n in counts.items():
        better = [(-m, s) for s, m in counts.items() if m >= 10 * n and one_edit(w, s)]
        if len(w) >= 4 and better:
            want.append((w, n, min(better)[1], -min(better)[0]))
    assert len({len(w[0]) for w in want}) > 8
    got = spelling_suggestions(spark.createDataFrame(list(counts.items()), "word string, count long"))
    assert rows(got) == sorted(want)


def test_very_long_words_take_no_quadratic_time(spark):
    # Comparing all letters with all letters would take minutes.
    word = "AB" * 200_000
    wrong = word[:300_000] + "C" + word[300_000:]
    counts = spark.createDataFrame([(word, 50), (wrong, 1)], "word string, count long")
    start = time.monotonic()
    assert rows(spelling_suggestions(counts)) == [(wrong, 1, word, 50)]
    assert time.monotonic() - start < 40
