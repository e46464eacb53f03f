"""Hard negatives against Python's own integers."""

from __future__ import annotations

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import hard_negatives as module
from tallyframe.llm.hard_negatives import exact_scores, hard_negatives


@pytest.mark.parametrize("largest,length", [(3, 5), (255, 64), (40_000, 150), (1 << 24, 200)])
def test_scores_are_exact_integers(largest, length):
    rng = np.random.default_rng(4)
    a, b = (rng.integers(-largest, largest + 1, (n, length)) for n in (7, 9))
    a[0], b[0], b[1] = largest, largest, -largest
    want = [[sum(int(x) * int(y) for x, y in zip(u, v, strict=True)) for v in b] for u in a]
    assert exact_scores(a, b).tolist() == want


def brute_force(rows, positives, count, low, high):
    used = {}
    for id, vector, label in rows:
        if None in (id, vector, label) or not vector or any(x is None or not math.isfinite(x) or abs(x) > 1e6 for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        used[id] = min(used.get(id, row), row)
    out = set()
    for a, (label, v) in used.items():
        if a % 10:
            continue
        scores = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in used.items() if len(w) == len(v)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if used[i][0] == label and i != a][:positives]:
            near = [i for i in ranked if used[i][0] != label and low * scores[p] <= 100 * scores[i] <= high * scores[p]]
            out |= {(a, p, rank, n, scores[p], scores[n]) for rank, n in enumerate(near[:count], 1)}
    return out


def test_negatives_match_brute_force_on_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "ANCHORS", 6)
    monkeypatch.setattr(module, "ROWS", 50)
    rnd = Random(1)
    vector = lambda n=6: [rnd.gauss(0.3, 1) for _ in range(n)]
    rows = [(i, vector(), rnd.randrange(3)) for i in range(300)]
    rows[100:160] = [(i, rows[0][1], i % 2) for i in range(100, 160)]  # ties
    rows += [(400, None, 1), (410, [], 1), (420, [None] * 6, 1), (430, [math.nan] * 6, 1), (440, [math.inf] * 6, 1),
             (450, [1e30] * 6, 1), (460, vector(), None), (None, vector(), 1), (470, vector(3), 1), (471, vector(3), 1),
             (472, [0.0] * 6, 1), (480, [0.0] * 6, 0), rows[20], (30, vector(), 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").withColumn("rank", F.lit("clash"))
    got = hard_negatives(df, F.col("vec_id") % 10 == 0, positives=3, count=4)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 3, 4, 30, 90))
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
