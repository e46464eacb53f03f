"""Connected components against a plain union-find."""

from __future__ import annotations

import random

import pytest

from conftest import rows
from tallyframe.llm.graph import components


@pytest.mark.parametrize("seed,links,chain", [(0, 0, 0), (1, 150, 0), (2, 250, 0), (3, 200, 200)])
def test_components_match_union_find(spark, seed, links, chain):
    rnd = random.Random(seed)
    edges = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(links)] + [(i, i + 1) for i in range(1000, 1000 + chain)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(7))
    assert rows(found) == sorted((x, root(x)) for x in parent if root(x) != x)


def test_few_links_in_many_partitions_end_in_one(spark):
    edges = [(i, i + 1) for i in range(0, 200, 2)] + [(i, i + 2) for i in range(0, 198, 2)]
    found = components(spark.createDataFrame(edges, "a long, b long").repartition(40))
    assert found.rdd.getNumPartitions() == 1
    assert rows(found) == [(i, 0) for i in range(1, 200)]
