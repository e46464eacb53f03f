"""The dataset manifest against a plain recursive build of the same tree."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tallyframe.llm import manifest
from tallyframe.llm.manifest import fold, leaf_hash, merkle_proofs


def H(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root and each leaf's siblings, level by level."""
    paths, spots, level = [""] * len(leaves), list(range(len(leaves))), leaves
    while len(level) > 1:
        for i, at in enumerate(spots):
            run = level[at - at % 8:at - at % 8 + 8]
            paths[i] += "".join(run[:at % 8] + run[at % 8 + 1:])
        level = [H("".join(level[i:i + 8])) for i in range(0, len(level), 8)]
        spots = [at // 8 for at in spots]
    return level[0], paths


@pytest.mark.parametrize("levels", [0, 1, 3])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 8 ** levels)
    sizes = {None: 1, "": 2, "B": 8, "a": 9, "aa": 64, "b": 75, "c": 530, "é": 7, **{f"x{i}": 1 for i in range(3)}}
    rows = [(key * 7 % n if n > 1 else None, name, f"{name} Text {key}") for name, n in sizes.items() for key in range(n)]
    docs = spark.createDataFrame(rows, "id long, name string, key string").withColumn("leaf", F.sha2("key", 256))
    got = merkle_proofs(docs, "name", "id").withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()
    assert len(got) == len(rows) and len({r.root for r in got}) == 1

    groups = {}
    for id, name, text in rows:
        groups.setdefault(name, []).append((id is not None, id, H(text)))
    trees = {}
    for name in sorted(groups, key=lambda n: (n is not None, (n or "").encode())):
        leaves = [leaf for *_, leaf in sorted(groups[name])]
        trees[name] = (leaves, *plain_tree(leaves))
    root, above = plain_tree([t[1] for t in trees.values()])
    want = {}
    for (name, (leaves, subroot, paths)), top in zip(trees.items(), above, strict=True):
        want |= {(name, leaf): (subroot, root, path + top) for leaf, path in zip(leaves, paths, strict=True)}
    siblings = lambda r: "".join(level.left + level.right for level in r.proof)
    assert {(r.name, r.leaf): (r.subroot, r.root, siblings(r)) for r in got} == want
    assert all(r.folded == r.root for r in got)


def test_leaf_encoding_and_odd_tables(spark):
    docs = spark.createDataFrame([(1, "é|", None), (1, "é|", None), (None, "", 5)], "tree int, text string, root int")
    docs = docs.withColumn("leaf", leaf_hash(F.col("tree"), F.col("text"), F.col("root")))
    first, last = H("1:13:é|-"), H("-0:1:5")
    proven = merkle_proofs(docs, "tree", "text").collect()
    assert sorted((r.leaf, r.subroot) for r in proven) == sorted([(first, H(first + first))] * 2 + [(last, last)])
    assert {r.root for r in proven} == {H(last + H(first + first))}
    assert merkle_proofs(docs.limit(0), "tree", "text").count() == 0
    alone = merkle_proofs(docs.where("root = 5"), "tree", "text").collect()
    assert [(r.root, r.proof) for r in alone] == [(last, [])]
