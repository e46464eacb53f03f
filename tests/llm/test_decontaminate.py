"""Benchmark passages against a brute-force search."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tallyframe.llm import decontaminate
from tallyframe.llm.decontaminate import drop_contaminated, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        seq = words(passage)
        size = min(window, len(seq))
        grams = {tuple(seq[i:i + size]) for i in range(len(seq) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), hit, found


def made_up(seed):
    """Random texts over few words, so that windows repeat and overlap."""
    rnd = random.Random(seed)
    text = lambda n: "".join(rnd.choice(["a", "B", "é", "d4", "ee"]) + rnd.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rnd.choice([0, 1, 3, 9, 10, 11, 30]))) for i in range(8)] + [(90, None), (91, "")]
    items.append((92, items[3][1]))
    docs = [text(rnd.choice([0, 2, 12, 300])) for _ in range(30)]
    docs += [docs[5] + items[k][1] + docs[6] for k in range(8)] + [None, "", "...", docs[5]]
    return docs, items


@pytest.mark.parametrize("block_bytes", [1 << 25, 60])
def test_matches_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    docs, items = made_up(3)
    got = find_passages(
        spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(docs)
    for r in got:
        n, hit, found = brute(docs[r.row.doc_id], items)
        covered = [i for s in r.spans for i in range(s.start, s.end)]
        assert (r.n_words, covered, set(r["items"])) == (n, sorted(hit), found)


def test_drop_keeps_clashing_columns_and_clean_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, f"x {passage.upper()}! y", 7), (2, passage[:-4], 8), (2, None, None), (None, "clean", 9)],
        "n_words long, text string, spans long")
    items = spark.createDataFrame([(5, passage)], "item_id long, text string")
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted(docs.where("n_words is null or n_words = 2").collect(), key=str)
    assert drop_contaminated(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 4


def test_query_digests_item_ids(spark, tmp_path):
    passage = " ".join(f"w{i}" for i in range(12))
    spark.createDataFrame([(1, passage), (2, "clean")], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(9, passage), (10, passage)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in decontaminate.run_benchmark_passages(spark, str(tmp_path)).collect()}
    assert rows[1][1:] == (12, 12, 2, hashlib.sha256(b"10,9").hexdigest(), True)
    assert rows[2][1:] == (1, 0, 0, hashlib.sha256(b"").hexdigest(), False)
