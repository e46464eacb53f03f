"""The corpus pipeline on small made-up tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, id string, row int, score double, lines string"


def prose(rnd, n):
    return " ".join(rnd.choice("abcdefgh") + rnd.choice("aeiou") + rnd.choice("klmnprst") for _ in range(n))


def write_tables(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


@pytest.mark.parametrize("empty", [False, True])
def test_each_stage_drops_only_what_it_looks_for(spark, tmp_out, empty):
    rnd = random.Random(4)
    clean = [prose(rnd, 80) for _ in range(30)]
    toxic = [prose(rnd, 40) + " vile scum " + prose(rnd, 40) for _ in range(20)]
    passage = prose(rnd, 20)
    words = clean[0].split()
    words[40] = "changed"
    texts = [*clean, *toxic, " ".join(words), prose(rnd, 30) + " " + passage, None, "", " \n\t",
             *(f"page {i} of many pages here\n" + prose(rnd, 60) for i in range(5)), "page 9 of many pages here"]
    docs = [(i, t, "x", 1, None, None) for i, t in enumerate(texts)]
    labels = [(i, int(30 <= i < 50)) for i in range(50)]
    write_tables(spark, tmp_out, *([], [], []) if empty else (docs, labels, [("q", passage), ("none", None)]))
    packed = corpus_pipeline.run(spark, tmp_out).collect()
    kept = {r.doc_id for r in packed}
    assert kept == (set() if empty else set(range(61)) - set(range(30, 52)))
