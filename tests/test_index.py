"""Inverted index, counters and text output over small files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tallyframe.plans import text
from tallyframe.sources.files import scan_lines_with_file, scan_word_list


def _write(path, content):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(content)


def _corpus(root):
    _write(f"{root}/one/a.txt", "The cat, the hat.\nCat!\n")
    _write(f"{root}/one/b.txt", "hat\n\n")
    _write(f"{root}/two/a.txt", "cat\n")
    _write(f"{root}/stop.txt", "the\nHat\n")


def test_index_from_files(spark, tmp_out):
    _corpus(tmp_out)
    lines = scan_lines_with_file(spark, [f"{tmp_out}/one", f"{tmp_out}/two"])
    stops = scan_word_list(spark, f"{tmp_out}/stop.txt")
    docs = lines.select(F.col("file").alias("path"), "line")
    index = text.inverted_index(docs, stops)
    out = f"{tmp_out}/out"
    text.write_inverted_index(index, out, single_file=True)
    got = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out))
                  if f.startswith("part-"))
    assert got == "\t{{b.txt:1}}\ncat\t{{a.txt:3}}\nhat\t{{a.txt:1},{b.txt:1}}\n"
    counters = text.index_token_counts(docs, stops).collect()[0].asDict()
    assert counters == {"counted": 6, "skipped": 2, "stop_words": 2}


def test_file_names_are_decoded(spark, tmp_out):
    _write(f"{tmp_out}/d/a+b.txt", "x\n")
    _write(f"{tmp_out}/d/report final.txt", "y\n")
    _write(f"{tmp_out}/d/résumé.txt", "z\n")
    names = {r["file"] for r in scan_lines_with_file(spark, f"{tmp_out}/d").collect()}
    assert names == {"a+b.txt", "report final.txt", "résumé.txt"}


def test_stop_entries_compare_exactly(spark):
    lines = spark.createDataFrame([("/p/a.txt", "The of  to x")], "path string, line string")
    stops = spark.createDataFrame([("The",), (" of",), ("to",), ("to",), ("",)], "word string")
    tfc = {(r["word"], r["count"]) for r in text.term_file_counts(lines, stops).collect()}
    # 'The' and ' of' never match a lower-cased token; the empty entry drops nothing here.
    assert tfc == {("the", 1), ("of", 1), ("x", 1)}
    counters = text.index_token_counts(lines, stops).collect()[0]
    assert (counters["counted"], counters["skipped"], counters["stop_words"]) == (3, 1, 5)


def test_stop_list_is_broadcast(spark, data_dir):
    lines = spark.createDataFrame([("/p/a.txt", "a b")], "path string, line string")
    # Spark knows the size of a stored list.
    stops = spark.read.parquet(os.path.join(data_dir, "sf0.001", "stop_list.parquet"))
    plan = text.term_file_counts(lines, stops)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_pairs_and_search(spark):
    lines = spark.createDataFrame(
        [("/x/a.txt", "red blue red green"), ("/x/b.txt", "blue green"),
         ("/y/c.txt", "red"), ("/y/c.txt", "red blue red green")],
        "path string, line string")
    stops = spark.createDataFrame([("green",)], "word string")
    co = {(r["word_a"], r["word_b"]): r["units"]
          for r in text.word_cooccurrence(lines, stops).collect()}
    assert co == {("blue", "red"): 2}
    big = text.word_cooccurrence(lines, stops, block_size=1).collect()
    assert {(r["word_a"], r["word_b"]): r["units"] for r in big} == co
    bi = {(r["first"], r["second"]): r["count"] for r in text.bigram_counts(lines).collect()}
    assert bi[("red", "blue")] == 2 and bi[("blue", "red")] == 2 and bi[("blue", "green")] == 1 and bi[("red", "green")] == 2
    postings = text.term_file_counts(lines, stops)
    hits = {r["file"]: r["score"] for r in text.index_search(postings, stops, ["RED", "blue!"]).collect()}
    assert hits == {"a.txt": 3, "c.txt": 4}
    assert text.index_search(postings, stops, ["red", "green"]).count() == 0
    assert text.index_search(postings, stops, []).count() == 0


def test_large_unit_pairs_match_brute_force(spark):
    words = [f"w{i:03d}" for i in range(70)]
    lines = spark.createDataFrame([("/d/a", " ".join(words)), ("/d/b", " ".join(words[:5]))],
                                  "path string, line string")
    stops = spark.createDataFrame([("zz",)], "word string")
    got = {(r["word_a"], r["word_b"]): r["units"]
           for r in text.word_cooccurrence(lines, stops, block_size=16).collect()}
    want = {}
    for unit in (words, words[:5]):
        for i, a in enumerate(unit):
            for b in unit[i + 1:]:
                want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_cooccurrence_takes_a_stop_list_of_any_size(spark):
    lines = spark.createDataFrame([("/a", "x stop5 y"), ("/a", "y x"), ("/a", "x stop7")], "path string, line string")
    stops = spark.range(100_001).selectExpr("concat('stop', id) as word")
    assert [tuple(r) for r in text.word_cooccurrence(lines, stops).collect()] == [("x", "y", 2)]
