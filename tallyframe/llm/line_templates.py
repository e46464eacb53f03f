"""Drop lines whose template recurs across documents.

A line runs down a tree of fixed depth: by its number of words, then by its
leading words, then by the rest cut into quarters of which one may vary.  Words
holding digits count as variable anywhere.  Lines that meet in a leaf are the
same template with different values filled in, such as the name in a greeting
or the date in a footer.  A leaf is only a hashed key, so finding recurring
templates is a count by key, and no leaf is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import rows_with, whole_rows
from tallyframe.llm.near_duplicates import compare_sets
from tallyframe.llm.words import SPACED, hash_spans, mix, owners, pieces, text_bytes, word_spans
from tallyframe.operators.rows import materialize
from tallyframe.sources.tables import read_table

LEADING = 2
PARTS = 4
_VARIABLE = np.uint64(1)


def template_keys(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """``(text, line, words, key)``: the leaves that each line with words falls into.

    A line under twice ``PARTS`` words has one, a longer line one for each
    part that may vary.  ``line`` counts the line breaks before it.
    """
    data, starts, ends, bounds = word_spans(texts, SPACED)
    raw, offsets = text_bytes(texts)
    words = hash_spans(data, starts, ends)
    digits = np.r_[0, np.cumsum((raw >= 48) & (raw <= 57))]
    words[digits[ends] > digits[starts]] = _VARIABLE

    breaks = np.flatnonzero(raw == 10)
    text, before = owners(bounds), np.searchsorted(breaks, starts)
    first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(before) != 0)][:len(words)])
    last = np.append(first, len(words))[1:]
    count = last - first
    text = text[first]
    line = before[first] - np.searchsorted(breaks, offsets[text])

    # Sums of words hashed with their place give the key of any part of a line.
    place = np.arange(len(words)) - np.repeat(first, count)
    sums = np.r_[np.zeros(1, np.uint64), np.cumsum(mix(words + mix(place.astype(np.uint64))), dtype=np.uint64)]
    whole = sums[last] - sums[first] + mix(count.astype(np.uint64))
    short = count < 2 * PARTS
    rows, keys = [np.flatnonzero(short)], [mix(whole[short])]
    long, rest = np.flatnonzero(~short), count[~short] - LEADING
    for part in range(PARTS):
        low = first[long] + LEADING + rest * part // PARTS
        high = first[long] + LEADING + rest * (part + 1) // PARTS
        rows.append(long)
        keys.append(mix(whole[long] - (sums[high] - sums[low]) + np.uint64(part + 1)))
    rows = np.concatenate(rows)
    return text[rows], line[rows], count[rows], np.concatenate(keys).view(np.int64)


def _keys(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                text, line, words, key = template_keys(part.column("text"))
                total = np.bincount(text, words / np.where(words < 2 * PARTS, 1, PARTS), part.num_rows)
                kept = words >= min_words
                text, line, words, key = text[kept], line[kept], words[kept], key[kept]
                once = np.zeros(len(text), bool)
                once[np.unique(np.stack([text, key]), axis=1, return_index=True)[1]] = True
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(text)), pa.array(line, pa.int32()),
                     pa.array(words, pa.int32()), pa.array(total[text].astype(np.int32)),
                     pa.array(key), pa.array(once.astype(np.int64))],
                    ["id", "line", "words", "total", "key", "once"])
    return run


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 3,
                    min_docs: int = 3, long_line: int = 50, percent: int = 75) -> DataFrame:
    """``(id, lines)``: the line numbers of each document that repeat a template.

    A template recurs if ``min_docs`` documents hold it, or two in the case of
    lines of ``long_line`` words, which do not meet by chance.  The document
    with the smallest id keeps its line, so nothing is lost from the corpus.

    A document that takes several lines and a third of its words from one
    other document, or nearly all its words in one line, may be a copy of that
    document rather than a carrier of boilerplate.  If, without the lines that
    either repeats from elsewhere, their sets of five-word shingles share
    ``percent`` of their union, it keeps the lines it has in common with that
    document, and near-duplicate removal takes it as a whole.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"),
                        F.col(f"`{text_col}`").cast("string").alias("text")).where("id is not null")
    lines = texts.mapInArrow(_keys(min_words), "id long, line int, words int, total int, key long, once long")
    recurring = (lines.groupBy("key").agg(F.sum("once").alias("docs"), F.min("id").alias("origin"),
                                          F.max("words").alias("length"))
                 .where((F.col("docs") >= min_docs) | (F.col("docs") >= 2) & (F.col("length") >= long_line)))
    hits = (lines.join(recurring.select("key", "origin"), "key").where("id <> origin")
            .select("id", "line", "words", "total", "origin").repartition("id"))
    by_line = hits.groupBy("id", "line").agg(
        F.min("origin").alias("origin"), F.max("words").alias("words"), F.max("total").alias("total"))
    copied = ((F.size("lines") > 1) & (F.col("words") * 3 >= F.col("total"))
              | (F.col("words") * 5 >= F.col("total") * 4))
    by_origin = materialize(by_line.groupBy("id", "origin").agg(
        F.collect_list("line").alias("lines"), F.sum("words").alias("words"), F.max("total").alias("total"))
        .select("id", "origin", "lines", copied.alias("copied")))
    merged = lambda rows: rows.groupBy("id").agg(F.flatten(F.collect_list("lines")).alias("lines"))
    pairs = by_origin.where("copied").select(F.col("origin").alias("a"), F.col("id").alias("b"))
    either = pairs.select("a").union(pairs.select("b")).distinct().toDF("id")
    others = merged(by_origin.where("not copied").join(either, "id", "left_semi"))
    rest = rows_with(texts, either).join(others, "id", "left").select("id", _without_lines().alias("text"))
    copies = compare_sets(pairs, rest, percent).where("linked").select(
        F.col("a").alias("origin"), F.col("b").alias("id")).distinct()
    return merged(by_origin.join(copies, ["id", "origin"], "left_anti"))


def _without_lines() -> Column:
    """``text`` without the line numbers in ``lines``, which may be null."""
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("lines", i)), "\n")
    return F.when(F.col("lines").isNull(), F.col("text")).otherwise(kept)


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without the lines that repeat a template of other documents.

    All rows and columns stay.  Null and empty texts, and rows without an id,
    are returned as they are.
    """
    found = recurring_lines(docs, id_col, text_col, **options)
    joined = whole_rows(docs, text_col).join(found, F.col(f"row.`{id_col}`") == F.col("id"), "left")
    return joined.select(*[(_without_lines() if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def run_line_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its recurring lines: ``(doc_id, text, n_dropped)``."""
    lines = F.size(F.split("text", "\n"))
    before = lines - F.when(F.col("text") == "", 1).otherwise(0)
    docs = read_table(spark, folder, "documents").select("doc_id", "text", before.alias("before"))
    return drop_recurring_lines(docs).select(
        "doc_id", "text", (F.col("before") - F.when(F.col("text") == "", 0).otherwise(lines)).alias("n_dropped"))
