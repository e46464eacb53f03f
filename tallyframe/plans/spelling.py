"""Likely misspellings: rare words one letter away from much more frequent ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize
from tallyframe.plans.text import word_count_alpha
from tallyframe.sources.tables import read_table

# Longer words are compared by halves: the patterns of a word take the square of its length.
PATTERN_LETTERS = 64


def _patterns(word: Column) -> Column:
    """The word with each letter replaced by ``*``, and with ``*`` put at each place.

    Two words are one edit apart exactly if they share a pattern.
    """
    size = F.length(word)
    before = lambda i: F.substring(word, F.lit(1), i)
    after = lambda i: F.substring(word, i + 1, size)
    return F.concat(F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(before(i - 1), F.lit("*"), after(i))),
                    F.transform(F.sequence(F.lit(0), size), lambda i: F.concat(before(i), F.lit("*"), after(i))))


def _halves(word: Column) -> Column:
    """Keys of which two long words one edit apart share at least one.

    An edit leaves either the first half of the shorter word or its second
    half as it is.
    """
    size = F.length(word)
    of_length = lambda n: F.array(
        F.xxhash64(n, F.lit("first"), F.substring(word, F.lit(1), F.floor(n / 2).cast("int"))),
        F.xxhash64(n, F.lit("second"), F.right(word, F.ceil(n / 2).cast("int"))))
    return F.when(size > PATTERN_LETTERS, F.concat(of_length(size), of_length(size - 1))).otherwise(of_length(size))


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one edit turns ``a`` into the other word ``b``, in a time that hardly outgrows their length.

    The letters that both words begin with are found by halving steps; after
    the edit the words must go on alike.
    """
    size = F.length
    after = lambda word, letters: F.substring(word, letters + 1, size(word))

    def advance(same: Column, step: Column) -> Column:
        return F.when(F.substring(a, same + 1, step) == F.substring(b, same + 1, step), same + step).otherwise(same)

    steps = F.transform(F.sequence(F.floor(F.log2(F.greatest(size(a), size(b)))).cast("int"), F.lit(0)),
                        lambda i: F.pow(F.lit(2), i).cast("int"))
    rests = lambda same: (after(a, same + (size(a) >= size(b)).cast("int"))
                          == after(b, same + (size(b) >= size(a)).cast("int")))
    close = F.abs(size(a) - size(b)) <= 1
    return (a != b) & close & F.aggregate(steps, F.lit(0), advance, rests)


def spelling_suggestions(counts: DataFrame, shortest: int = 4, ratio: int = 10) -> DataFrame:
    """``(word, count, suggestion, suggestion_count)`` of each likely misspelling.

    ``counts`` holds each ``word`` of the letters A-Z once with its ``count``.  A
    word of at least ``shortest`` letters is suspect if inserting, deleting or
    replacing one letter makes a word at least ``ratio`` times as frequent.  The
    most frequent of those is suggested, the first in byte order among equals.

    All words with one pattern are one edit apart, at most 27 of them, so each
    only needs the pattern's most frequent word.
    """
    words = materialize(counts.where(F.length("word") >= max(shortest - 1, 1)).select("word", "count"))
    ranked = F.struct((-F.col("count")).alias("order"), F.col("word").alias("suggestion"))
    short = words.where(F.length("word") <= PATTERN_LETTERS).select(
        F.explode(_patterns(F.col("word"))).alias("pattern"), "word", "count")
    groups = short.groupBy("pattern").agg(F.min(ranked).alias("best"), F.collect_list(F.struct("word", "count")).alias("members"))
    near = groups.where(F.size("members") > 1).select(F.inline("members"), "best")

    long = words.where(F.length("word") >= PATTERN_LETTERS).select(
        F.explode(_halves(F.col("word"))).alias("half"), "word", "count")
    other = long.select("half", F.col("word").alias("other"), F.col("count").alias("other_count"),
                        ranked.alias("best"))
    alike = long.join(other, "half").where(F.col("other_count") >= F.col("count") * ratio).where(
        _one_edit(F.col("word"), F.col("other")))
    found = near.unionByName(alike.select("word", "count", "best"))
    suspect = (F.length("word") >= shortest) & (-F.col("best.order") >= F.col("count") * ratio)
    return (found.where(suspect).groupBy("word", "count").agg(F.min("best").alias("best"))
            .select("word", "count", "best.suggestion", (-F.col("best.order")).alias("suggestion_count")))


def run_spelling_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likely misspellings among the corpus words of letters only."""
    return spelling_suggestions(word_count_alpha(read_table(spark, root, "corpus_lines")))
