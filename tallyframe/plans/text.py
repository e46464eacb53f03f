"""Text corpus jobs: word counts, the inverted index and its relatives.

Inputs are line tables with at least ``path`` and ``line`` columns (one row
per line of a delivered file).  A document is the base name of ``path``, so
equal names in different folders, and every version of a path, merge.
Tokens come from :mod:`tallyframe.functions.text`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.render import render_sorted_map
from tallyframe.functions.text import (WHITESPACE_DELIMITERS, base_name, clean_unit,
                                       line_units, split_spaces, unit_tokens)
from tallyframe.operators.aggregate import (count_by_key, nest_to_map, top_k,
                                            top_k_per_group)
from tallyframe.operators.joins import flag_stop_words, remove_stop_words
from tallyframe.operators.pairs import encoded_pair_counts
from tallyframe.operators.rows import materialize
from tallyframe.sinks.text import write_kv_text, write_tuple_text
from tallyframe.sources.tables import read_table

# ---------------------------------------------------------------- tokens


def whitespace_token_rows(lines: DataFrame, column: str = "line",
                          keep: Sequence[str] = ()) -> DataFrame:
    """One row per whitespace token (``word``), never empty."""
    parts = lines.select(*keep, F.explode(F.split(F.col(column), WHITESPACE_DELIMITERS))
                         .alias("word"))
    return parts.where(F.col("word") != F.lit(""))


def unit_rows(lines: DataFrame, column: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per line unit (``unit``); CR LF, CR and LF cut units."""
    return lines.select(*keep, F.explode(line_units(F.col(column))).alias("unit"))


def normalized_token_rows(lines: DataFrame, column: str = "line", case: str = "lower",
                          digits: bool = True, drop_empty: bool = False,
                          keep: Sequence[str] = ()) -> DataFrame:
    """One row per normalised token (``word``); the empty token is kept
    unless ``drop_empty``.

    The cleaned unit is its own column, so the splitting rule reads it
    instead of cleaning the unit again in each of its branches.
    """
    units = unit_rows(lines, column, keep)
    cleaned = units.select(*keep, clean_unit(F.col("unit"), case, digits).alias("_clean"))
    tokens = cleaned.select(*keep, F.explode(split_spaces(F.col("_clean"))).alias("word"))
    if drop_empty:
        tokens = tokens.where(F.col("word") != F.lit(""))
    return tokens


def document_token_rows(lines: DataFrame, drop_empty: bool = False) -> DataFrame:
    """Lower-cased alphanumeric tokens with their document (``file``)."""
    docs = lines.select(base_name(F.col("path")).alias("file"), "line")
    return normalized_token_rows(docs, "line", "lower", True, drop_empty, keep=["file"])


# ---------------------------------------------------------------- word counts


def word_count(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, count)`` over whitespace tokens; case and punctuation kept."""
    return count_by_key(whitespace_token_rows(lines, column), "word")


def word_count_alnum(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, count)`` over upper-cased tokens of ASCII letters and digits."""
    return count_by_key(normalized_token_rows(lines, column, "upper", True), "word")


def word_count_alpha(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(word, count)`` over upper-cased tokens of ASCII letters only."""
    return count_by_key(normalized_token_rows(lines, column, "upper", False), "word")


def write_word_counts(counts: DataFrame, path: str, single_file: bool = False) -> None:
    """``word<TAB>count`` lines ordered by the word's bytes."""
    write_kv_text(counts, "word", "count", path, single_file=single_file)


def write_word_tuples(counts: DataFrame, path: str) -> None:
    """``(WORD,count)`` lines in any order."""
    write_tuple_text(counts, "word", "count", path)


# ---------------------------------------------------------------- inverted index


def term_file_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, file, count)``: occurrences of each non-stop word per document."""
    tokens = remove_stop_words(document_token_rows(lines), stop_words)
    return count_by_key(tokens, ["word", "file"])


def inverted_index(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, postings)``: each non-stop word's map of document to count.

    Counts are aggregated flat per (word, document) first, and each word's
    map is built only from those final counts.  A map holds one entry per
    document holding the word, in one row; where that is too large, keep the
    long form :func:`term_file_counts` instead.
    """
    return nest_to_map(term_file_counts(lines, stop_words), "word", "file", "count",
                       "postings")


def index_token_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """One row: tokens ``counted`` and ``skipped`` and the list's ``stop_words``."""
    flagged = flag_stop_words(normalized_token_rows(lines), stop_words)
    n_stop = stop_words.select(F.count(F.lit(1))).scalar()
    return flagged.agg(
        F.count_if(~F.col("is_stop")).alias("counted"),
        F.count_if(F.col("is_stop")).alias("skipped"),
    ).select("counted", "skipped", n_stop.alias("stop_words"))


def write_inverted_index(index: DataFrame, path: str, single_file: bool = False) -> None:
    """``word<TAB>{{doc:n},...}`` lines, entries by document, lines by word."""
    write_kv_text(index, "word", render_sorted_map(F.col("postings")), path,
                  single_file=single_file)


def render_index(index: DataFrame) -> DataFrame:
    """``(word, postings_text)`` with the map in its text form."""
    return index.select("word", render_sorted_map(F.col("postings")).alias("postings_text"))


# ---------------------------------------------------------------- corpus statistics


def file_word_stats(lines: DataFrame) -> DataFrame:
    """Per file version: lines, tokens, distinct tokens and token-less lines."""
    version = ["path", "ingested_at"]
    sized = lines.select(*version, F.size(F.array_remove(
        F.split(F.col("line"), WHITESPACE_DELIMITERS), F.lit(""))).alias("_n"))
    per_line = sized.groupBy(*version).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("_n").cast("bigint").alias("tokens"),
        F.count_if(F.col("_n") == 0).alias("empty_lines"))
    distinct = (whitespace_token_rows(lines, keep=version).distinct()
                .groupBy(*version).agg(F.count(F.lit(1)).alias("distinct_tokens")))
    return (per_line.join(distinct, version, "left")
            .select(*version, "lines", "tokens",
                    F.coalesce("distinct_tokens", F.lit(0)).cast("bigint").alias("distinct_tokens"),
                    "empty_lines"))


def kept_word_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, count)`` over lower-cased non-empty non-stop tokens."""
    tokens = remove_stop_words(normalized_token_rows(lines, drop_empty=True), stop_words)
    return count_by_key(tokens, "word")


def top_words(lines: DataFrame, stop_words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent kept words: ``(rank, word, count)``."""
    counts = kept_word_counts(lines, stop_words)
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", "count")


def kept_term_file_counts(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, file, count)`` with the empty token dropped too."""
    tokens = remove_stop_words(document_token_rows(lines, drop_empty=True), stop_words)
    return count_by_key(tokens, ["word", "file"])


def top_words_per_file(lines: DataFrame, stop_words: DataFrame, k: int = 10) -> DataFrame:
    """Each document's ``k`` most frequent kept words: ``(file, rank, word, count)``."""
    counts = kept_term_file_counts(lines, stop_words)
    ranked = top_k_per_group(counts, "file", [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select("file", F.col("rank").cast("int"), "word", "count")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``(first, second, count)`` over adjacent tokens within a line unit."""
    units = unit_rows(lines)
    toks = units.select(unit_tokens(F.col("unit"), drop_empty=True).alias("t"))
    toks = toks.where(F.size("t") >= 2)
    n = F.size("t") - 1
    pairs = toks.select(F.explode(F.arrays_zip(F.slice("t", 1, n), F.slice("t", 2, n)))
                        .alias("p"))
    firsts = pairs.select(F.col("p")["0"].alias("first"), F.col("p")["1"].alias("second"))
    return count_by_key(firsts, ["first", "second"])


def word_cooccurrence(lines: DataFrame, stop_words: DataFrame,
                      block_size: int = 256) -> DataFrame:
    """``(word_a, word_b, units)``: line units holding both distinct words.

    Units with equal sets of words are counted once with a weight, and lose
    their stop words in a join, so a list of any size will do.  Pairs are
    produced block-wise so a unit of thousands of words is spread over many
    tasks, and they are counted on 64-bit word ids.
    """
    words = F.array_sort(F.array_distinct(unit_tokens(F.col("unit"), drop_empty=True)))
    sets = unit_rows(lines).select(words.alias("words")).where(F.size("words") >= 2)
    # Written before it is read again, so that a set keeps its number.
    sets = materialize(sets.groupBy("words").agg(F.count(F.lit(1)).alias("w"))
                       .withColumn("set", F.monotonically_increasing_id()))
    kept = remove_stop_words(sets.select("set", "w", F.explode("words").alias("word")), stop_words)
    weighted = kept.groupBy("set", "w").agg(F.collect_list("word").alias("words"))
    return encoded_pair_counts(weighted, "words", "w", ("word_a", "word_b"), "units",
                               block_size=block_size)


def tf_idf(lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``(word, file, tf, idf, tf_idf)`` with idf = ln(documents / df)."""
    counts = materialize(kept_term_file_counts(lines, stop_words))
    doc_totals = counts.groupBy("file").agg(F.sum("count").alias("_doc_tokens"))
    doc_freq = counts.groupBy("word").agg(F.count(F.lit(1)).alias("_df"))
    n_docs = doc_totals.select(F.count(F.lit(1))).scalar()
    joined = counts.join(doc_totals, "file").join(doc_freq, "word")
    tf = F.col("count") / F.col("_doc_tokens")
    idf = F.log(n_docs / F.col("_df"))
    weighted = joined.select("word", "file", tf.alias("tf"), idf.alias("idf"))
    return weighted.withColumn("tf_idf", F.col("tf") * F.col("idf"))


def stop_word_candidates(lines: DataFrame) -> DataFrame:
    """Words found in at least half of the documents: ``(word, files, share)``."""
    pairs = materialize(document_token_rows(lines, drop_empty=True).select("word", "file").distinct())
    files = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    n_docs = pairs.select(F.count_distinct("file")).scalar()
    return (files.where(F.col("files") * 2 >= n_docs)
                 .select("word", "files", (F.col("files") / n_docs).alias("share")))


def normalize_term(term: str) -> str:
    """A query term normalised like a token: ASCII letters and digits, lower."""
    return "".join(ch for ch in term if ch.isascii() and ch.isalnum()).lower()


def index_search(postings: DataFrame, stop_words: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Documents holding every query term: ``(file, score)``.

    ``postings`` is the long form ``(word, file, count)``.  Terms are
    normalised and deduplicated; a term that is empty after normalisation or
    is a stop word matches no document, so it (like an empty term list)
    yields no rows.  The terms become an ``IN`` filter on the postings, and
    the score is the sum of the terms' counts per document.
    """
    words = sorted({normalize_term(t) for t in terms})
    if not words or "" in words:
        return postings.sparkSession.createDataFrame([], "file string, score bigint")
    hits = remove_stop_words(postings.where(F.col("word").isin(words)), stop_words)
    per_file = hits.groupBy("file").agg(F.count(F.lit(1)).alias("_matched"),
                                        F.sum("count").cast("bigint").alias("score"))
    return per_file.where(F.col("_matched") == len(words)).select("file", "score")


def keyword_in_context(lines: DataFrame, words: Sequence[str], width: int = 5) -> DataFrame:
    """Every occurrence of ``words`` with up to ``width`` tokens on either side.

    ``position`` numbers the tokens of a row from 1; the tokens around a word
    come from its own line unit.
    """
    wanted = sorted({normalize_term(w) for w in words} - {""})
    keep = ["path", "ingested_at", "line_no"]
    units = lines.select(*keep, F.posexplode(line_units(F.col("line"))).alias("_unit", "_text"),
                         line_units(F.col("line")).alias("_units"))
    earlier = F.aggregate(F.slice("_units", F.lit(1), F.col("_unit")), F.lit(0),
                          lambda n, u: n + F.size(unit_tokens(u, drop_empty=True)))
    tokens = units.select(*keep, earlier.alias("_earlier"), unit_tokens(F.col("_text"), drop_empty=True).alias("_tokens"))
    found = tokens.select(*keep, "_earlier", "_tokens", F.posexplode("_tokens").alias("_at", "word"))
    at = F.col("_at")
    return found.where(F.col("word").isin(wanted)).select(
        *keep, (F.col("_earlier") + at + 1).alias("position"), "word",
        F.array_join(F.slice("_tokens", F.greatest(at - width, F.lit(0)) + 1, F.least(at, F.lit(width))), " ").alias("before"),
        F.array_join(F.slice("_tokens", at + 2, F.lit(width)), " ").alias("after"))


def file_version_changes(lines: DataFrame) -> DataFrame:
    """Lines whose number of copies differs between a file's successive versions.

    Every count of a line speaks for its own version and, as the earlier state,
    for the version that follows; so one grouping compares them all.
    """
    copies = lines.groupBy("path", "ingested_at", "line").agg(F.count(F.lit(1)).alias("copies"))
    order = Window.partitionBy("path").orderBy("ingested_at")
    versions = lines.select("path", "ingested_at").distinct().select(
        "path", "ingested_at", F.lag("ingested_at").over(order).isNotNull().alias("_compared"),
        F.lead("ingested_at").over(order).alias("_following"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.when(F.col("_compared"), F.col("ingested_at")).alias("ingested_at"),
                 none.alias("old"), F.col("copies").alias("new")),
        F.struct(F.col("_following").alias("ingested_at"), F.col("copies").alias("old"), none.alias("new")))
    return (copies.join(versions, ["path", "ingested_at"]).select("path", "line", F.inline(sides))
            .where(F.col("ingested_at").isNotNull()).groupBy("path", "ingested_at", "line")
            .agg(F.sum("old").alias("old_copies"), F.sum("new").alias("new_copies"))
            .where(F.col("old_copies") != F.col("new_copies")))


def approx_distinct_words(lines: DataFrame, lg_k: int = 16) -> DataFrame:
    """One row: a HyperLogLog sketch estimate of the distinct whitespace tokens.

    Each task builds a 2^lg_k-register sketch (relative standard error about
    1.04 / 2^(lg_k/2), 0.4% at the default) and only sketches are merged.
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return whitespace_token_rows(lines).agg(
        F.hll_sketch_estimate(sketch).cast("bigint").alias("distinct_words"))


def heavy_hitter_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Tokens holding at least ``share`` of all tokens: ``(word, est_count)``.

    Counts are combined map-side and the threshold is applied after the
    shuffle, so the reported counts are exact.
    """
    counts = materialize(word_count(lines))
    total = counts.select(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= total * F.lit(share))
                  .select("word", F.col("count").alias("est_count")))


# ---------------------------------------------------------------- table jobs


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def _stops(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_list")


def run_word_count(spark: SparkSession, root: str) -> DataFrame:
    return word_count(_corpus(spark, root))


def run_word_count_alnum(spark: SparkSession, root: str) -> DataFrame:
    return word_count_alnum(_corpus(spark, root))


def run_word_count_alpha(spark: SparkSession, root: str) -> DataFrame:
    return word_count_alpha(_corpus(spark, root))


def run_inverted_index(spark: SparkSession, root: str) -> DataFrame:
    return inverted_index(_corpus(spark, root), _stops(spark, root))


def run_inverted_index_text(spark: SparkSession, root: str) -> DataFrame:
    """The index as the text lines it is written as: ``(word, postings_text)``."""
    return render_index(run_inverted_index(spark, root))


def run_index_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return index_token_counts(_corpus(spark, root), _stops(spark, root))


def run_term_file_counts(spark: SparkSession, root: str) -> DataFrame:
    return term_file_counts(_corpus(spark, root), _stops(spark, root))


def run_file_word_stats(spark: SparkSession, root: str) -> DataFrame:
    return file_word_stats(_corpus(spark, root))


def run_top_words(spark: SparkSession, root: str) -> DataFrame:
    return top_words(_corpus(spark, root), _stops(spark, root))


def run_top_words_per_file(spark: SparkSession, root: str) -> DataFrame:
    return top_words_per_file(_corpus(spark, root), _stops(spark, root))


def run_bigram_counts(spark: SparkSession, root: str) -> DataFrame:
    return bigram_counts(_corpus(spark, root))


def run_word_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return word_cooccurrence(_corpus(spark, root), _stops(spark, root))


def run_tf_idf(spark: SparkSession, root: str) -> DataFrame:
    return tf_idf(_corpus(spark, root), _stops(spark, root))


def run_stop_word_candidates(spark: SparkSession, root: str) -> DataFrame:
    return stop_word_candidates(_corpus(spark, root))


def run_index_search(spark: SparkSession, root: str) -> DataFrame:
    """Search for the three most frequent kept words of the corpus."""
    lines, stops = _corpus(spark, root), _stops(spark, root)
    terms = [r["word"] for r in top_words(lines, stops, 3).collect()]
    return index_search(term_file_counts(lines, stops), stops, terms)


def run_approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_words(_corpus(spark, root))


def run_approx_top_words(spark: SparkSession, root: str) -> DataFrame:
    """Tokens holding at least a thousandth of all tokens, with their counts."""
    return heavy_hitter_words(_corpus(spark, root))


def run_keyword_in_context(spark: SparkSession, root: str) -> DataFrame:
    """The three most frequent words of the corpus, each with its surroundings."""
    lines = _corpus(spark, root)
    return keyword_in_context(lines, [r["word"] for r in top_words(lines, _stops(spark, root), 3).collect()])


def run_file_version_changes(spark: SparkSession, root: str) -> DataFrame:
    return file_version_changes(read_table(spark, root, "corpus_lines"))
