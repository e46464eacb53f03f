"""Score texts with a language model learned from the corpus itself.

The model reads lower-cased words.  A text's score is the chance that a causal
self-attention model gives to its subword ids, each after the text before it.
Counts of whole words give a second score that knows no context, to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.attention import AttentionModel, new_model
from tallyframe.llm.frames import crc_fold
from tallyframe.llm.tokens import byte_bpe_words, tokenizer_dir
from tallyframe.llm.words import SPACED, hash_spans, hash_words, pieces, text_bytes, word_spans
from tallyframe.operators.rows import materialize
from tallyframe.sources.tables import read_table

END_ID = 50_256
VOCABULARY = 50_257
# Counts of at most so many of the most frequent words go to every task; the
# counts of all others meet their occurrences in a join.
FREQUENT_WORDS = 1 << 18
# The attention weights start from a fit on about so many texts, chosen by hash.
# All training texts then improve them, in so many rounds.
FIRST_TEXTS = 2000
ROUNDS = 4


def subword_ids(texts: pa.Array, folder: str) -> tuple[np.ndarray, ...]:
    """``(words, bounds, ids, edges)``: word hashes by text, and subword ids by word.

    Word ``i`` has ``ids[edges[i]:edges[i + 1]]``.  A word's ids do not depend on
    its neighbours, so each distinct word is split once.
    """
    data, starts, ends, bounds = word_spans(texts, SPACED)
    words = hash_spans(data, starts, ends)
    _, first, which = np.unique(words, return_index=True, return_inverse=True)
    raw = np.where(data == 255, 0, data).astype(np.uint8).tobytes()  # a NUL again
    table, sizes = byte_bpe_words(
        [raw[s:e] for s, e in zip(starts[first].tolist(), ends[first].tolist(), strict=True)], folder)
    begins = np.cumsum(sizes) - sizes
    count = sizes[which]
    edges = np.r_[0, np.cumsum(count)]
    ids = table[np.repeat(begins[which] - edges[:-1], count) + np.arange(edges[-1])]
    return words, bounds, ids, edges


def _with_ends(bounds: np.ndarray, ids: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids with an end after each text, and the new bounds of the texts."""
    stops = edges[bounds[1:]]
    return np.insert(ids, stops, END_ID), np.r_[0, stops + np.arange(1, len(stops) + 1)]


def split_texts(text: Column, folder: str) -> Column:
    """The subword ids of each text and its end, as 16-bit numbers."""
    @F.arrow_udf("binary")
    def split(texts: pa.Array) -> pa.Array:
        out = [pa.array([], pa.binary())]
        for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text", 1 << 22):
            _, bounds, ids, edges = subword_ids(part.column("text"), folder)
            ids, texts_at = _with_ends(bounds, ids, edges)
            out.append(pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((2 * texts_at).astype(np.int32)), pa.py_buffer(ids.astype(np.uint16))]))
        return pa.concat_arrays(out)

    return split(text)


def _stored_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts end to end, and the bounds of the texts."""
    data, offsets = text_bytes(column)
    return data.view(np.uint16).astype(np.int64), offsets // 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text", 1 << 22):
            words = hash_words(part.column("text"), SPACED)[0].view(np.int64)
            ids = np.bincount(_stored_ids(part.column("ids"))[0], minlength=VOCABULARY)
            ids[END_ID] = 0  # counted as rows
            for subword, (key, count) in ((False, np.unique(words, return_counts=True)),
                                          (True, (np.flatnonzero(ids), ids[ids > 0]))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), subword)), pa.array(key), pa.array(count)],
                    ["subword", "key", "count"])


def train_on_all(model: AttentionModel, taught: DataFrame, folder: str) -> int:
    """Fit the model further on every text of ``taught``; returns the number of tokens.

    Each round takes a part of the texts.  Every task fits a copy of the weights
    to its own texts, and the mean of the copies, by tokens, starts the next round.
    The texts are split into subwords first, unless ``taught`` has their ``ids``.
    """
    if "ids" not in taught.columns:
        taught = materialize(taught.select("text", split_texts(F.col("text"), folder).alias("ids")))
    total = 0
    for turn in range(ROUNDS):
        rate = 0.002 * (1 - turn / ROUNDS)

        def run(batches: Iterator[pa.RecordBatch], rate: float = rate) -> Iterator[pa.RecordBatch]:
            own = replace(model, weights={name: w.copy() for name, w in model.weights.items()})
            tokens = own.train_once(
                (_stored_ids(part.column("ids")) for batch in batches for part in pieces(batch, "ids", 1 << 22)), rate)
            if tokens:
                flat = np.concatenate([w.reshape(-1) for w in own.weights.values()])
                yield pa.RecordBatch.from_arrays([pa.array([tokens]), pa.array([flat.tobytes()])], ["tokens", "weights"])

        part = taught.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == turn).select("ids")
        fitted = part.mapInArrow(run, "tokens long, weights binary").collect()
        tokens = sum(r.tokens for r in fitted)
        if tokens:
            mean = sum(np.frombuffer(r.weights, np.float32) * (r.tokens / tokens) for r in fitted)
            edges = np.cumsum([w.size for w in model.weights.values()])[:-1]
            for (name, w), new in zip(model.weights.items(), np.split(mean, edges), strict=True):
                model.weights[name] = new.reshape(w.shape).astype(np.float32)
        total += tokens
    return total


def _score(model: AttentionModel, keys: np.ndarray, counts: np.ndarray, ends: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text", 1 << 22):
                words, bounds = hash_words(part.column("text"), SPACED)
                ids, texts = _stored_ids(part.column("ids"))
                chance = np.r_[0, np.cumsum(model.log_chances(ids, texts))]
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                at = np.minimum(np.searchsorted(keys, words.view(np.int64)), max(len(keys) - 1, 0))
                known = keys[at] == words.view(np.int64) if len(keys) else np.zeros(len(words), bool)
                seen = np.where(known, counts[at] if len(keys) else 0, 0)
                sums = lambda v: np.bincount(row[known], v[known], part.num_rows).astype(np.float64)
                rest = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays([
                    part.column("row"), pa.array(np.diff(bounds) + 1), pa.array(sums(np.ones(len(words))) + (ends > 0)),
                    pa.array(sums(np.log10(seen + 1.0)) + np.log10(ends + 1)),
                    pa.array((chance[texts[1:]] - chance[texts[:-1]]) / np.log(10)),
                    pa.ListArray.from_arrays(pa.array(np.searchsorted(row[rest], np.arange(part.num_rows + 1)),
                                                      pa.int32()),
                                             pa.array(words.view(np.int64)[rest])),
                ], ["row", "n_tokens", "known", "base", "score", "rare"])
    return run


def score_texts(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text",
                folder: str | None = None) -> DataFrame:
    """Learn from the rows where ``training`` holds, and score all rows.

    Returns ``id``, ``training``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (an add-one word model) and ``score``, both
    log10 probabilities of the whole text.  Null texts are empty and have the
    end alone.  Ids may be null or repeated; the result has a row per row.
    """
    folder = folder or tokenizer_dir()
    texts = docs.select(F.struct(F.col(f"`{id_col}`").alias("id"), training.alias("training")).alias("row"),
                        F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))
    texts = materialize(texts.withColumn("ids", split_texts(F.col("text"), folder)))
    taught = texts.where("row.training")
    counts = materialize(taught.select("text", "ids").mapInArrow(_count, "subword boolean, key long, count long")
                         .groupBy("subword", "key").agg(F.sum("count").alias("count")))
    ends = taught.count()
    words = counts.where("not subword").select("key", "count")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = total + ends, distinct + (ends > 0)
    frequent = words.orderBy(F.desc("count"), "key").limit(FREQUENT_WORDS).toArrow().sort_by("key")
    subwords = np.zeros(VOCABULARY)
    for r in counts.where("subword").collect():  # at most one row per subword id
        subwords[r.key] = r["count"]
    subwords[END_ID] = ends

    model = new_model(subwords)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < FIRST_TEXTS / max(ends, 1) * (1 << 30)
    sample = taught.where(chosen).select("ids").limit(2 * FIRST_TEXTS)
    model.train(*_stored_ids(sample.toArrow().column("ids").combine_chunks()))
    train_on_all(model, taught, folder)

    scored = materialize(texts.mapInArrow(
        _score(model, frequent["key"].to_numpy(), frequent["count"].to_numpy(), ends),
        f"""row {texts.schema['row'].dataType.simpleString()}, n_tokens long, known double, base double,
        score double, rare array<long>""")
        .withColumn("place", F.monotonically_increasing_id()))
    count = F.coalesce("count", F.lit(0))
    rare = (scored.select("place", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("place").agg(
        F.count("count").alias("more_known"), F.sum(F.log10(count + 1)).alias("more_base")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(rare, "place", "left").select(
        "row.*", "n_tokens", plus("known", "more_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (plus("base", "more_base") - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        "score")


def run_language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents; a seventh of the ids, by checksum, is kept out of the training."""
    held_out = crc_fold(F.col("doc_id"), 7) == 2
    scored = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")
