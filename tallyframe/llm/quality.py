"""Score document quality from weak heuristic labels.

Simple heuristics each object to a document or don't.  Expectation maximisation estimates from their agreement how reliable each of them is, and so
how likely a document with given votes is good.  A hashed linear scorer learned
from these posteriors then rates documents by finer evidence than the votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.words import SPACED, hash_spans, mix, owners, pieces, text_bytes, word_spans
from tallyframe.sources.tables import read_table

# The measure that each labeller looks at, and the value from which it objects.
LABELLERS = {
    "repeated_word": 0.05,     # words equal to the word before them
    "repeated_pair": 0.35,     # word pairs seen earlier in the text
    "symbols": 0.09,           # bytes that are neither letters, digits nor space
    "doubled_symbols": 0.02,   # symbols that repeat the byte before them
    "capitals": 0.3,           # capital letters among the bytes
    "bare_symbols": 0.1,       # words without letters or digits
    "unfinished": 0.985,       # words that do not end a clause
    "brevity": 0.2,            # one over the number of words
}
BUCKET_BITS = 16
SAMPLE_ROWS = 12_000

_SHAPES = np.arange(256, dtype=np.uint8)
_SHAPES[97:123], _SHAPES[65:91], _SHAPES[48:58], _SHAPES[128:] = 97, 65, 48, 97


def _sums(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.diff(np.r_[0, np.cumsum(flags)][edges])


def measures(texts: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """One column per labeller's measure, and the word spans they came from."""
    raw, offsets = text_bytes(texts)
    data, starts, ends, bounds = word_spans(texts, SPACED)
    words, text = hash_spans(data, starts, ends), owners(bounds)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(bounds), 1)
    shape = _SHAPES[raw]
    plain = (shape == 97) | (shape == 65) | (shape == 48)
    symbol = ~plain & (raw > 32)
    follows = np.r_[False, text[1:] == text[:-1]][:len(words)]
    again = np.r_[False, words[1:] == words[:-1]][:len(words)] & follows
    pair = mix(np.r_[np.zeros(1, np.uint64), words[:-1]][:len(words)] + mix(words))
    pair = mix(pair + text.astype(np.uint64))[follows]
    new = np.bincount(text[follows][np.unique(pair, return_index=True)[1]], minlength=len(texts))
    held = np.r_[0, np.cumsum(plain)]
    last = raw[ends - 1]
    found = np.stack([
        _sums(again, bounds) / count, 1 - np.where(count > 1, new / np.maximum(count - 1, 1), 1),
        _sums(symbol, offsets) / size,
        _sums(symbol & np.r_[False, raw[1:] == raw[:-1]][:len(raw)], offsets) / size,
        _sums(shape == 65, offsets) / size, _sums(held[ends] == held[starts], bounds) / count,
        1 - _sums((last == 46) | (last == 44) | (last == 33) | (last == 63) | (last == 59), bounds) / count,
        1 / count], 1)
    return found, (shape, starts, ends, bounds)


def votes(found: np.ndarray) -> np.ndarray:
    """1 where a labeller objects to a text."""
    return (found >= np.array(list(LABELLERS.values()))).astype(np.int64)


def estimate_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a document with each vote pattern is good.

    Treats votes as independent given the true class, and alternates between
    each labeller's rate of objections in both classes and the posteriors.  It
    starts from the belief that one objection in ten is wrong.
    """
    good = np.where(patterns.any(axis=1), 0.1, 0.95)
    for _ in range(rounds):
        share = np.clip((good * counts).sum() / max(counts.sum(), 1), 1e-3, 1 - 1e-3)
        margin = np.full(len(patterns), np.log(share / (1 - share)))
        rate = [((w * counts) @ patterns + 0.5) / ((w * counts).sum() + 1) for w in (good, 1 - good)]
        margin += patterns @ np.log(rate[0] / rate[1]) + (1 - patterns) @ np.log((1 - rate[0]) / (1 - rate[1]))
        new = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
        if np.abs(new - good).max(initial=0) < 1e-6:
            break
        good = new
    return good


def _features(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """``(row, bucket, value)`` of hashed word shapes and binned measures, and the votes."""
    found, (shape, starts, ends, bounds) = measures(texts)
    text = owners(bounds)
    slot = lambda h: (h >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    rows, buckets, values = [], [], []
    share = 2 / np.maximum(np.diff(bounds), 1)[text]
    for low, high in ((starts, np.minimum(ends, starts + 2)), (np.maximum(starts, ends - 3), ends)):
        rows.append(text)
        buckets.append(slot(hash_spans(shape, low, high)))
        values.append(share)
    bins = np.floor(np.log2(found + 1e-4) * 2).astype(np.int64) + 64
    for i, column in enumerate(bins.T):
        rows.append(np.arange(len(texts)))
        buckets.append(slot(mix(mix((column + 1000 * (i + 1)).astype(np.uint64)))))
        values.append(np.ones(len(texts)))
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(values), votes(found)


def _pattern(votes_cast: np.ndarray) -> np.ndarray:
    return votes_cast @ (1 << np.arange(votes_cast.shape[1]))


@dataclass
class QualityModel:
    """A linear scorer over hashed features."""

    bias: float
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """The chance from 0 to 1 that ``text`` is good; null counts as empty."""
        held = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = [np.empty(0)]
            for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                row, bucket, value, _ = _features(part.column(0))
                margin = np.bincount(row, value * held.weights[bucket], part.num_rows) + held.bias
                out.append(1 / (1 + np.exp(-np.clip(margin, -40, 40))))
            return pa.array(np.concatenate(out))

        return scored(text.cast("string"))


def _vote_patterns(texts: pa.Array) -> pa.Array:
    out = [np.empty(0, np.int64)]
    for part in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
        out.append(_pattern(votes(measures(part.column(0))[0])))
    return pa.array(np.concatenate(out))


def fit_quality(docs: DataFrame, text_col: str = "text", sample_rows: int = SAMPLE_ROWS,
                steps: int = 400) -> QualityModel:
    """Learn from all documents' votes how far to trust each labeller, then fit the scorer.

    The votes of all texts are counted by pattern, of which there are at most
    two to the number of labellers.  The scorer is fitted on
    about ``sample_rows`` texts chosen by hash, and never on over twice as many.  Without documents every
    text scores one half.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"))
    pattern = F.arrow_udf(_vote_patterns, "long")
    counted = texts.groupBy(pattern("text").alias("pattern")).count().collect()
    model = QualityModel(0.0, np.zeros(1 << BUCKET_BITS))
    if not counted:
        return model
    codes = np.array([r.pattern for r in counted])
    cast = codes[:, None] >> np.arange(len(LABELLERS)) & 1
    posterior = dict(zip(codes.tolist(), estimate_posteriors(
        cast, np.array([r["count"] for r in counted], float)).tolist(), strict=True))

    def to_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                row, bucket, value, cast = _features(part.column("text"))
                both, at = np.unique(row << BUCKET_BITS | bucket, return_inverse=True)
                edges = pa.array(np.searchsorted(both >> BUCKET_BITS, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([posterior[p] for p in _pattern(cast).tolist()]),
                     pa.ListArray.from_arrays(edges, pa.array((both & ((1 << BUCKET_BITS) - 1)).astype(np.int32))),
                     pa.ListArray.from_arrays(edges, pa.array(np.bincount(at, value)))],
                    ["good", "buckets", "shares"])

    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < sample_rows / sum(r["count"] for r in counted) * (1 << 30)
    sample = (texts.where(picked).limit(2 * sample_rows)
              .mapInArrow(to_features, "good double, buckets array<int>, shares array<double>").toArrow())
    target = sample.column("good").to_numpy()
    lists = sample.column("buckets").combine_chunks()
    row = np.repeat(np.arange(len(target)), lists.value_lengths().to_numpy(zero_copy_only=False))
    bucket = lists.flatten().to_numpy()
    value = sample.column("shares").combine_chunks().flatten().to_numpy()
    past = np.full(len(model.weights), 1e-6)
    for _ in range(steps if len(target) else 0):
        margin = np.bincount(row, value * model.weights[bucket], len(target)) + model.bias
        slope = (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - target) / len(target)
        step = np.bincount(bucket, value * slope[row], len(model.weights)) + 1e-6 * model.weights
        past += step ** 2
        model.weights -= 0.1 * step / np.sqrt(past)
        model.bias -= slope.sum()
    return model


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document and say whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", fit_quality(docs).score(F.col("text")).alias("score"))
    return scored.withColumn("kept", F.col("score") >= 0.5)
