"""Score texts for toxicity with a factorization machine over hashed terms.

Beside a weight for each term the model learns a vector, and every pair of
terms in a text adds the product of their vectors.  A pair can thus weigh more
than its terms do alone, such as an insult beside the mention of a group.
Terms are words and their first letters, which inflected forms share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import crc_fold
from tallyframe.llm.words import ALPHANUMERIC, hash_spans, mix, owners, pieces, word_spans
from tallyframe.sources.tables import read_table

BUCKET_BITS = 20
PREFIXES = (4, 5, 6)
# The most labelled rows of each class that the model is fitted on, and the
# most terms that it keeps.
SAMPLE_ROWS = 6000
KEPT_TERMS = 8192
FACTORS = 4


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed terms of all texts and the row that each belongs to."""
    data, starts, ends, bounds = word_spans(texts, ALPHANUMERIC)
    row, found = owners(bounds), []
    for kind, length in enumerate((None, *PREFIXES)):
        cut = ends if length is None else np.minimum(ends, starts + length)
        found.append(mix(hash_spans(data, starts, cut) + np.uint64(kind)) >> np.uint64(64 - BUCKET_BITS))
    return np.concatenate(found).astype(np.int64), np.tile(row, len(found))


def _distinct(row: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.unique(row << BUCKET_BITS | term)
    return both >> BUCKET_BITS, both & ((1 << BUCKET_BITS) - 1)


def _term_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in pieces(batch, "text"):
            term, row = _buckets(part.column("text"))
            row, term = _distinct(row, term)
            bounds = np.searchsorted(row, np.arange(part.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(term, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("label"), lists], ["label", "terms"])


@dataclass
class FactorizationMachine:
    """A logistic model with pairwise terms; ``place`` maps buckets to rows of the weights."""

    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        out = np.bincount(row, self.weights[term], rows) + self.bias
        for f in self.factors.T:
            out += 0.5 * (np.bincount(row, f[term], rows) ** 2 - np.bincount(row, f[term] ** 2, rows))
        return out

    def scores(self, texts: pa.Array) -> np.ndarray:
        term, row = _buckets(texts)
        known = self.place[term] >= 0
        row, term = _distinct(row[known], self.place[term[known]].astype(np.int64))
        return 1 / (1 + np.exp(-np.clip(self.margins(row, term, len(texts)), -40, 40)))

    def score(self, text: Column) -> Column:
        """The toxicity of ``text`` from 0 to 1; null and empty texts get the bias alone."""
        held = self

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_arrays([texts], ["text"])
            return pa.array(np.concatenate(
                [held.scores(part.column(0)) for part in pieces(batch, "text")] or [np.empty(0)]))

        return scored(text.cast("string"))


def _informative(label: np.ndarray, row: np.ndarray, term: np.ndarray) -> np.ndarray:
    """The terms whose presence departs most from independence of the label."""
    n, toxic = len(label), label.sum()
    seen = np.bincount(term, minlength=1 << BUCKET_BITS)
    with_toxic = np.bincount(term[(label == 1)[row]], minlength=1 << BUCKET_BITS)
    expected = seen * toxic / n
    spread = np.maximum(expected * (1 - toxic / n) * (1 - seen / n), 1e-9)
    chi = np.where(seen >= 4, (with_toxic - expected) ** 2 / spread, 0)
    best = np.argsort(-chi, kind="stable")[:KEPT_TERMS]
    return best[chi[best] > 12]


def fit_factorization_machine(label: np.ndarray, row: np.ndarray, term: np.ndarray, weight: np.ndarray,
                              epochs: int = 30, batch: int = 256, rate: float = 0.05,
                              shrink: float = 1e-4) -> FactorizationMachine:
    """Fit by adaptive gradient steps on ``(row, term)`` pairs sorted by row."""
    rng = np.random.default_rng(7)
    kept = _informative(label, row, term) if 0 < label.sum() < len(label) else np.empty(0, np.int64)
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[kept] = np.arange(len(kept))
    known = place[term] >= 0
    row, term = row[known], place[term[known]].astype(np.int64)
    share = np.clip((label * weight).sum() / max(weight.sum(), 1e-9), 1e-4, 1 - 1e-4)
    model = FactorizationMachine(place, float(np.log(share / (1 - share))), np.zeros(len(kept)),
                                 rng.normal(0, 0.05, (len(kept), FACTORS)))
    bounds = np.searchsorted(row, np.arange(len(label) + 1))
    past = [np.full(len(kept), 1e-3), np.full((len(kept), FACTORS), 1e-3), 1e-3]
    for _ in range(epochs if len(kept) else 0):
        for rows in np.array_split(rng.permutation(len(label)), max(len(label) // batch, 1)):
            count = np.diff(bounds)[rows]
            at = np.repeat(np.arange(len(rows)), count)
            t = term[np.repeat(bounds[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())]
            margin = model.margins(at, t, len(rows))
            slope = weight[rows] * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - label[rows]) / len(rows)
            sums = np.stack([np.bincount(at, f[t], len(rows)) for f in model.factors.T], 1)
            own, first = np.unique(t, return_inverse=True)
            step_w = np.bincount(first, slope[at], len(own)) + shrink * model.weights[own]
            pull = slope[at, None] * (sums[at] - model.factors[t])
            step_v = np.stack([np.bincount(first, p, len(own)) for p in pull.T], 1) + shrink * model.factors[own]
            for value, step, seen in ((model.weights, step_w, past[0]), (model.factors, step_v, past[1])):
                seen[own] += step ** 2
                value[own] -= rate * step / np.sqrt(seen[own])
            past[2] += slope.sum() ** 2
            model.bias -= rate * slope.sum() / np.sqrt(past[2])
    return model


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> FactorizationMachine:
    """Fit on at most ``sample_rows`` labelled rows of each class.

    The rows are those whose ids hash lowest, weighted so that each class
    counts by its share of all labels.  Rows without a label, id or document
    are skipped.  With one class only, every text gets the same score.
    """
    labels = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("int").alias("label"))
    labels = labels.where("id is not null and label in (0, 1)")
    totals = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    picked = labels.where("label = 0").orderBy(F.xxhash64("id"), "id").limit(sample_rows).union(
        labels.where("label = 1").orderBy(F.xxhash64("id"), "id").limit(sample_rows))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # At most twice sample_rows ids and labels are broadcast.
    rows = (texts.join(F.broadcast(picked), "id").select("label", "text")
            .mapInArrow(_term_lists, "label int, terms array<int>").toArrow().combine_chunks())
    label = rows.column("label").to_numpy().astype(np.float64)
    terms = rows.column("terms").combine_chunks()
    counts = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    weight = np.ones(len(label))
    for value, total in totals.items():
        weight[label == value] = total / max((label == value).sum(), 1)
    weight /= max(weight.mean(), 1e-9) if len(weight) else 1
    return fit_factorization_machine(label, np.repeat(np.arange(len(label), dtype=np.int32), counts),
                                     terms.flatten().to_numpy(), weight)


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.5,
               **options) -> DataFrame:
    """Keep the rows of ``docs`` that score below ``threshold``."""
    model = fit_toxicity(docs, labels, text_col=text_col, **options)
    return docs.where(model.score(F.col(f"`{text_col}`")) < threshold)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, is kept out of the fit."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = crc_fold(F.col("doc_id"), 5) == 0
    model = fit_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
