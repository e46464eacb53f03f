"""Mine hard negatives: rows of another label that score close to a positive.

Scores are exact integers, computed with fast 32-bit float products.  A residue
number system makes that possible: vectors are reduced modulo several small
primes, so that every product of two blocks stays where floats are exact, and
the remainders together give back the signed score.  One pass over all rows
finds each anchor's positives, a second one what lies in their windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.rows import materialize

PRIMES = (997, 991, 983, 977, 971, 967)
SUMMED = 64  # so many products of remainders, each at most half a prime, stay below 2 ** 24
LARGEST_NORM = 2.0 ** 56
ANCHORS, ROWS = 512, 4096  # vectors in a block of anchors, and in one of all rows


def _centred(x: np.ndarray, prime: int) -> np.ndarray:
    """The remainders of whole numbers that lie nearest to zero."""
    return x - prime * np.rint(x / prime)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of two blocks of integer vectors, exactly.

    No squared norm may exceed ``LARGEST_NORM``.
    """
    norms = [np.sqrt((m.astype(np.float64) ** 2).sum(1).max(initial=0)) for m in (a, b)]
    covered, out, digits = 1, np.zeros((len(a), len(b)), np.int64), []
    for prime in PRIMES:
        rest = np.zeros(out.shape, np.float32)
        one, other = (_centred(m.astype(np.float64), prime).astype(np.float32) for m in (a, b))
        for at in range(0, a.shape[1], SUMMED):
            rest += _centred(one[:, at:at + SUMMED] @ other[:, at:at + SUMMED].T, np.float32(prime))
        # The next digit of the score in the mixed radix of the primes so far.
        for earlier, digit in digits:
            inverse = _centred(np.float32(pow(earlier, -1, prime)), prime)
            rest = _centred(_centred(rest - digit, np.float32(prime)) * inverse, np.float32(prime))
        rest = _centred(rest, np.float32(prime))
        digits.append((prime, rest))
        out += rest.astype(np.int64) * covered
        covered *= prime
        if covered > 2 * norms[0] * norms[1] + 2:
            break
    return out


def first_places(scores: np.ndarray, allowed: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``(row, column)`` of the ``count`` largest allowed scores of each row, ties to the left."""
    masked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if masked.shape[1] > count:
        allowed = allowed & (masked >= np.partition(masked, -count, axis=1)[:, -count:].min(axis=1, keepdims=True))
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -masked[row, column], row))
    row, column = row[order], column[order]
    kept = np.arange(len(row)) - np.searchsorted(row, row) < count
    return row[kept], column[kept]


def _block(members: pa.StructArray) -> tuple[np.ndarray, ...]:
    """``(id, label, vectors)`` of a block, in order of the ids."""
    ids, labels = members.field("id").to_numpy(), members.field("label").to_numpy(zero_copy_only=False)
    vectors = members.field("vector").flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], labels[order], vectors[order], order


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for anchors, rows in zip(batch.column("anchors"), batch.column("members"), strict=True):
            asked, found = _block(anchors.values), _block(rows.values)
            if asked[2].shape[1] == found[2].shape[1]:
                yield anchors.values, asked, found, exact_scores(asked[2], found[2])


def _positives(count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, (ids, labels, *_), (others, other_labels, *_), scores in _block_pairs(batches):
            same = (labels[:, None] == other_labels) & (ids[:, None] != others)
            row, column = first_places(scores, same, count)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[row]), pa.array(others[column]), pa.array(scores[row, column])], ["anchor", "positive", "score"])
    return run


def _negatives(count: int, low: int, high: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for anchors, (ids, labels, _, order), (others, other_labels, *_), scores in _block_pairs(batches):
            lists = anchors.field("positives").take(pa.array(order))
            owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
            positive, limit = (lists.flatten().field(f).to_numpy() for f in ("positive", "score"))
            different = labels[:, None] != other_labels
            place = np.arange(len(owner)) - np.searchsorted(owner, owner)
            for turn in range(place.max(initial=-1) + 1):
                chosen = place == turn
                own, bound = owner[chosen], limit[chosen][:, None]
                near = scores[own]
                inside = different[own] & (low * bound <= 100 * near) & (100 * near <= high * bound)
                row, column = first_places(near, inside, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v) for v in (ids[own[row]], positive[chosen][row], bound[row, 0], others[column], near[row, column])],
                    ["anchor", "positive", "positive_score", "negative", "score"])
    return run


def _blocks(rows: DataFrame, size: int, count: int, *more: str) -> DataFrame:
    """``members``: the rows in blocks of about ``size`` vectors of one length."""
    number = max(-(-count // size), 1)
    rows = rows.withColumn("length", F.size("vector")).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(number)))
    return (rows.repartition(number, "length", "block").groupBy("length", "block")
            .agg(F.collect_list(F.struct("id", "label", "vector", *more)).alias("members")).select("members"))


def _ranked(rows: DataFrame, keys: list[str], tie: str, count: int) -> DataFrame:
    """The first ``count`` rows of each key by score, with their ``rank``."""
    window = Window.partitionBy(*keys).orderBy(F.desc("score"), tie)
    return rows.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, count: int = 10, low: int = 30, high: int = 90,
                   scale: int = 256) -> DataFrame:
    """``(anchor, positive, rank, negative, positive_score, score)`` for the rows where ``anchor`` holds.

    Components become ``floor(scale * x)``, and scores are inner products.  An
    anchor's positives are the ``positives`` best rows of its label.  For each,
    its negatives are the ``count`` best rows of other labels with at least
    ``low`` and at most ``high`` percent of the positive's score.  Ties go to
    smaller ids.

    Rows without an id or label take no part, nor do vectors that are null,
    hold null or non-finite components, or have a scaled norm over ``2 ** 28``.
    Vectors meet only those of their own length.  Of rows that repeat an id,
    the one with the smallest label and vector counts.
    """
    scaled = F.transform(F.col(f"`{vector_col}`"), lambda x: x.cast("double") * scale)
    norm = F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x)
    vectors = (rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{label_col}`").cast("long").alias("label"),
                           scaled.alias("scaled"), F.coalesce(anchor, F.lit(False)).alias("asked"))
               .where("id is not null and label is not null and size(scaled) > 0").where(norm <= LARGEST_NORM)
               .select("id", F.struct("label", F.transform("scaled", lambda x: F.floor(x).try_cast("int")).alias("vector"), "asked").alias("row"))
               .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*"))
    vectors = materialize(vectors)
    total, asked = vectors.agg(F.count("*"), F.count_if("asked")).first()
    blocks = materialize(_blocks(vectors, ROWS, total))
    anchors = vectors.where("asked")
    meet = lambda blocked: blocks.crossJoin(blocked.select(F.col("members").alias("anchors")))

    best = meet(_blocks(anchors, ANCHORS, asked)).mapInArrow(_positives(positives), "anchor long, positive long, score long")
    best = _ranked(best, ["anchor"], "positive", positives)
    wanted = best.groupBy("anchor").agg(F.collect_list(F.struct("positive", "score")).alias("positives"))
    anchors = materialize(anchors.join(wanted, F.col("id") == F.col("anchor")).drop("anchor"))
    found = meet(_blocks(anchors, ANCHORS, asked, "positives")).mapInArrow(
        _negatives(count, low, high), "anchor long, positive long, positive_score long, negative long, score long")
    return _ranked(found, ["anchor", "positive", "positive_score"], "negative", count).select(
        "anchor", "positive", "rank", "negative", "positive_score", "score")
