"""Pack tokenized documents into training sequences by bin completion.

How full the sequences get depends only on how many pieces of each length
there are.  That histogram has one row per length, so the search for good
fillings runs on it alone: it takes the largest remaining length, looks by
branch and bound for the filling of the space beside it that wastes least, and
applies it as often as the histogram allows.  The pieces then take their
places by their rank among the pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.tokens import byte_bpe_ids, tokenizer_dir
from tallyframe.operators.rows import materialize
from tallyframe.sources.tables import read_table

CAPACITY = 1024
END_ID = 2
RANKED_TOGETHER = 4096


def best_filling(counts: np.ndarray, gap: int) -> list[int]:
    """The lengths to put into ``gap``: least waste, then largest pieces.

    ``counts[n]`` pieces of length ``n`` are left.  The first incumbent is the
    best fit: always the largest piece that there is room for.  The search then
    goes through fillings from the largest pieces down and enters a branch only
    if the least waste that its remaining pieces allow is below that of the
    incumbent.  A filling is dominated, and never completed, if one more piece
    or a larger one in place of another would fit, as its branch allows less
    waste.  Taking large pieces leaves the small ones, which fit anywhere.
    """
    lengths = np.flatnonzero(counts[:gap + 1])[::-1].tolist()
    # Bit t of sums[i] is set if pieces of lengths[i:] can fill t exactly.
    sums, within = [1], (2 << gap) - 1
    for n in reversed(lengths):
        filled, several, step = sums[-1], min(int(counts[n]), gap // n), 1
        while several:
            step = min(step, several)
            filled |= filled << step * n & within
            several, step = several - step, 2 * step
        sums.append(filled)
    sums.reverse()

    def bound(start: int, space: int) -> int:
        """The least waste of ``space`` with pieces of ``lengths[start:]``."""
        return space + 1 - (sums[start] & (2 << space) - 1).bit_length()

    best, waste = [], gap
    for n in lengths:
        several = min(int(counts[n]), waste // n)
        best, waste = best + [n] * several, waste - several * n

    def search(start: int, space: int, chosen: list[int]) -> None:
        nonlocal best, waste
        for i in range(start, len(lengths)):
            if bound(i, space) >= waste:
                return
            n = lengths[i]
            for several in range(min(int(counts[n]), space // n), 0, -1):
                if bound(i + 1, space - several * n) < waste:
                    search(i + 1, space - several * n, chosen + [n] * several)
        if space < waste:
            best, waste = chosen, space

    search(0, gap, [])
    return best


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths, times)``: fillings that use every piece of the histogram once."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    plan = []
    for largest in range(capacity, 0, -1):
        while counts[largest]:
            counts[largest] -= 1
            filling = [largest, *best_filling(counts, capacity - largest)]
            counts[largest] += 1
            times = min(int(counts[n]) // k for n, k in Counter(filling).items())
            for n in filling:
                counts[n] -= times
            plan.append((filling, times))
    return plan


class _Places:
    """Where the piece with a given rank among its length goes."""

    def __init__(self, plan: list[tuple[list[int], int]], capacity: int):
        rows, used, sequence = [], Counter(), 0
        for filling, times in plan:
            offsets = np.r_[0, np.cumsum(filling)]
            for length, several in Counter(filling).items():
                own = [int(offsets[i]) for i, n in enumerate(filling) if n == length]
                rows.append((length, used[length], sequence, own))
                used[length] += several * times
            sequence += times
        rows.sort(key=lambda r: r[:2])
        # Ranks of one length follow those of the length before it.
        self.before = np.cumsum([0] + [used[n] for n in range(capacity + 1)])
        self.starts = np.array([self.before[r[0]] + r[1] for r in rows], np.int64)
        self.sequence = np.array([r[2] for r in rows], np.int64)
        self.several = np.array([len(r[3]) for r in rows], np.int64)
        self.first = np.cumsum(self.several) - self.several
        self.offsets = np.array([o for r in rows for o in r[3]], np.int64)

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.before[length] + rank
        row = np.searchsorted(self.starts, at, "right") - 1
        turn, place = np.divmod(at - self.starts[row], self.several[row])
        return self.sequence[row] + turn, self.offsets[self.first[row] + place]


def _cut(folder: str, capacity: int):
    """Tokenize texts and cut long ones into pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(byte_bpe_ids(text.as_py() or "", folder), END_ID).astype("<u4")
                short = len(ids) % capacity
                edges = [0, *range(short or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
                    rows.append(i)
                    out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            columns = np.array(out, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(columns[0], pa.int32()),
                 *[pa.array(c) for c in columns[1:]]],
                ["id", "piece", "start", "length", "ids_crc32"])
    return run


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    A document is its token ids and one end id; null and empty texts are the
    end id alone.  Only documents longer than a sequence are cut, with the
    short piece first.  Returns a row per piece: ``id`` of the document (any
    type, also null or repeated), ``piece`` number, ``start`` in the document,
    ``length``, ``ids_crc32``, and its place ``sequence_id`` and ``offset``.
    """
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    cut = materialize(texts.mapInArrow(
        _cut(folder or tokenizer_dir(), capacity),
        f"id {kind}, piece int, start long, length long, ids_crc32 long"))
    histogram = {r.length: r["count"] for r in cut.groupBy("length").count().collect()}
    places = _Places(plan_sequences(histogram, capacity), capacity)

    # Rank pieces of one length in groups of bounded size, then add the sizes of
    # the groups before.
    groups = max(histogram.values(), default=1) // RANKED_TOGETHER + 1
    cut = cut.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = cut.groupBy("length", "part").count()
    before = sizes.select("length", "part", (
        F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    own = Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")
    ranked = (cut.withColumn("own", F.row_number().over(own) - 1).join(before, ["length", "part"])
              .withColumn("rank", F.col("own") + F.col("before")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(length.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return ranked.withColumn("place", place("length", "rank")).select(
        "id", "piece", "start", "length", "ids_crc32", "place.*")


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens: a row per piece."""
    return pack_documents(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
