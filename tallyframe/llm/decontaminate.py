"""Find passages of benchmark items in documents by Wu-Manber search.

The patterns are all windows of ``window`` consecutive words of the items.
Shift tables over blocks of two words tell how far the search may skip at a
place where no pattern can end, and the places left over are looked up by
window hash and confirmed word by word.  The search runs on word hashes, with
many cursors moving over a batch of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.frames import whole_rows
from tallyframe.llm.words import ALPHANUMERIC, hash_words, mix, pieces
from tallyframe.sources.tables import read_table

# Item text that one search pass holds; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20
_TABLE_BITS = 18
_STRIDE = 512
_STEP = np.uint64(0xD6E8FEB86659FD93)


def _block_slots(before: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(before * _STEP + last) >> np.uint64(64 - _TABLE_BITS)


def _window_keys(rows: np.ndarray) -> np.ndarray:
    key = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        key = key * _STEP + column
    return mix(key)


class _Patterns:
    """All windows of one length, with their shift table and their items."""

    def __init__(self, rows: np.ndarray, items: np.ndarray):
        self.length = length = rows.shape[1]
        keys = _window_keys(rows)
        order = np.lexsort((items, keys))
        keys, items = keys[order], items[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        self.keys, self.rows, self.items = keys[first], rows[order][first], items
        self.item_bounds = np.r_[first, len(items)]
        # A block is two words; single-word patterns repeat their word.
        self.shift = np.full(1 << _TABLE_BITS, max(length - 1, 1), np.uint16)
        for end in range(min(1, length - 1), length):
            slots = _block_slots(rows[:, max(end - 1, 0)], rows[:, end])
            np.minimum.at(self.shift, slots, np.uint16(length - 1 - end))

    def ends(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where patterns end in ``words``, and which patterns they are."""
        at = np.arange(0, len(words), _STRIDE)
        stop = np.minimum(at + _STRIDE, len(words))
        at = np.maximum(at, self.length - 1)
        found = []
        while len(at):
            live = at < stop
            at, stop = at[live], stop[live]
            before = words[at - 1] if self.length > 1 else words[at]
            shift = self.shift[_block_slots(before, words[at])]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
        ends = np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)
        rows = words[ends[:, None] + np.arange(1 - self.length, 1)]
        which = np.searchsorted(self.keys, _window_keys(rows))
        which[which == len(self.keys)] = 0
        same = (self.rows[which] == rows).all(axis=1)
        return ends[same], which[same]


class PassageIndex:
    """The windows of a bounded set of items, ready to search texts."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int):
        self.ids = pa.array(ids, pa.string())
        words, bounds = hash_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        sizes = np.minimum(np.diff(bounds), window)
        self.patterns = []
        for length in np.unique(sizes[sizes > 0]):
            which = np.flatnonzero(sizes == length)
            count = np.diff(bounds)[which] - length + 1
            item = np.repeat(which, count)
            start = np.arange(len(item)) - np.repeat(np.cumsum(count) - count, count) + bounds[item]
            self.patterns.append(_Patterns(words[start[:, None] + np.arange(length)], item))

    def search(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Word count, hit spans ``[start, end)`` and found item ids per text."""
        words, bounds = hash_words(texts, ALPHANUMERIC)
        edges = np.zeros(len(words) + 1, np.int32)
        pairs = [np.empty((0, 2), np.int64)]
        for p in self.patterns:
            ends, which = p.ends(words)
            row = np.searchsorted(bounds, ends, "right") - 1
            whole = ends - p.length + 1 >= bounds[row]
            ends, which, row = ends[whole], which[whole], row[whole]
            np.add.at(edges, ends - p.length + 1, 1)
            np.add.at(edges, ends + 1, -1)
            seen = np.unique(np.stack([row, which], 1), axis=0)
            count = np.diff(p.item_bounds)[seen[:, 1]]
            place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            items = p.items[np.repeat(p.item_bounds[seen[:, 1]], count) + place]
            pairs.append(np.stack([np.repeat(seen[:, 0], count), items], 1))
        hit = np.cumsum(edges[:-1]) > 0
        # Spans break where the hit state changes and where a text begins.
        starts = hit & ~np.r_[False, hit[:-1]]
        inner = bounds[1:-1][bounds[1:-1] < len(words)]
        starts[inner] |= hit[inner]
        stops = hit & ~np.r_[hit[1:], False]
        cut = inner[inner > 0] - 1
        stops[cut] |= hit[cut]
        starts, stops = np.flatnonzero(starts), np.flatnonzero(stops) + 1
        row = np.searchsorted(bounds, starts, "right") - 1
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - bounds[row]), pa.array(stops - bounds[row])], ["start", "end"])
        rows = np.arange(len(bounds))
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, rows), pa.int32()), spans)
        pairs = np.unique(np.concatenate(pairs), axis=0)
        items = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(pairs[:, 0], rows), pa.int32()), self.ids.take(pa.array(pairs[:, 1])))
        return pa.array(np.diff(bounds), pa.int64()), spans, items


def _search_pass(rows: DataFrame, index: PassageIndex) -> DataFrame:
    """Add what ``index`` finds to the spans and items found so far."""
    names = rows.columns
    schema = rows.schema if "n_words" in names else f"""
        row {rows.schema['row'].dataType.simpleString()}, text string, n_words bigint,
        spans array<array<struct<start: bigint, end: bigint>>>, items array<array<string>>"""
    held = rows.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "text"):
                n, *found = held.value.search(part.column("text"))
                out = []
                for name, new in zip(("spans", "items"), found, strict=True):
                    one = pa.ListArray.from_arrays(pa.array(np.arange(len(new) + 1), pa.int32()), new)
                    if name in names:
                        old = part.column(name).to_pylist()
                        one = pa.array([a + b for a, b in zip(old, one.to_pylist(), strict=True)], one.type)
                    out.append(one)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("text"), n, *out],
                    ["row", "text", "n_words", "spans", "items"])

    return rows.mapInArrow(run, schema)


def find_passages(docs: DataFrame, items: DataFrame, text_col: str = "text", item_id: str = "item_id",
                  item_text: str = "text", window: int = 10) -> DataFrame:
    """Search every document for passages of ``window`` words shared with items.

    Returns a row per input row: ``row`` (its columns as a struct), ``n_words``,
    ``spans`` (word ranges ``[start, end)`` inside any occurrence, merged) and
    ``items`` (distinct ids of the items found, as strings).  Items of fewer
    words are searched whole; null or wordless items and documents match
    nothing.  The items are searched in blocks of ``BLOCK_BYTES`` of text, so
    what a task holds does not grow with the benchmark.
    """
    items = items.select(F.col(f"`{item_id}`").cast("string").alias("id"),
                         F.col(f"`{item_text}`").cast("string").alias("text")).where("id is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = whole_rows(docs, text_col)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found = _search_pass(found, PassageIndex([r.id for r in part], [r.text for r in part], window))
    return found.select("row", "n_words", _merged("spans").alias("spans"),
                        F.array_distinct(F.flatten("items")).alias("items"))


def _merged(spans: str) -> Column:
    """Join the spans found by all passes where they touch or overlap."""
    several = F.aggregate(
        F.array_sort(F.flatten(spans)),
        F.expr("cast(array() as array<struct<start: bigint, end: bigint>>)"),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["start"].alias("start"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))),
        ).otherwise(F.concat(done, F.array(s))))
    return F.when(F.size(spans) == 1, F.col(spans)[0]).otherwise(several)


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Keep the rows of ``docs`` that hold no passage of any item."""
    return find_passages(docs, items, **options).where(F.size("spans") == 0).select("row.*")


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside passages of ten words shared with
    a benchmark item, the number of such items and a digest of their ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "row.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"))
