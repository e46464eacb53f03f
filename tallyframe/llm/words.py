"""Word hashing over whole Arrow batches of text.

The operators that compare texts by their words need each word's identity,
not its string.  Hashing every word of a batch with a few numpy passes over
its bytes costs a small fraction of splitting it into Python strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEGMENT = 1 << 15


def byte_table(separators: bytes) -> np.ndarray:
    """A map of UTF-8 bytes that lowers A-Z and sends separators to 0."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[0] = 255  # a NUL belongs to its word; UTF-8 never holds this byte
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


# Words are what lies between ASCII white space ...
SPACED = byte_table(b" \t\n\v\f\r")
# ... or runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the offset of each text."""
    texts = texts.fill_null("") if texts.null_count else texts
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_spans(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(data, starts, ends, bounds)`` of the words of all texts.

    ``data`` holds the mapped bytes; text ``i`` has the words
    ``bounds[i]:bounds[i + 1]``.
    """
    raw, offsets = text_bytes(texts)
    data = table[raw]
    inside = data != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    # A text's first byte starts a word even where the text before it ends in one.
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    edges = edges[inside[edges]]
    first[edges] = True
    last[edges[inside[edges - 1]] - 1] = True
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return data, starts, ends, np.searchsorted(starts, offsets)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    size = min(max(_SEGMENT, int((ends - starts).max(initial=0))), max(len(data), 1))
    up, down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(int(np.searchsorted(ends, base + size, "right")), at + 1)
        part = data[base:ends[to - 1]].astype(np.uint64)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up[:len(part)], out=sums[1:])
        s, e = starts[at:to] - base, ends[at:to] - base
        out[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(out)


def hash_words(texts: pa.Array, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, bounds)``: text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``."""
    data, starts, ends, bounds = word_spans(texts, table)
    return hash_spans(data, starts, ends), bounds


def pieces(batch: pa.RecordBatch, column: str, size: int = 1 << 20):
    """Cut a batch into runs of rows with about ``size`` bytes of text each.

    Bounds the memory of the numpy passes, which take some 30 times the size of
    their text; one longer text is a run alone.
    """
    _, offsets = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1, at + 1)
        yield batch.slice(at, to - at)
        at = to


def owners(bounds: np.ndarray) -> np.ndarray:
    """The row of each word."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
