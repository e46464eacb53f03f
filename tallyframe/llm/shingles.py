"""Word shingle sets and their SuperMinHash signatures."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tallyframe.llm.words import SPACED, hash_words, mix

_STEP = np.uint64(0xD6E8FEB86659FD93)
_OPEN = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(texts: pa.Array, size: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` consecutive words.

    A text of fewer words has its whole word sequence as one shingle; a text
    without words has none.
    """
    words, bounds = hash_words(texts, SPACED)
    chained = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        chained = chained * _STEP + words[i:i + len(chained)]
    chained = mix(chained)
    out = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= size:
            out.append(np.unique(chained[start:end - size + 1]))
        elif end > start:
            key = np.uint64(end - start)
            for w in words[start:end]:
                key = mix(np.array([key]) * _STEP + w)[0]
            out.append(np.array([key]))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def super_min_hash(sets: list[np.ndarray], slots: int, group: int = 1 << 15) -> np.ndarray:
    """The SuperMinHash signature of each set, one row of ``slots`` values.

    Every element visits the slots in a random order of its own; on its visit
    number j it offers ``j + a random fraction`` to the slot, and each slot
    keeps its least offer.  The ranks of one element are thus spread over all
    slots, which lowers the variance of the estimated similarity below that
    of independent hashes.  A set is done once all its slots are filled, as
    later offers can only be larger; sets larger than ``slots`` need few visits.
    An empty set keeps unfilled slots.
    """
    out = np.full((len(sets), slots), _OPEN, np.uint64)
    sizes = np.array([len(s) for s in sets], np.int64)
    at = 0
    while at < len(sets):
        to = max(int(np.searchsorted(np.cumsum(sizes[at:]), group, "right")), 1) + at
        _fill(out[at:to], np.concatenate(sets[at:to]), np.repeat(np.arange(to - at), sizes[at:to]))
        at = to
    return out


def _fill(out: np.ndarray, elements: np.ndarray, row: np.ndarray) -> None:
    slots = out.shape[1]
    flat = out.reshape(-1)
    order = np.tile(np.arange(slots, dtype=np.uint16), (len(elements), 1))
    live = np.arange(len(elements))
    for visit in range(slots):
        drawn = mix(elements[live] + mix(np.array([visit + 1], np.uint64)))
        swap = visit + (((drawn >> _HALF) * np.uint64(slots - visit)) >> _HALF).astype(np.int64)
        slot = order[live, swap]
        order[live, swap] = order[live, visit]
        np.minimum.at(flat, row[live] * slots + slot, (np.uint64(visit) << _HALF) | (drawn & _LOW))
        unfilled = (out == _OPEN).any(axis=1)
        live = live[unfilled[row[live]]]
        if not len(live):
            break


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` signature values, different in each band."""
    bands = signatures.reshape(len(signatures), -1, rows)
    keys = np.tile(np.arange(bands.shape[1], dtype=np.uint64), (len(signatures), 1))
    for i in range(rows):
        keys = mix(keys * _STEP + bands[:, :, i])
    return keys.view(np.int64)
