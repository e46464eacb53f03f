"""A small causal self-attention model in numpy, with its training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WINDOW, OVERLAP, WIDTH = 32, 4, 16


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(text, start)`` of the windows over texts of ``sizes`` tokens.

    Windows after a text's first one repeat ``OVERLAP`` tokens as context, so
    that every token is scored once and none without a past.
    """
    step = WINDOW - OVERLAP
    count = 1 + np.maximum(sizes - WINDOW + step - 1, 0) // step
    text = np.repeat(np.arange(len(sizes)), count)
    return text, (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)) * step


class _Adam:
    """Changes weights in place by their gradients."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights, self.steps = weights, 0
        self.moments = {name: (np.zeros_like(w), np.zeros_like(w)) for name, w in weights.items()}

    def step(self, slopes: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        scale = rate / (1 - 0.9 ** self.steps)
        for name, slope in slopes.items():
            mean, square = self.moments[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            self.weights[name] -= (scale * mean / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


@dataclass
class AttentionModel:
    """Gives the chance of each token class after the tokens before it.

    One attention head reads up to ``WINDOW`` earlier tokens.  The chance of a
    token is that of its class times ``within``, its share of the class.
    """

    weights: dict[str, np.ndarray]
    slot: np.ndarray          # input row of each token id; row 0 is the start of a text
    kind: np.ndarray          # class of each token id
    within: np.ndarray        # log of each token's share of its class

    def _forward(self, slots: np.ndarray) -> tuple[np.ndarray, ...]:
        """``(read, heads, heat)``: what the classes are told from, and how it came about.

        A row of ``read`` is a token's own vector, the mix of those before it and a one.
        """
        w = self.weights
        read = np.empty((*slots.shape, 2 * WIDTH + 1), np.float32)
        read[:, :, -1] = 1
        np.add(w["token"].take(slots, axis=0), w["place"], out=read[:, :, :WIDTH])
        heads = (_flat(read)[:, :WIDTH] @ w["heads"]).reshape(*slots.shape, 3 * WIDTH)
        q, k, v = _thirds(heads)
        heat = q @ k.transpose(0, 2, 1)
        heat *= WIDTH ** -0.5
        # Beside its own weight of one, a token's sum of weights is never zero.
        heat -= heat.diagonal(axis1=1, axis2=2)[:, :, None].copy()
        np.exp(np.minimum(heat, _MOST, out=heat), out=heat)
        heat /= (heat @ _ONES[:WINDOW])[:, :, None]
        np.matmul(heat, v, out=read[:, :, WIDTH:-1])
        return read, heads, heat

    def _room(self, batch: int) -> np.ndarray:
        """Memory for the class scores of ``batch`` windows; taking it anew for each costs more than the products."""
        return np.empty((batch * WINDOW, self.weights["classes"].shape[1]), np.float32)

    def _classes(self, read: np.ndarray, room: np.ndarray) -> np.ndarray:
        out = np.matmul(read, self.weights["classes"], out=room[:len(read)])
        # Fitted scores are far below this; it only keeps the exponential finite.
        return np.minimum(out, 60, out=out) if out.max(initial=0) > 60 else out

    def log_chances(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log chance of every token; text ``i`` is ``ids[bounds[i]:bounds[i + 1]]``."""
        out = self.within[ids].astype(np.float64)
        before = np.r_[0, self.slot[ids]][:len(ids)]
        before[bounds[:-1][bounds[:-1] < len(ids)]] = 0
        text, start = windows(np.diff(bounds))
        first, end = bounds[text] + start, bounds[text + 1]
        kind, room = self.kind[ids], self._room(64)
        for part in range(0, len(first), 64):
            at = first[part:part + 64, None] + np.arange(WINDOW)
            inside = at < end[part:part + 64, None]
            read = self._forward(before[np.where(inside, at, 0)])[0]
            inside[:, :OVERLAP] &= start[part:part + 64, None] == 0
            at = at[inside]
            scores = self._classes(read[inside], room)
            picked = scores[np.arange(len(at)), kind[at]]
            out[at] += picked - np.log(np.exp(scores, out=scores) @ _ONES[:scores.shape[1]])
        return out

    def train(self, ids: np.ndarray, bounds: np.ndarray, steps: int = 2000, batch: int = 64,
              rate: float = 0.01) -> None:
        """Fit all weights by Adam on random windows of the texts."""
        rng = np.random.default_rng(11)
        count = len(windows(np.diff(bounds))[0])
        picks = (rng.integers(0, count, batch) for _ in range(steps if len(ids) else 0))
        rates = (rate * min(1, 2 * (1 - step / (steps + 1))) for step in range(1, steps + 1))
        self._fit(ids, bounds, zip(picks, rates, strict=False), _Adam(self.weights))

    def train_once(self, parts: Iterable[tuple[np.ndarray, np.ndarray]], rate: float, batch: int = 64) -> int:
        """Go on fitting with every window of all parts once; returns the number of tokens."""
        rng, adam, tokens = np.random.default_rng(13), _Adam(self.weights), 0
        for ids, bounds in parts:
            order = rng.permutation(len(windows(np.diff(bounds))[0]))
            picks = np.array_split(order, -(-len(order) // batch)) if len(ids) else []
            self._fit(ids, bounds, ((pick, rate) for pick in picks), adam)
            tokens += len(ids)
        return tokens

    def _fit(self, ids: np.ndarray, bounds: np.ndarray, picks: Iterable[tuple[np.ndarray, float]],
             adam: _Adam) -> None:
        before = np.r_[0, self.slot[ids]][:len(ids)]
        before[bounds[:-1][bounds[:-1] < len(ids)]] = 0
        text, start = windows(np.diff(bounds))
        first, end = bounds[text] + start, bounds[text + 1]
        kind, room = self.kind[ids], self._room(0)
        for pick, rate in picks:
            if len(room) < len(pick) * WINDOW:
                room = self._room(len(pick))
            at = first[pick, None] + np.arange(WINDOW)
            inside = at < end[pick, None]
            at = np.where(inside, at, 0)
            adam.step(self._slopes(before[at], kind[at], inside, room), rate)

    def _slopes(self, slots: np.ndarray, target: np.ndarray, inside: np.ndarray,
                room: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean loss over the tokens ``inside``."""
        w = self.weights
        read, heads, heat = self._forward(slots)
        out = self._classes(_flat(read), room)
        total = np.exp(out, out=out) @ _ONES[:out.shape[1]]
        # The slope of a class's score is its chance, less one for the class that came.
        out[np.arange(len(out)), target.reshape(-1)] -= total
        share = (inside.reshape(-1) / (total * np.float32(inside.sum())))[:, None].astype(np.float32)
        d_read = (out @ w["classes"].T).reshape(read.shape)
        d_read *= share.reshape(*slots.shape, 1)
        d_mixed = d_read[:, :, WIDTH:-1]
        q, k, v = _thirds(heads)
        d_heat = d_mixed @ v.transpose(0, 2, 1)
        # What all weights of a token's mix have in common doesn't change the mix.
        d_heat -= np.einsum("btw,btw->bt", d_mixed, read[:, :, WIDTH:-1])[:, :, None]
        d_heat *= heat
        d_heat *= WIDTH ** -0.5
        d_heads = np.empty_like(heads)
        for part, d_part in zip(_thirds(d_heads), ((d_heat, k), (d_heat.transpose(0, 2, 1), q),
                                                   (heat.transpose(0, 2, 1), d_mixed)), strict=True):
            np.matmul(*d_part, out=part)
        d_x = d_read[:, :, :WIDTH] + (_flat(d_heads) @ w["heads"].T).reshape(*slots.shape, WIDTH)
        d_token = np.empty_like(w["token"])
        for column, part in enumerate(_flat(d_x).T):
            d_token[:, column] = np.bincount(slots.reshape(-1), part, len(d_token))
        return {"token": d_token, "place": d_x.sum(axis=0),
                "heads": _flat(read)[:, :WIDTH].T @ _flat(d_heads), "classes": (share * _flat(read)).T @ out}


# Later tokens have no weight; the exponential of the others stays finite.
_MOST = np.where(np.tri(WINDOW, dtype=bool), 60, -1e9).astype(np.float32)
_ONES = np.ones(1 << 10, np.float32)  # a product with ones is the fastest sum of short rows


def _flat(a: np.ndarray) -> np.ndarray:
    return a.reshape(-1, a.shape[-1])


def _thirds(heads: np.ndarray) -> tuple[np.ndarray, ...]:
    """The queries, keys and values."""
    return heads[:, :, :WIDTH], heads[:, :, WIDTH:2 * WIDTH], heads[:, :, 2 * WIDTH:]


def new_model(counts: np.ndarray, slots: int = 1024, classes: int = 128, shared: int = 16) -> AttentionModel:
    """An untrained model for token ids seen ``counts`` times.

    Frequent tokens have a class and an input row of their own; the others
    share ``shared`` classes and rows by frequency.  An unseen token counts once.
    """
    counts = counts + 1.0
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    band = np.clip(np.log2((rank + 1) / (classes - shared)) * 2, 0, shared - 1).astype(np.int64)
    kind = np.where(rank < classes - shared, rank, classes - shared + band)
    slot = 1 + np.where(rank < slots - shared - 1, rank, slots - shared - 1 + band)
    within = np.log(counts / np.bincount(kind, counts, classes)[kind])
    rng = np.random.default_rng(5)
    normal = lambda *shape: rng.normal(0, shape[0] ** -0.5 if len(shape) > 1 else 0, shape).astype(np.float32)
    mass = np.bincount(kind, counts, classes)
    bias = np.log(np.maximum(mass, 1) / mass.sum()).astype(np.float32)
    weights = {"token": normal(slots + shared, WIDTH) * 8, "place": normal(WINDOW, WIDTH),
               "heads": np.hstack([normal(WIDTH, WIDTH) for _ in range(3)]),
               "classes": np.vstack([normal(WIDTH, classes), normal(WIDTH, classes), bias])}
    return AttentionModel(weights, slot, kind, within.astype(np.float32))
