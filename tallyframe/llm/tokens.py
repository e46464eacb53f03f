"""Token ids of a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# How the vocabulary splits text before merging bytes.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPECIAL = {"<|endoftext|>": 50_256}


def tokenizer_dir() -> str:
    """The folder of vocabulary files that the environment names."""
    return os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=2)
def _ranks(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=4)
def _merges(folder: str, special: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = not special
    return tokenizer


def byte_bpe_ids(text: str, folder: str, special: bool = True) -> np.ndarray:
    """The ids of ``text`` in the ``byte_bpe_50k`` vocabulary of ``folder``.

    ``tiktoken`` is several times faster than ``tokenizers`` and gives the same
    ids, but it fails on very long runs of white space; those texts take the
    slower way.  The name of a special token has that token's id, or is ordinary
    text without ``special``.
    """
    try:
        return _ranks(folder).encode_to_numpy(
            text, allowed_special="all" if special else set(), disallowed_special=())
    except ValueError:
        return np.array(_merges(folder, special).encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def _token_sizes(folder: str) -> np.ndarray:
    encoding = _ranks(folder)
    return np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)], np.int64)


def byte_bpe_words(words: list[bytes], folder: str) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, sizes)``: the ids of all words end to end, and how many each has.

    Every word follows a space.  One call splits them all; only words with rare
    kinds of white space at their ends can run together, and are then split alone.
    """
    spaced = [b" " + w for w in words]
    ids = byte_bpe_ids(b"".join(spaced).decode(), folder, special=False).astype(np.int64)
    stops = np.cumsum([len(w) for w in spaced], dtype=np.int64)
    ends = np.cumsum(_token_sizes(folder)[ids])
    if np.isin(stops, ends, assume_unique=True).all():
        return ids, np.diff(np.searchsorted(ends, stops) + 1, prepend=0)
    split = [byte_bpe_ids(w.decode(), folder, special=False).astype(np.int64) for w in spaced]
    return np.concatenate(split), np.array([len(s) for s in split], np.int64)
