"""Hashes of words and word sequences, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
CHUNK_BYTES = 4_000_000


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word, number of words up to each text's end).

    Words are runs of anything but ASCII white space; A to Z count as a to z.
    """
    encoded = [t.encode("utf-8", "replace") for t in texts]
    data = _LOWER[np.frombuffer(b" ".join(encoded) + b" ", np.uint8)]
    inside = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # A word is a number in base _BASE; dividing by the power of its place makes it the same anywhere.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data))[:-1])])
    inverse = _powers(pow(_BASE, -1, 1 << 64), len(data))
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(t) + 1 for t in encoded])
    return hashes, np.searchsorted(starts, text_ends)


def chunked(texts: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    """(number of the text, hashes of its words) for every text, hashed in chunks of bounded size."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES or k == len(texts) - 1:
            hashes, ends = word_hashes(texts[begin : k + 1])
            yield from enumerate(np.split(hashes, ends[:-1]), begin)
            begin, size = k + 1, 0


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``size`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + words[k : len(words) - size + 1 + k]
    return np.unique(mixed(runs))
