"""Stretches of a text that repeat with a period, and the text with each repetition written once.

A run is a stretch of consecutive words with smallest period q (words q places apart are equal) that is at least
twice as long as q and cannot be extended. All runs of a text are found:

1. Periods up to 32 words: compare the text with itself at each distance.
2. Longer periods, in scales of 33 to 64, 65 to 128 words and so on. Every window has a minimizer, the smallest hash of
   the short word sequences in it. Inside a run, windows one period apart hold the same words and so have the same minimizer.
   For one window in each stretch of half the scale's size, equal minimizers at a distance within the scale are seeds. A
   run of the scale always holds such a window, and there are at most twice as many seeds as words.
3. A seed gives a distance and a place; comparing hashes of ever shorter pieces shows how far the text repeats at that
   distance to both sides.

Many texts are searched at once, one behind the other with a mark between them that equals no word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.words import mixed

SHORT_PERIODS = 32
MIN_WORDS = 12
#: Texts are searched together until they have so many words.
BLOCK_WORDS = 500_000
_BASE = 0x9E3779B97F4A7C15
_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


class _Pieces:
    """Hashes of all pieces of ``words``; equal pieces have equal hashes wherever they lie."""

    def __init__(self, words: np.ndarray) -> None:
        n = len(words)
        spread = mixed(words.astype(np.uint64) + np.uint64(1))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread * _powers(_BASE, n)[:n])])
        self._inverse = _powers(pow(_BASE, -1, 1 << 64), n)

    def of(self, starts: np.ndarray, length: int) -> np.ndarray:
        return (self._sums[starts + length] - self._sums[starts]) * self._inverse[starts]

    def all(self, length: int) -> np.ndarray:
        n = len(self._sums) - length
        return (self._sums[length:] - self._sums[:n]) * self._inverse[:n]


def _short_runs(words: np.ndarray) -> Iterator[np.ndarray]:
    """Runs by distance 1 to 32, as rows of start, end and distance."""
    for period in range(1, min(SHORT_PERIODS, len(words) // 2) + 1):
        same = np.zeros(len(words) - period + 2, bool)
        np.equal(words[period:], words[:-period], out=same[1:-1])
        starts, ends = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        long = ends - starts >= max(MIN_WORDS, 2 * period) - period
        yield np.column_stack([starts[long], ends[long] + period, np.full(long.sum(), period)])


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width``, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _seeds(pieces: _Pieces, n: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances, over ``scale`` and up to twice that, at which equal minimizers lie."""
    piece = width = scale // 4
    hashes = mixed(pieces.all(piece))
    least = _sliding(hashes, width, np.minimum)
    # A place is a minimizer if one of the windows that hold it has its hash as least value.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    order = np.argsort(hashes[chosen], kind="stable")
    places, keys = chosen[order], hashes[chosen][order]
    group = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
    # Numbers that grow with the hash first and the place second.
    ranked = group * (4 * n) + places
    windows = np.arange(0, len(least), scale // 2)
    at = windows + np.argmax(hashes[windows[:, None] + np.arange(width)] == least[windows, None], axis=1)
    own = group[np.searchsorted(keys, hashes[at])] * (4 * n) + at
    low, high = np.searchsorted(ranked, own + scale, "right"), np.searchsorted(ranked, own + 2 * scale, "right")
    count = high - low
    first = np.repeat(at, count)
    second = places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
    return first, second - first


def _new(known: np.ndarray, first: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Which seeds may lead to other runs than ``known`` (start, end, distance).

    A seed inside a run at a multiple of its period leads to that same run. Without this, one word repeated many times would
    follow as many seeds.
    """
    known = known[np.lexsort((known[:, 2], known[:, 0]))]
    if not len(known):
        return np.ones(len(first), bool)
    # Of the runs that start up to a place, the one that ends last; of equal ones that with the least distance.
    last = np.maximum.accumulate(known[:, 1])
    best = np.maximum.accumulate(np.where(np.diff(last, prepend=-1) > 0, np.arange(len(known)), 0))
    at = np.searchsorted(known[:, 0], first, "right") - 1
    run = known[best[at]]
    return ~((at >= 0) & (first + distance < run[:, 1]) & (distance % run[:, 2] == 0))


def _reach(pieces: _Pieces, n: int, places: np.ndarray, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch around each place in which every word equals the one ``distance`` later: first place, place after the last."""
    right, left = places.copy(), places.copy()
    step = 1 << max(n.bit_length() - 1, 0)
    while step:
        # Take the step where it stays in the text and the pieces are equal; steps shrink by half.
        fits = np.flatnonzero(right + distance + step <= n)
        same = fits[pieces.of(right[fits], step) == pieces.of(right[fits] + distance[fits], step)]
        right[same] += step
        fits = np.flatnonzero(left >= step)
        same = fits[pieces.of(left[fits] - step, step) == pieces.of(left[fits] - step + distance[fits], step)]
        left[same] -= step
        step //= 2
    return left, right


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of ``words`` (whole numbers) as rows of start, length and period, by start and then period.

    ``longest``: no run is longer than this; by default the number of words.
    """
    n, longest = len(words), longest or len(words)
    found = [np.zeros((0, 3), np.int64), *_short_runs(words)]
    scale = SHORT_PERIODS
    pieces = _Pieces(words) if longest > 2 * scale else None
    while longest > 2 * scale:
        first, distance = _seeds(pieces, n, scale)
        new = _new(np.concatenate(found), first, distance)
        first, distance = first[new], distance[new]
        left, right = _reach(pieces, n, first, distance)
        long = right - left >= distance
        found.append(np.unique(np.column_stack([left, right + distance, distance])[long], axis=0))
        scale *= 2
    rows = np.concatenate(found)
    # A stretch also repeats at multiples of its period; the least distance is the period.
    rows = rows[np.lexsort(rows.T[[2, 1, 0]])]
    again = np.concatenate([[False], (rows[1:, :2] == rows[:-1, :2]).all(axis=1)])[: len(rows)]
    rows = rows[~again]
    rows = np.column_stack([rows[:, 0], rows[:, 1] - rows[:, 0], rows[:, 2]])
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _search(ids: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """The rows of ``_SCHEMA`` for texts that are searched together."""
    split = [t.split() for t in texts]  # for bytes, at ASCII white space
    number: dict[bytes, int] = {}
    words = [number.setdefault(w, len(number)) for part in split for w in part]
    sizes = np.array([len(part) for part in split])
    # Word k of text t lies at k + starts[t]; between texts lies a number that occurs once.
    starts = np.cumsum(sizes + 1) - sizes - 1
    line = np.arange(len(number), len(number) + len(words) + len(texts))
    inside = np.ones(len(line), bool)
    inside[starts + sizes] = False
    line[inside] = words
    runs = find_runs(line, int(sizes.max()))
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1
    repeated = np.zeros(len(line) + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 0] + runs[:, 1], -1)
    stays = np.cumsum(repeated)[:-1] == 0
    kept = []
    for part, start, size in zip(split, starts, sizes, strict=True):
        own = stays[start : start + size]
        kept.append(b" ".join(part if own.all() else [part[k] for k in np.flatnonzero(own)]))
    fields = [pa.array(x) for x in (runs[:, 0] - starts[owner], runs[:, 1], runs[:, 2])]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(texts)))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(sizes, pa.int64()), lists, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "text"]
    )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        begin, size = 0, 0
        for k, text in enumerate(texts):
            size += len(text) // 6
            if size >= BLOCK_WORDS or k == len(texts) - 1:
                yield _search(batch.column("doc_id").slice(begin, k + 1 - begin), texts[begin : k + 1])
                begin, size = k + 1, 0


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the ``runs`` of each row's text and the ``text`` with each run's first period only.

    Words are what lies between ASCII white space, compared letter for letter and numbered from 0; the words kept are joined by one
    space. Runs have at least 12 words and are ordered by start, then period. A word goes if any run holds it after that
    run's first period. A NULL or blank text has no words and no runs. Repeated rows each get a row, rows without an id too;
    other columns are left out.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return rows.mapInArrow(_blocks, _SCHEMA)
