"""Benchmark passages inside training documents, also when lightly reworded.

1. Every document is read in overlapping windows of three times an item's length. A window holds the item if the two
   have a long common subsequence of words, or a somewhat shorter one together with the item's answer, its closing
   words, in place.
   Items of under eight words must occur whole.
2. Few windows need that comparison. An item of ``m`` words that shares ``c`` of them with a window shares at least ``t``
   of its ``m - c + t`` rarest, so only windows with ``t`` of those are compared. This leaves out no window that
   would count, however common the item's words are.

How common words are is counted over all documents. It decides how fast the search is, not what it finds.
A benchmark is small, so its words travel with the tasks; a large one is searched in blocks of items.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.words import chunked

ITEM_BLOCK = 2_000
# A window is so many times as long as the item and starts at every multiple of the item's length.
SPAN = 3
#: Shorter items, such as "yes" or a name, are no evidence. Those below WHOLE_BELOW words count only word for word.
LEAST_WORDS, WHOLE_BELOW = 3, 8
LONG, SHORT, ANSWER_WORDS = 0.7, 0.55, 5
# The share of the words an item must have in common with a window that is asked of its rarest words.
RARE_SHARE = 0.4


@dataclass(frozen=True)
class Index:
    """``words``: sorted hashes of the items' rarest words; ``first`` and ``items``: the items that each belongs to, from
    ``items[first[k]]`` on; ``least``: how many of them a window needs; ``ids`` and ``texts``: the items and their word hashes."""

    words: np.ndarray
    first: np.ndarray
    items: np.ndarray
    least: np.ndarray
    lengths: np.ndarray
    ids: list
    texts: list[np.ndarray]


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one machine operation for many cells of the table."""
    places: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b.tolist():
        here = row & places.get(word, 0)
        row = ((row + here) | (row - here)) & full
    return len(a) - row.bit_count()


def _counts(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in the text, places in the vocabulary) of its words that the vocabulary has."""
    place = np.searchsorted(vocabulary, words)
    at = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == words)
    return at, place[at]


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """In how many of ``docs`` each word of the vocabulary occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for _, words in chunked(batch["text"].tolist()):
                held = np.zeros(len(vocabulary), bool)
                held[_counts(words, vocabulary)[1]] = True
                seen += held
        yield pd.DataFrame({"term": np.flatnonzero(seen), "n": seen[seen > 0]})

    rows = docs.select("text").mapInPandas(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows["term"].to_numpy(np.int64)] = rows["n"]
    return out


def build_index(items: pd.DataFrame, docs: DataFrame) -> Index | None:
    """The rarest words of these items (``item_id``, ``text``); None if no item has enough words."""
    hashed = [(i, w) for i, (_, w) in zip(items["item_id"], chunked(items["text"].tolist()), strict=True) if len(w) >= LEAST_WORDS]
    if not hashed:
        return None
    ids, texts = [i for i, _ in hashed], [w for _, w in hashed]
    vocabulary = np.unique(np.concatenate(texts))
    frequencies = document_frequencies(docs, vocabulary)
    least, pairs = [], []
    for item, words in enumerate(texts):
        shared = int(np.ceil(SHORT * len(words) - 1e-9)) if len(words) >= WHOLE_BELOW else len(words)
        least.append(int(np.ceil(RARE_SHARE * shared)))
        terms = np.searchsorted(vocabulary, words)
        rarest = terms[np.lexsort((terms, frequencies[terms]))][: len(words) - shared + least[-1]]
        pairs += [(term, item) for term in np.unique(rarest).tolist()]
    terms, owners = np.array(sorted(pairs)).T
    used, first = np.unique(terms, return_index=True)
    return Index(vocabulary[used], np.append(first, len(terms)), owners, np.array(least), np.array([len(t) for t in texts]), ids, texts)


def _candidates(words: np.ndarray, index: Index) -> list[tuple[int, int]]:
    """(item, first word of the window) for windows with enough of an item's rarest words."""
    at, terms = _counts(words, index.words)
    owners = index.first[terms + 1] - index.first[terms]
    ends = np.cumsum(owners)
    if not len(at):
        return []
    items = index.items[np.arange(ends[-1]) + np.repeat(index.first[terms] - ends + owners, owners)]
    order = np.argsort(items, kind="stable")
    items, places = items[order], np.repeat(at, owners)[order]
    # The first of enough words in a row for the same item, and the last.
    last = np.arange(len(items)) + index.least[items] - 1
    begin = np.flatnonzero(last < len(items))
    begin = begin[items[last[begin]] == items[begin]]
    item, low, high = items[begin], places[begin], places[last[begin]]
    step = index.lengths[item]
    found = set()
    for back in range(SPAN):
        start = (low // step - back) * step
        fits = (start >= 0) & (high < start + SPAN * step)
        found.update(zip(item[fits].tolist(), start[fits].tolist(), strict=True))
    return sorted(found)


def _overlap(window: np.ndarray, item: np.ndarray) -> float:
    """The share of the item's words found in order in a window, or 0 if that is too little."""
    if len(item) < WHOLE_BELOW:
        return float(any((window[k : k + len(item)] == item).all() for k in np.flatnonzero(window[: len(window) - len(item) + 1] == item[0])))
    # Few words in common rule out a long subsequence without looking at their order.
    own = set(item.tolist())
    if len(own.intersection(window.tolist())) < SHORT * len(item) - (len(item) - len(own)):
        return 0.0
    share = common_length(item, window) / len(item)
    if share >= LONG:
        return share
    answer = item[-ANSWER_WORDS:]
    whole = share >= SHORT and any((window[k : k + len(answer)] == answer).all() for k in np.flatnonzero(window[: 1 - len(answer)] == answer[0]))
    return share if whole else 0.0


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``overlap`` (0 to 1) for each document that holds a benchmark item.

    ``docs`` has ``doc_id`` and ``text``; ``benchmark`` has ``item_id`` and ``text``. Items of under eight
    words must occur word for word; those of one or two are no evidence and are not searched. A NULL text holds nothing; without
    items the result is empty. Repeated rows of either table repeat their results.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    names = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, overlap double"
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = max(1, -(-items.count() // ITEM_BLOCK))
    found = docs.sparkSession.createDataFrame([], names)
    for block in range(blocks):
        index = build_index(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas(), docs)
        if index is None:
            continue

        def search(batches: Iterator[pd.DataFrame], index: Index = index) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows, ids = [], batch["doc_id"].tolist()
                for k, words in chunked(batch["text"].tolist()):
                    best: dict[int, float] = {}
                    for item, start in _candidates(words, index):
                        window = words[start : start + SPAN * len(index.texts[item])]
                        best[item] = max(best.get(item, 0), _overlap(window, index.texts[item]))
                    rows += [(ids[k], index.ids[item], share) for item, share in best.items() if share]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "overlap"])

        found = found.unionByName(docs.mapInPandas(search, names))
    return found
