"""How the tokens of two tokenizers line up, and how usual each pairing is in the whole corpus.

Both tokenizers cut the same bytes. Where both cut at the same place, the text falls into groups of tokens that stand for
each other; within a group, tokens link where their bytes overlap. A pair of ids is counted once for each document that links
them, which shows the usual counterpart of every token, for instance to carry embeddings from one vocabulary to another.

1. Each document is encoded and aligned once; its different pairs are stored with how often it has them.
2. A minimal perfect hash function numbers the different pairs of the corpus without gaps. Pairs are dealt into shares of bounded size
   by a hash, and each share gets a function of its own. The pair stands beside its number, so a lookup is verified.
3. Each task counts into a dense vector indexed by that number; the vectors are summed in two steps.
4. Each document's pairs are looked up in the counts, one share after the other.
"""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.store import stored
from stagehand.llm.words import mixed

#: Pairs in a share: 12 bytes each where a share is looked up.
SHARE_PAIRS = 4_000_000
#: Texts are aligned together until they have so many characters.
BLOCK_CHARS = 1_000_000
#: Counts are summed in pieces of this many.
PIECE = 1 << 16
#: Sums of the first step.
BRANCHES = 32
#: How the byte-level vocabulary splits a text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if printable, else the next from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class Aligner:
    """Encodes texts with both tokenizers and aligns the tokens."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        """``byte_path``: byte-level vocabulary as JSON, in merge order; ``piece_path``: a SentencePiece model."""
        with open(byte_path, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["content"] for t in content["added_tokens"]}
        letters = _byte_letters()
        ranks = {bytes(letters[c] for c in t): k for t, k in content["model"]["vocab"].items() if t not in added}
        # Without special tokens their strings in a text are plain text.
        self._bytes = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        a = [b""] * (max(ranks.values()) + 1)
        for token, k in ranks.items():
            a[k] = token
        b = []
        for k in range(self._pieces.get_piece_size()):
            piece = self._pieces.id_to_piece(k)
            b.append(bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(k) else piece.replace("▁", " ").encode())
        self.tokens = a, b
        self.sizes = [np.array([len(t) for t in side]) for side in self.tokens]
        # Ids as written in a group: followed by a comma, or by what ends their side of it.
        self._written = [f"{k}{end}" for side, last in ((a, "|"), (b, ";")) for end in (",", last) for k in range(len(side))]

    def encode(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers for a space and ``text``; none if either does not give back these bytes."""
        whole = b" " + text.encode()
        # The second tokenizer puts the space itself.
        both = self._bytes.encode_ordinary(f" {text}"), self._pieces.encode(text)
        if text and all(b"".join([side[k] for k in ids]) == whole for side, ids in zip(self.tokens, both, strict=True)):
            return both
        return [], []

    def align(self, texts: list[str]) -> dict[str, list]:
        """For each text: numbers of tokens, groups and links, the groups as text, and its different pairs with their numbers."""
        encoded = [self.encode(t) for t in texts]
        n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
        a, b = (np.array([k for e in encoded for k in e[side]], np.int64) for side in (0, 1))
        size_a, size_b = self.sizes[0][a], self.sizes[1][b]
        end_a, end_b = np.cumsum(size_a), np.cumsum(size_b)
        # Tokens that end where one of the other side ends close a group.
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        of_a, of_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        low, high = np.searchsorted(end_b, end_a - size_a, "right"), np.searchsorted(end_b - size_b, end_a, "left")
        first = np.repeat(np.arange(len(a)), high - low)
        second = np.arange(len(first)) - np.repeat(np.cumsum(high - low) - high, high - low)
        text_of = np.repeat(np.arange(len(texts)), n_a)
        links = np.bincount(text_of[first], minlength=len(texts))
        # One sort finds each text's different pairs.
        width = len(self.tokens[1])
        space = len(self.tokens[0]) * width
        keys, times = np.unique(text_of[first] * space + a[first] * width + b[second], return_counts=True)
        ends = np.searchsorted(keys, np.arange(1, len(texts) + 1) * space)

        # A group's tokens of the first side come before those of the second.
        before_a = np.searchsorted(of_b, of_a, "left") + np.arange(len(a))
        before_b = np.searchsorted(of_a, of_b, "right") + np.arange(len(b))
        order = np.zeros(len(a) + len(b), np.int64)
        order[before_a] = a + last_a * len(self.tokens[0])
        order[before_b] = b + 2 * len(self.tokens[0]) + last_b * width
        written = [self._written[k] for k in order.tolist()]
        groups, start = [], 0
        for n in (n_a + n_b).tolist():
            groups.append("".join(written[start : start + n])[:-1])
            start += n
        n_groups = np.bincount(text_of, weights=last_a, minlength=len(texts)).astype(np.int64)
        offsets = np.concatenate([[0], ends]).astype(np.int32)
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": links,
            "groups": groups,
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(keys % space)),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }


@lru_cache(maxsize=1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """The worker's aligner for these files."""
    return Aligner(byte_path, piece_path)


class PairNumbers:
    """A minimal perfect hash function: numbers ``n`` pairs from 0 to n - 1.

    Each level has two places for each pair that is left. A pair that has its place to itself is numbered by the places
    taken before it; the others go to the next level.
    """

    def __init__(self, pairs: np.ndarray) -> None:
        self.levels: list[tuple[int, int, np.ndarray, np.ndarray]] = []
        rest, numbered = pairs, 0
        while len(rest):
            places = 2 * len(rest) + 1
            at = self._place(rest, places, len(self.levels))
            single = np.bincount(at, minlength=places) == 1
            words = np.packbits(np.pad(single, (0, -places % 64)), bitorder="little").view(np.uint64)
            taken = np.cumsum(np.bitwise_count(words)) - np.bitwise_count(words)
            self.levels.append((places, numbered, words, taken.astype(np.uint32)))
            numbered += int(single.sum())
            rest = rest[~single[at]]
        self.pairs = np.full(len(pairs), -1, np.int64)
        self.pairs[self._number(pairs)] = pairs

    def _place(self, pairs: np.ndarray, places: int, level: int) -> np.ndarray:
        return (mixed(mixed(pairs.astype(np.uint64)) + np.uint64(level)) % np.uint64(places)).astype(np.int64)

    def _number(self, pairs: np.ndarray) -> np.ndarray:
        out, left = np.full(len(pairs), -1), np.arange(len(pairs))
        for level, (places, numbered, words, taken) in enumerate(self.levels):
            at = self._place(pairs[left], places, level)
            word, bit = words[at >> 6], np.uint64(1) << (at & 63).astype(np.uint64)
            here = (word & bit) != 0
            out[left[here]] = numbered + taken[at[here] >> 6] + np.bitwise_count(word[here] & (bit[here] - np.uint64(1)))
            left = left[~here]
        return out

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """The number of each pair, -1 for pairs that have none."""
        if not len(self.pairs):
            return np.full(len(pairs), -1)
        numbers = self._number(pairs)
        return np.where((numbers >= 0) & (self.pairs[numbers] == pairs), numbers, -1)


def _aligned(docs: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            begin, size = 0, 0
            for k, text in enumerate(texts):
                size += len(text)
                if size >= BLOCK_CHARS or k == len(texts) - 1:
                    columns = {"doc_id": batch.column("doc_id").slice(begin, k + 1 - begin), **both.align(texts[begin : k + 1])}
                    yield pa.RecordBatch.from_pydict(columns)
                    begin, size = k + 1, 0

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, _ALIGNED)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column and the row of each."""
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), column.value_lengths().to_numpy(zero_copy_only=False))


def _numbered(pairs: DataFrame, shares: int) -> DataFrame:
    """A hash function (``numbers``, pickled) for each ``share`` of the pairs, built where the share lies."""

    def build(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"share": group["share"].iloc[:1], "numbers": [pickle.dumps(PairNumbers(group["pair"].to_numpy()))]})

    placed = pairs.withColumn("share", F.pmod(F.xxhash64("pair"), F.lit(shares)))
    return placed.groupBy("share").applyInPandas(build, "share long, numbers binary")


def _counts(aligned: DataFrame, numbers: PairNumbers) -> DataFrame:
    """In how many rows of ``aligned`` each numbered pair stands: pieces of a dense vector, without those that are all 0."""
    shared = aligned.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(-(-len(known.pairs) // PIECE) * PIECE, np.int64)
        for batch in batches:
            own = known.of(_flat(batch.column("pairs"))[0])
            np.add.at(counts, own[own >= 0], 1)
        pieces = counts.reshape(-1, PIECE)
        for k in np.flatnonzero(pieces.any(axis=1)):
            yield pa.RecordBatch.from_pydict({"piece": pa.array([k], pa.int64()), "counts": [pieces[k].tobytes()]})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        total = reduce(np.add, (np.frombuffer(c, np.int64) for c in group["counts"]))
        return pd.DataFrame({"piece": group["piece"].iloc[:1], "counts": [total.tobytes()]})

    kind = "piece long, counts binary"
    vectors = aligned.select("pairs").mapInArrow(count, kind).withColumn("branch", F.spark_partition_id() % BRANCHES)
    sums = vectors.groupBy("piece", "branch").applyInPandas(add, kind).groupBy("piece").applyInPandas(add, kind)
    sums = stored(sums, "pair_counts")
    shared.destroy()
    return sums


def _dense(sums: DataFrame, n: int) -> np.ndarray:
    """The vector of ``n`` counts that ``sums`` holds in pieces."""
    out = np.zeros(-(-n // PIECE) * PIECE, np.int64)
    for row in sums.toLocalIterator():
        out[row["piece"] * PIECE : (row["piece"] + 1) * PIECE] = np.frombuffer(row["counts"], np.int64)
    return out[:n]


def _looked_up(aligned: DataFrame, numbers: PairNumbers, counts: np.ndarray, top: np.ndarray) -> DataFrame:
    """For each ``row`` the links whose pair is a ``top`` one, and the sum of the counts of all links."""
    shared = aligned.sparkSession.sparkContext.broadcast((numbers, counts, top))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counted, best = shared.value
        for batch in batches:
            pairs, row = _flat(batch.column("pairs"))
            own = known.of(pairs)
            found = own >= 0
            own, row, times = own[found], row[found], _flat(batch.column("times"))[0][found].astype(np.int64)
            sums = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(sums[0], row, times * best[own])
            np.add.at(sums[1], row, times * counted[own])
            yield pa.RecordBatch.from_pydict({"row": batch.column("row"), "n_best": sums[0], "count_sum": sums[1]})

    found = stored(aligned.select("row", "pairs", "times").mapInArrow(look_up, "row long, n_best long, count_sum long"), "pair_sums")
    shared.destroy()
    return found


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """For each row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups``, ``n_best`` and ``count_sum``.

    ``groups`` has the ids of both tokenizers, as in ``a1,a2|b1;a3|b2,b3``, passed through ``keep``, which may shorten them
    before they are stored. A pair's count is the number of rows that link it; ``count_sum`` adds the counts of all links, and
    ``n_best`` is the number of links whose count no other pair with the same first id exceeds. A text that is NULL or empty, or
    that a tokenizer does not give back byte for byte, has no tokens. Repeated rows each count. Columns other than
    ``doc_id`` (a whole number or NULL) and ``text`` are left out. An empty table gives an empty result.
    """
    aligned = _aligned(docs, byte_path, piece_path).withColumn("groups", keep(F.col("groups")))
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned_tokens")
    pairs = stored(aligned.select(F.explode("pairs").alias("pair")).distinct(), "token_pairs")
    functions = stored(_numbered(pairs, -(-pairs.count() // SHARE_PAIRS) or 1), "pair_numbers")
    shares = [r["share"] for r in functions.select("share").collect()]
    numbers = lambda share: pickle.loads(functions.where(F.col("share") == share).first()["numbers"])

    n_second = sentencepiece.SentencePieceProcessor(model_file=piece_path).get_piece_size()
    best, sums = np.zeros(1 << 20, np.int64), {}
    for share in shares:
        known = numbers(share)
        sums[share] = _counts(aligned, known)
        np.maximum.at(best, known.pairs // n_second, _dense(sums[share], len(known.pairs)))
    parts = []
    for share in shares:
        known = numbers(share)
        counts = _dense(sums[share], len(known.pairs))
        parts.append(_looked_up(aligned, known, counts, counts == best[known.pairs // n_second]))
    rows = aligned.drop("pairs", "times")
    if not parts:
        return rows.drop("row").withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    totals = reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.join(totals, "row").drop("row")
