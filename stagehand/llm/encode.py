"""Texts to token ids with a byte-pair tokenizer, remembering the ids of words already seen.

Byte-pair encoding is slow next to a dictionary lookup, and running text repeats its words. The
tokenizers this module serves split text at white space and between letters and symbols before they
merge anything, so the ids of a text are those of its words and punctuation in order. Arrow cuts many texts at
once and finds what is distinct; only words new to the Python worker go through the tokenizer. Texts with runs
of white space go through it whole.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Words kept per worker: about 110 MB. When half as many are new, those not met since the last time are dropped.
MAX_REMEMBERED = 500_000
# Texts encoded together: the more they are, the more words they share and the more memory they take.
CHARACTERS_A_CALL = 2_000_000
# New words go through the tokenizer many at a time, with this control character between them.
MARK, WORDS_A_CALL = "\x01", 64

# Latin and Cyrillic letters, and digits; words of other scripts are not cut from their punctuation. Not among
# them is the capital I with a dot, whose lower-case form ends in a combining mark.
_LETTERS = "0-9A-Za-zÀ-ÖØ-öø-įı-ʯЀ-ҁҊ-ԯ"
# Without apostrophes, which begin contractions, and without the brackets and bars of special tokens.
_SYMBOLS = r"!-&(-/:;=?@\\^_`{}~"
# Between these neighbours every tokenizer splits, whatever surrounds them.
_CUTS = [rf"([{_LETTERS}{_SYMBOLS}])(\s)", f"([{_LETTERS}])([{_SYMBOLS}])", f"([{_SYMBOLS}])([{_LETTERS}])"]


def portions(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """``rows`` in order, in parts whose ``text`` has about so many characters, to be encoded together."""
    return (part for _, part in rows.groupby(rows["text"].str.len().cumsum() // CHARACTERS_A_CALL))


def _bounds(values: pa.LargeBinaryArray) -> np.ndarray:
    return np.frombuffer(values.buffers()[1], np.int64, len(values) + 1)


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens of the tokenizer."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._mark = self._encode([f" {MARK}"])[0]
        # Ids of words, with the space before them if there is one; and what was known before these.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        whole, alone = [], []
        for word in words:
            if word in self._older:
                self._known[word] = self._older[word]
            else:
                # A symbol would merge with the mark before it; white space and letters do not.
                (whole if word[:1].isspace() or word[:1].isalnum() else alone).append(word)
        self._known.update(zip(alone, self._encode(alone), strict=True))
        calls = [whole[k : k + WORDS_A_CALL] for k in range(0, len(whole), WORDS_A_CALL)]
        joined = self._encode([f"{f' {MARK}'.join(call)} {MARK}" for call in calls])
        for call, ids in zip(calls, joined, strict=True):
            marks = np.flatnonzero(np.frombuffer(ids, np.uint32) == np.frombuffer(self._mark, np.uint32)[-1])
            start = 0
            for word, end in zip(call, (4 * marks + 4).tolist(), strict=True):
                self._known[word] = ids[start : end - len(self._mark)]
                start = end

    def _after_space(self, pieces: pa.LargeStringArray) -> pa.LargeBinaryArray:
        """The ids of each piece with a space before it."""
        cut = pc.binary_join_element_wise(pa.scalar(" ", pieces.type), pieces, pa.scalar("", pieces.type))
        for neighbours in _CUTS:
            cut = pc.replace_substring_regex(cut, neighbours, rf"\1{MARK}\2")
        words = pc.split_pattern(cut, MARK)
        distinct = words.flatten().dictionary_encode()
        texts = distinct.dictionary.to_pylist()
        if len(self._known) > MAX_REMEMBERED // 2:
            self._known, self._older = {}, self._known
        self._learn([t for t in texts if t not in self._known])
        ids = pa.array(map(self._known.__getitem__, texts), pa.large_binary()).take(distinct.indices)
        # The words of a piece lie side by side, so it needs no more than bounds of its own.
        bounds = pa.py_buffer(_bounds(ids)[words.offsets.to_numpy()])
        return pa.LargeBinaryArray.from_buffers(ids.type, len(pieces), [None, bounds, ids.buffers()[2]])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. An empty text has none."""
        if not texts:
            return []
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        pieces, first = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        distinct = pieces.dictionary
        # A piece that is empty, meets other white space or holds the mark: the tokenizer must see the text whole.
        unclear = pc.or_(pc.not_equal(pc.utf8_trim_whitespace(distinct), distinct), pc.match_substring_regex(distinct, f"^$|{MARK}"))
        ids = self._after_space(pc.if_else(unclear, "", distinct)).take(pieces.indices)
        unclear = np.logical_or.reduceat(unclear.take(pieces.indices).to_numpy(zero_copy_only=False), first[:-1]).tolist()
        # No space comes before the first piece of a text.
        heads = self._encode([t if whole else t.partition(" ")[0] for t, whole in zip(texts, unclear, strict=True)])
        bounds, data = _bounds(ids), memoryview(ids.buffers()[2] or b"")
        rests = zip(bounds[first[:-1] + 1].tolist(), bounds[first[1:]].tolist(), strict=True)
        return [head if whole else head + data[a:b] for head, whole, (a, b) in zip(heads, unclear, rests, strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for the tokenizer file at ``path``. Spark runs a task for each core, so it starts no threads of its own."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(path)
