"""Packing tokenized documents into training sequences of a fixed length.

Documents longer than a sequence are cut into whole sequences and a rest. Pieces are then packed best fit
decreasing: from the longest down, each goes to the open sequence whose free room it fills most tightly.
Lengths are small integers, so a segment tree over the amounts of free room finds that sequence in
logarithmic time.

Only lengths are packed. The pieces are dealt at random into groups of about 200,000, each packed by one
task; a group leaves a handful of part-filled sequences, so the result stays within a
fraction of a percent of packing everything at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.encode import encoder, portions

GROUP_PIECES = 200_000


class OpenSequences:
    """Open sequences by free room, as a segment tree whose nodes count the sequences below them."""

    def __init__(self, room: int) -> None:
        self._leaves = 1 << room.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._open: list[list[int]] = [[] for _ in range(room + 1)]

    def _add(self, room: int, n: int) -> None:
        node = room + self._leaves
        while node:
            self._count[node] += n
            node >>= 1

    def put(self, sequence: int, room: int) -> None:
        if room:
            self._open[room].append(sequence)
            self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (sequence, free room) with the least free room of ``length`` or more."""
        count, node = self._count, length + self._leaves
        while not count[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node *= 2
            node += not count[node]
        room = node - self._leaves
        self._add(room, -1)
        return self._open[room].pop(), room


def best_fit(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence number, offset) of each piece, packed best fit decreasing. Ties go by position."""
    sequences, offsets = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order, tree, n = np.argsort(-lengths, kind="stable"), OpenSequences(room), 0
    for k, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        sequence, free = tree.take(length) or (n, room)
        n += sequence == n
        sequences[k], offsets[k] = sequence, room - free
        tree.put(sequence, free - length)
    return sequences, offsets


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int) -> DataFrame:
    """Pieces of at most ``room`` ids: ``doc_id``, ``piece`` (from 0), ``start``, ``length``, ``ids``.

    Each text's ids are followed by ``end_id``; a NULL or empty text is that id alone. ``ids`` is binary,
    little-endian unsigned 32-bit.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, end, step = encoder(tokenizer).encode, np.uint32(end_id).tobytes(), 4 * room
        for batch in batches:
            for rows in portions(batch):
                out = []
                for doc_id, ids in zip(rows["doc_id"], encode(rows["text"].tolist()), strict=True):
                    ids += end
                    out += [(doc_id, k // step, k // 4, ids[k : k + step]) for k in range(0, len(ids), step)]
                made = pd.DataFrame(out, columns=["doc_id", "piece", "start", "ids"])
                yield made.assign(doc_id=made["doc_id"].astype("Int64"), length=made["ids"].str.len() // 4)

    rows = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids binary")


def pack(pieces: DataFrame, room: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` is from 1 to ``room``.

    Every row of ``pieces`` travels to its group's task, so hand over lengths and keys, not ids. Offsets in
    a sequence leave no gaps. An empty table gives an empty result.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sequences, offsets = best_fit(rows["length"].to_numpy(), room)
        return rows.drop(columns="pack_group").assign(sequence_id=(int(key[0]) << 40) + sequences, offset=offsets)

    names = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(pack_group, f"{names}, sequence_id long, offset long")


def sequences(pieces: DataFrame, packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, ``n_tokens``, ``ids`` (binary, unsigned 32-bit).

    ``pieces`` holds the ids and ``packed`` the places, matched by ``doc_id`` and ``piece``.
    """
    placed = packed.select("doc_id", "piece", "sequence_id", "offset").join(pieces, ["doc_id", "piece"])
    parts = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    whole = F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), ""))
    return placed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), whole.alias("ids"))
