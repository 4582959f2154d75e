"""Near-duplicate texts: an exact Jaccard join on word shingles with signature trees.

Two texts link when the sets of their five-word shingles have a Jaccard similarity of 0.75 or more.

1. Texts with equal sets become one, however many copies there are.
2. Each set names 64 keys, each made of three minimum hashes. Linked sets share a key but for a chance of
   about one in 10^15; sets with a short passage in common rarely share one. Sets that share a key,
   directly or through others, form a family; all links lie within families. Shingles that very many texts contain, counted
   over all texts, are left out of the keys; texts that largely consist of them add keys of their whole set.
3. The sets of a family are compared in one task by a signature tree. Leaves hold similar sets; each node has
   the OR of the bitmaps of its sets and the range of their sizes. Both give an upper bound of the overlap
   of any two sets below a pair of nodes, and pairs that cannot reach the threshold are skipped, as are pairs already
   connected. A group of near copies thus costs about one comparison each, not one for each pair.
4. Large families are dealt into chunks. Some members join every chunk, which connects a group of copies across
   chunks; sets that remain outside the family's largest component are then compared with every chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.llm.store import held, stored
from stagehand.llm.words import chunked, mixed, shingles
from stagehand.operators.similarity import connected_components

SHINGLE_WORDS = 5
# Jaccard similarity of at least 75 / 100.
PART, WHOLE = 75, 100
KEYS, HASHES = 64, 3
CHUNK_SETS = 2_000
PIVOTS = 16
COMMON_SHARE = 0.002
MAINLY_COMMON = 0.3
COUNTER_BITS, COUNTER_PIECE = 22, 4096
_FACTORS = (np.random.default_rng(5).integers(0, 1 << 31, (KEYS, HASHES)) * 2 + 1).astype(np.uint32)
_LEAF, _WORDS = 16, 64


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the threshold."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return WHOLE * both >= PART * (len(a) + len(b) - both)


class SignatureTree:
    """Sets in a tree whose nodes bound the overlap of what lies below them."""

    def __init__(self, sets: list[np.ndarray], groups: list[int]) -> None:
        """``groups``: sets with equal numbers here are known to be connected."""
        order = sorted(range(len(sets)), key=lambda k: (int(sets[k][0]), len(sets[k])))
        self.sets, self.order = [sets[k] for k in order], order
        first: dict[int, int] = {}
        self._root = [first.setdefault(groups[k], i) for i, k in enumerate(order)]
        size = np.array([len(s) for s in self.sets])
        bits = np.zeros((len(sets), _WORDS), np.uint64)
        for row, values in zip(bits, self.sets, strict=True):
            place = values >> np.uint64(64 - 12)
            np.bitwise_or.at(row, (place >> np.uint64(6)).astype(int), np.uint64(1) << (place & np.uint64(63)))
        # A set's shingles outnumber its bits by the shingles that share a bit.
        extra = size - np.bitwise_count(bits).sum(axis=1)
        self.levels = [(bits, size, size, extra)]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(bits), _LEAF)
            self.levels.append(
                (np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at))
            )

    def _find(self, k: int) -> int:
        while self._root[k] != k:
            self._root[k] = self._root[self._root[k]]
            k = self._root[k]
        return k

    def _possible(self, level: int, a: slice, b: slice) -> np.ndarray:
        """Which pairs of nodes of ``level`` can hold linked sets."""
        bits, low, high, extra = self.levels[level]
        shared = np.bitwise_count(bits[a, None] & bits[None, b]).sum(axis=2, dtype=np.int64)
        most = np.minimum(shared + np.minimum(extra[a, None], extra[None, b]), np.minimum(high[a, None], high[None, b]))
        sizes = low[a, None] + low[None, b]
        close = (WHOLE * high[a, None] >= PART * low[None, b]) & (WHOLE * high[None, b] >= PART * low[a, None])
        return close & ((PART + WHOLE) * most >= PART * sizes)

    def _below(self, level: int, node: int) -> range:
        return range(node * _LEAF**level, min((node + 1) * _LEAF**level, len(self.sets)))

    def links(self) -> Iterator[tuple[int, int]]:
        """Pairs of linked sets that connect every set with all it can reach; positions as given."""
        waiting = [(len(self.levels) - 1, 0, 0)]
        while waiting:
            level, a, b = waiting.pop()
            if level == 0:
                if self._find(a) != self._find(b) and linked(self.sets[a], self.sets[b]):
                    self._root[self._find(b)] = self._find(a)
                    yield self.order[a], self.order[b]
                continue
            if level <= 2 and a != b and len({self._find(k) for n in (a, b) for k in self._below(level, n)}) == 1:
                continue
            first, second = (slice(n * _LEAF, (n + 1) * _LEAF) for n in (a, b))
            pairs = np.argwhere(self._possible(level - 1, first, second)) + [first.start, second.start]
            # Pairs of a node with itself come last onto the stack, so close sets connect first.
            pairs = pairs[pairs[:, 0] <= pairs[:, 1]] if a == b else pairs
            if level == 1:
                pairs = pairs[pairs[:, 0] != pairs[:, 1]]
            far = np.argsort(pairs[:, 0] == pairs[:, 1], kind="stable")
            waiting += [(level - 1, int(x), int(y)) for x, y in pairs[far]]


def _sets(texts: list[str]) -> Iterator[np.ndarray]:
    return (shingles(words, SHINGLE_WORDS) for _, words in chunked(texts))


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def common_places(docs: DataFrame) -> np.ndarray:
    """For each of the counters that shingles are dealt to by hash: whether it stands for shingles in over 0.2 % of all texts.

    Every shingle of every text is counted. Each task fills one table of counters, whose size does not depend on the
    number of texts; the tables are added up piece by piece. What rare shingles add to each counter is taken off.
    """
    least = max(10, int(COMMON_SHARE * docs.count()))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.int32)
        for batch in batches:
            for own in _sets(batch["text"].tolist()):
                # A set's shingles differ, but two may share a counter.
                np.add.at(counts, _place(own), 1)
        pieces = counts.reshape(-1, COUNTER_PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        for at in range(0, len(used), 256):
            yield pd.DataFrame({"piece": used[at : at + 256], "counts": [pieces[k].tobytes() for k in used[at : at + 256]]})

    def add(tables: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(COUNTER_PIECE, np.int64)
        for counts in tables["counts"]:
            total += np.frombuffer(counts, np.int32)
        return pd.DataFrame({"place": int(tables["piece"].iloc[0]) * COUNTER_PIECE + np.flatnonzero(total - np.median(total) > least)})

    places = docs.select("text").mapInPandas(count, "piece long, counts binary").groupBy("piece").applyInPandas(add, "place long")
    common = np.zeros(1 << COUNTER_BITS, bool)
    common[places.toPandas()["place"].to_numpy(np.int64)] = True
    return common


def _keys(sets: list[np.ndarray]) -> np.ndarray:
    """The keys of each set, none of them empty: hashes of groups of minimum hashes."""
    keys = np.zeros((len(sets), KEYS), np.uint64)
    ends = np.cumsum([len(s) for s in sets])
    # Parts that fit the processor's cache.
    for part in np.split(np.arange(len(sets)), np.flatnonzero(np.diff(ends // 100_000)) + 1):
        if len(part):
            values = np.concatenate([sets[k] for k in part])
            short = (values >> np.uint64(32)).astype(np.uint32)
            starts = ends[part] - [len(sets[k]) for k in part] - (ends[part[0]] - len(sets[part[0]]))
            for k, factors in enumerate(_FACTORS):
                for factor in factors:
                    keys[part, k] = keys[part, k] * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(short * factor, starts)
    return mixed(keys + np.arange(KEYS, dtype=np.uint64)).view(np.int64)


def set_keys(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, the identity of the set (``sum``, ``xor``) and its ``keys`` for every row."""
    common = docs.sparkSession.sparkContext.broadcast(common_places(docs))

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        is_common = common.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                sets = list(_sets(part["text"].tolist()))
                own = [s[~is_common[_place(s)]] for s in sets]
                whole = [k for k, s in enumerate(sets) if len(s) - len(own[k]) > MAINLY_COMMON * len(s)]
                usual = [k for k, s in enumerate(own) if len(s)]
                keys = [[] for _ in sets]
                for chosen, of in ((usual, own), (whole, sets)):
                    for k, found in zip(chosen, _keys([of[k] for k in chosen]), strict=True):
                        keys[k] = [*keys[k], *found.tolist()]
                spread = [s * np.uint64(0xD6E8FEB86659FD93) ^ (s >> np.uint64(32)) for s in sets]
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_shingles": [len(s) for s in sets],
                        "sum": np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64),
                        "xor": np.array([np.bitwise_xor.reduce(s) for s in spread], np.uint64).view(np.int64),
                        "keys": keys,
                    }
                )

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, sum long, xor long, keys array<long>")


def _compare(rows: DataFrame, *by: str) -> DataFrame:
    """Links within each group of ``rows`` (``family``, ``doc_id``, ``text``, ``known`` component)."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for _, family in group.drop_duplicates(["family", "doc_id"]).groupby("family"):
            if len(family) > 1:
                ids = family["doc_id"].tolist()
                found += [(ids[a], ids[b]) for a, b in SignatureTree(list(_sets(family["text"].tolist())), family["known"].tolist()).links()]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    return rows.groupBy(*by).applyInPandas(compare, "src long, dst long")


def _chunk(chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), chunks)


def near_duplicates(docs: DataFrame, chunk_sets: int = CHUNK_SETS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id a document reaches through links.

    ``docs`` has ``doc_id`` (whole numbers) and ``text``. A text without words has no shingles and links with
    nothing. Rows without an id are left out, as nothing could name them; an id that occurs twice counts as
    one document with any one of its texts.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = stored(set_keys(docs), "shingle_keys")
    one_each = keyed.where("n_shingles > 0").groupBy("n_shingles", "sum", "xor")

    named = one_each.agg(F.min("doc_id").alias("src"), F.min_by("keys", "doc_id").alias("keys")).select("src", F.explode("keys").alias("key"))
    # In this order, the smallest id is the first of its key.
    near = named.withColumn("dst", F.min("src").over(Window.partitionBy("key").orderBy("src"))).where("src != dst").select("src", "dst").distinct()
    families = stored(connected_components(stored(near, "near_sets")).toDF("doc_id", "family"), "families")
    counted = families.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / chunk_sets).alias("chunks"), F.count(F.lit(1)).alias("size"))
    # Small families share tasks.
    tasks = max(1, families.count() // chunk_sets)
    members = stored(families.join(counted, "family").withColumn("task", F.pmod(F.xxhash64("family"), F.lit(tasks))), "family_members")
    members = stored(docs.join(held(members), "doc_id"), "family_texts")

    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("size")) < PIVOTS
    placed = members.withColumn("known", F.col("doc_id")).withColumn(
        "chunk", F.explode(F.when((F.col("chunks") > 1) & everywhere, F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)).otherwise(F.array(_chunk(F.col("chunks")))))
    )
    links = stored(_compare(placed, "task", "chunk"), "near_links")
    parts = connected_components(links)

    large = members.where("chunks > 1").join(parts, F.col("doc_id") == F.col("node"), "left").withColumn("known", F.coalesce("label", "doc_id"))
    large = stored(large.drop("node", "label"), "large_families")
    main = large.groupBy("family", "known").count().groupBy("family").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    outside = large.join(main, "family").where("known != main").drop("main")
    if not outside.isEmpty():
        # Blocks of sets outside the largest component meet every chunk of their family.
        blocks = outside.groupBy("family").agg(F.ceil(F.count(F.lit(1)) / chunk_sets).alias("blocks"))
        meets = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
        asking = outside.join(blocks, "family").withColumn("block", _chunk(F.col("blocks"))).withColumn("chunk", meets("chunks"))
        asked = large.join(blocks, "family").withColumn("chunk", _chunk(F.col("chunks"))).withColumn("block", meets("blocks"))
        more = _compare(asking.unionByName(asked), "family", "chunk", "block")
        parts = connected_components(links.union(stored(more, "more_links")))

    distinct = one_each.agg(F.min("doc_id").alias("first"))
    classes = distinct.join(parts, F.col("first") == F.col("node"), "left").select("n_shingles", "sum", "xor", F.coalesce("label", "first").alias("component"))
    found = keyed.join(classes, ["n_shingles", "sum", "xor"], "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
