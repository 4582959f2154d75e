"""Set-similarity joins and connected components on Spark.

Near-duplicate detection links two token sets when their Jaccard similarity reaches a threshold
``t = num / den``. Comparing all pairs is quadratic, so each set names keys, each made of several minimum hashes.
Two sets share one such key with the chance ``t ** hashes`` or more if they are to be linked, and far more rarely if they only have common
words in common. There are so many keys that a linked pair shares none with a chance of at most one in 10^12.
Pairs that share a key are sifted by size and by a 64-bit sketch, neither of which ever drops a linked pair, and the
rest is compared token by token. Identical sets are collapsed to one node first, so a text repeated across a
huge share of the rows never produces pairs.

Groups are connected components, found by alternating star steps whose number grows with the logarithm of
the graph's size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.workspace import cut_lineage, run_folder

MISSED = 1e-12
MOST_KEYS, MOST_HASHES = 160, 8
_FACTORS = (np.random.default_rng(7).integers(0, 1 << 31, (MOST_KEYS, MOST_HASHES)) * 2 + 1).astype(np.uint32)
# Tokens that are hashed together, so that they stay in the processor's cache.
_TOGETHER = 50_000


def set_key(tokens) -> F.Column:
    """A collision-safe key for a token set: SHA-256 of its sorted tokens joined by a space.

    Tokens come from splitting at whitespace, so they never contain a space and the join is unambiguous.
    """
    return F.sha2(F.array_join(F.array_sort(tokens), " "), 256)


def distinct_sets(members: DataFrame, member_col: str, tokens_col: str, min_size: int) -> tuple[DataFrame, DataFrame]:
    """(sets, links): one row per distinct token set (``set`` id, ``tokens``, ``size``) and (member, set).

    Set ids are 64-bit numbers assigned once and checkpointed, so later joins and shuffles carry a
    long instead of the set's hash key, and the ids stay fixed if a stage is recomputed.
    """
    keyed = members.where(F.size(tokens_col) >= min_size).select(
        F.col(member_col).alias("member"), set_key(F.col(tokens_col)).alias("key"), F.col(tokens_col).alias("tokens")
    )
    sets = keyed.groupBy("key").agg(F.first("tokens").alias("tokens")).withColumn("size", F.size("tokens"))
    sets = cut_lineage(sets.withColumn("set", F.monotonically_increasing_id()))
    links = keyed.select("member", "key").distinct().join(sets.select("key", "set"), "key").select("member", "set")
    return sets.select("set", "tokens", "size"), links


def key_shape(num: int, den: int) -> tuple[int, int]:
    """(keys, hashes in each): the most selective keys of which sets at the threshold share one but for a chance of ``MISSED``."""
    for hashes in range(MOST_HASHES, 0, -1):
        shared = (num / den) ** hashes
        keys = 1 if shared >= 1 else math.ceil(math.log(MISSED) / math.log1p(-shared))
        if keys <= MOST_KEYS:
            return keys, hashes
    raise ValueError(f"a similarity of {num}/{den} is too low to find pairs by shared keys")


def set_keys(sets: DataFrame, num: int, den: int) -> DataFrame:
    """``set``, ``size``, ``key`` and ``bits`` for every key of every set.

    Each token flips one of the 64 ``bits``, so two sets differ in at least as many tokens as bits.
    """
    n_keys, n_hashes = key_shape(num, den)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = np.cumsum(batch["size"].to_numpy(np.int64))
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(ends // _TOGETHER)) + 1):
                if not len(part):
                    continue
                rows = batch.iloc[part]
                tokens = np.concatenate(rows["hashes"].to_list()).astype(np.int64).view(np.uint64)
                starts = np.cumsum(rows["size"].to_numpy(np.int64)) - rows["size"].to_numpy(np.int64)
                short = (tokens >> np.uint64(32)).astype(np.uint32)
                keys = np.zeros((n_keys, len(rows)), np.uint64)
                for k in range(n_keys):
                    keys[k] = k
                    for factor in _FACTORS[k, :n_hashes]:
                        keys[k] = (keys[k] ^ (keys[k] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + np.minimum.reduceat(short * factor, starts)
                bits = np.bitwise_xor.reduceat(np.uint64(1) << (tokens & np.uint64(63)), starts)
                yield pd.DataFrame({"set": rows["set"], "size": rows["size"], "bits": bits.view(np.int64), "keys": list(keys.T.copy().view(np.int64))})

    # A set's keys take far more room and time than its tokens, so the number of tasks must not follow the size of the sets.
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = sets.repartition(tasks, "set").select("set", "size", F.transform("tokens", lambda t: F.xxhash64(t)).alias("hashes"))
    sketches = hashed.where("size > 0").mapInPandas(sketch, "set long, size int, bits long, keys array<long>")
    return sketches.select("set", "size", "bits", F.explode("keys").alias("key"))


def candidate_pairs(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs of sets (``set_a`` < ``set_b``) that share a key and whose sizes and bits leave room for the threshold."""
    keyed = set_keys(sets, num, den)
    a, b = keyed.alias("a"), keyed.hint("merge").alias("b")
    sizes_ok = den * F.least("a.size", "b.size") >= num * F.greatest("a.size", "b.size")
    # Linked sets differ in at most (den - num) / (den + num) of their tokens.
    bits_ok = (num + den) * F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= (den - num) * (F.col("a.size") + F.col("b.size"))
    both = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.set") < F.col("b.set")) & sizes_ok & bits_ok)
    return both.select(F.col("a.set").alias("set_a"), F.col("b.set").alias("set_b")).distinct()


def similar_pairs(sets: DataFrame, num: int, den: int) -> DataFrame:
    """Verified pairs: ``den * |A n B| >= num * |A u B|``, compared token by token."""
    found = cut_lineage(candidate_pairs(sets, num, den))
    side = lambda x: sets.select(F.col("set").alias(f"set_{x}"), F.col("tokens").alias(f"tokens_{x}"), F.col("size").alias(f"size_{x}"))
    inter = F.size(F.array_intersect("tokens_a", "tokens_b"))
    union = F.col("size_a") + F.col("size_b") - inter
    return found.join(side("a"), "set_a").join(side("b"), "set_b").where(den * inter >= num * union).select("set_a", "set_b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) where label is the smallest node of the node's component.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type (undirected). Two steps alternate until
    nothing changes: every node links its larger neighbours to the smallest node next to it, then every node
    links its smaller neighbours and itself to the smallest of them. Links shrink to stars in a number of rounds that
    grows with the logarithm of the graph's size, whatever its shape. Each round is written to the shared
    folder and read back, so plans stay short; only a count and a checksum reach the driver.
    """
    pair = lambda a, b: [F.greatest(a, b).alias("high"), F.least(a, b).alias("low")]
    links = _written(edges.where("src != dst").select(*pair("src", "dst")).distinct())
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.where("other > node").join(least, "node")
        links = larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        links = _written(links)
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        moved = links.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = _written(moved.union(least).distinct())
    return nodes.join(links, nodes["node"] == links["high"], "left").select("node", F.coalesce("low", "node").alias("label"))


def _written(links: DataFrame) -> DataFrame:
    path = f"{run_folder(links.sparkSession, 'components')}/links"
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())
