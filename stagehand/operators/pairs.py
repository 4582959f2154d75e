"""Pairs of items that often occur in the same basket."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(held: DataFrame, basket: str, item: str, min_share: float) -> DataFrame:
    """Pairs of different items found together in at least ``min_share`` of all baskets.

    ``held`` has a row for each item in a basket; repeats count once. Returns ``item_a`` (the smaller by character code), ``item_b``, and the
    numbers of baskets with both (``n_both``), with each (``n_a``, ``n_b``) and in all (``n_baskets``).

    A pair is never more frequent than its items. So items below the threshold go first, and pairs are made of the
    rest only: of those there are at most the mean basket size divided by ``min_share``, however large one basket is.
    """
    held = held.select(F.col(basket).alias("basket"), F.col(item).alias("item")).distinct()
    n = held.select("basket").distinct().count()
    least = max(1, math.ceil(Decimal(str(min_share)) * n))
    items = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    baskets = held.join(items, "item", "left_semi").groupBy("basket").agg(F.sort_array(F.collect_list("item")).alias("items")).where(F.size("items") > 1)
    first = baskets.select(F.posexplode("items").alias("at", "item_a"), "items")
    later = F.slice("items", F.col("at") + 2, F.greatest(F.size("items") - F.col("at") - 1, F.lit(0)))
    both = first.select("item_a", F.explode(later).alias("item_b")).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_both"))
    return (
        both.where(F.col("n_both") >= least)
        .join(items.toDF("item_a", "n_a"), "item_a")
        .join(items.toDF("item_b", "n_b"), "item_b")
        .select("item_a", "item_b", "n_both", "n_a", "n_b", F.lit(n).cast("bigint").alias("n_baskets"))
    )
