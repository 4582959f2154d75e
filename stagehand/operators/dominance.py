"""Counting points that are at most as far along one axis and at least as far along another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_weaker(points: DataFrame, asked: DataFrame, keys: list[str], low: str, high: str) -> DataFrame:
    """For each different ``keys``, ``low`` and ``high`` of ``asked``: how many ``points`` of the same keys compare.

    ``n_comparable`` counts all points with the same keys, ``n_weaker`` those whose ``low`` is at most, and whose ``high`` is at
    least, the asked one. Keys and values are not NULL. Comparing every point with every question would grow with the square of a key's rows. Instead:

    1. Equal points become one with a number, so a key has no more rows than it has different values.
    2. The different ``low`` values of a key are ranked. Ranks form a tree: level k holds runs of 2**k ranks. All ranks up to a
       given one are the union of at most one run of each level.
    3. In each run, a running sum over ``high`` answers the question for that run; the answers of the runs are added.

    The largest piece of work for one task is a run's different ``high`` values, not a key's rows.
    """
    cell = [*keys, low, high]
    have = points.groupBy(*cell).agg(F.count(F.lit(1)).alias("_n"))
    want = asked.select(*cell).distinct()
    both = have.unionByName(want.withColumn("_n", F.lit(0).cast("bigint")))
    ranks = both.select(*keys, low).distinct().withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(low)) - 1)
    levels = ranks.groupBy(*keys).agg((F.length(F.bin(F.max("_rank") + 1)) - 1).alias("_levels"))
    ranked = ranks.join(levels, keys)

    level = F.explode(F.sequence(F.lit(0), F.col("_levels"))).alias("_level")
    run = F.expr("shiftright(_rank, _level)").alias("_run")
    node = [*keys, "_level", "_run"]
    filled = have.join(ranked, [*keys, low]).select(*keys, high, "_n", "_rank", level).select(*keys, high, "_n", "_level", run)
    # Ranks 0 to r are r + 1 ranks; each bit of that number is a whole run.
    bits = want.join(ranked, [*keys, low]).select(*cell, (F.col("_rank") + 1).alias("_rank"), level)
    needed = bits.where(F.expr("shiftright(_rank, _level) % 2 = 1")).select(*cell, "_level", (F.expr("shiftright(_rank, _level)") - 1).alias("_run"))

    asked_here = needed.select(*node, high).distinct().withColumn("_n", F.lit(0).cast("bigint"))
    sums = filled.select(*node, high, "_n").unionByName(asked_here).groupBy(*node, high).agg(F.sum("_n").alias("_n"))
    from_top = Window.partitionBy(*node).orderBy(F.col(high).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = sums.withColumn("_n", F.sum("_n").over(from_top))
    weaker = needed.join(answers, [*node, high]).groupBy(*cell).agg(F.sum("_n").alias("n_weaker"))
    totals = have.groupBy(*keys).agg(F.sum("_n").alias("n_comparable"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return weaker.join(totals, keys, "left").select(*cell, zero("n_comparable"), zero("n_weaker"))
