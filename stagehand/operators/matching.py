"""First-in, first-out matching of what goes out against what came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def match_first_in_first_out(moves: DataFrame, keys: list[str], order: list[Column], name: str, quantity: str) -> DataFrame:
    """Which incoming moves the units of each outgoing move came from, by ``keys``.

    ``moves`` has a ``quantity``, positive for units that come in and negative for units that go out, and a ``name``.
    Outgoing units are the oldest ones still there, at that point of the ``order``; units that find nothing stay unmatched.
    Returns ``keys``, ``taken_by``, ``taken_from`` (NULL for unmatched units) and ``units``.

    No loop over the moves is needed. What is left after each move is the running sum less its lowest value so far, which
    tells how many outgoing units find something. The nth of those units is the nth unit that came in. So both sides are
    laid out as intervals on one line, and each place where an interval starts begins a match. That is two sorts of each
    key's moves, whatever their number.
    """
    in_order = Window.partitionBy(*keys).orderBy(*order)
    up_to = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    comes_in, q = F.col(quantity) > 0, F.col(quantity)

    running = moves.where(q != 0).withColumn("_running", F.sum(q).over(up_to)).withColumn("_turn", F.row_number().over(in_order))
    lowest = running.withColumn("_lowest", F.least(F.min("_running").over(up_to), F.lit(0)))
    missing = F.coalesce(F.lag("_lowest").over(in_order), F.lit(0)) - F.col("_lowest")
    sized = lowest.withColumn("_missing", missing).withColumn("_units", F.when(comes_in, q).otherwise(-q - F.col("_missing")))
    total = lambda side: F.coalesce(F.sum(F.when(side, F.col("_units"))).over(before), F.lit(0))
    placed = sized.withColumn("_start", F.when(comes_in, total(comes_in)).otherwise(total(~comes_in)))

    along = Window.partitionBy(*keys).orderBy("_start", "_turn")
    latest = lambda side: F.last(F.when(side, F.struct(F.col(name).alias("name"), (F.col("_start") + F.col("_units")).alias("end"))), ignorenulls=True).over(
        along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = placed.select(
        *keys,
        F.when(~comes_in, F.col(name)).alias("_name"),
        F.when(~comes_in, F.col("_missing")).alias("_missing"),
        "_start",
        F.lead("_start").over(along).alias("_next"),
        latest(comes_in).alias("_from"),
        latest(~comes_in).alias("_by"),
    )
    # least() passes over NULLs, so a side that is still missing is ruled out first.
    shared = F.when(F.col("_from").isNotNull() & F.col("_by").isNotNull(), F.least("_next", "_from.end", "_by.end") - F.col("_start"))
    match = lambda by, source, units: F.struct(by.alias("taken_by"), source.alias("taken_from"), units.cast("bigint").alias("units"))
    rows = F.array(match(F.col("_by.name"), F.col("_from.name"), shared), match(F.col("_name"), F.lit(None).cast("string"), F.col("_missing")))
    return found.select(*keys, F.inline(rows)).where("units > 0")
