"""Profiles of tables: row counts, missing values per column, shapes and previews.

Every profile is a single aggregation pass (partial aggregates per task, one tiny final merge) and a
local unpivot of its one result row, so the cost is one scan whatever the table size.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` is true, 0 when none."""
    return F.coalesce(F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))), F.lit(0)).cast("bigint")


def column_counts(df: DataFrame, checks: dict[str, dict[str, Column]], total_name: str = "n_rows") -> DataFrame:
    """One row per checked column, in the given order, with one count per named condition.

    ``checks`` maps column -> {count name -> condition}. All counts come from one aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    keys = []
    for i, (col, conds) in enumerate(checks.items()):
        for j, (cname, cond) in enumerate(conds.items()):
            aggs.append(count_if(cond).alias(f"__c{i}_{j}"))
        keys.append((col, list(conds)))
    one = df.agg(*aggs)
    rows = []
    for i, (col, cnames) in enumerate(keys):
        rows.append(
            F.struct(
                F.lit(i).alias("__pos"),
                F.lit(col).alias("column_name"),
                *[F.col(f"__c{i}_{j}").alias(cn) for j, cn in enumerate(cnames)],
                F.col("__rows").alias(total_name),
            )
        )
    return (
        one.select(F.explode(F.array(*rows)).alias("r"))
        .select("r.*")
        .orderBy("__pos")
        .drop("__pos")
    )


def null_profile(df: DataFrame, is_missing_for: dict[str, Column] | None = None) -> DataFrame:
    """Missing values per column (``n_missing``) and all rows (``n_rows``), in table column order."""
    checks = {}
    for c in df.columns:
        cond = (is_missing_for or {}).get(c, F.col(f"`{c}`").isNull())
        checks[c] = {"n_missing": cond}
    return column_counts(df, checks)


def row_counts(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``table_name``, ``n_rows`` (repeats included), ``is_empty``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "n_rows", (F.col("n_rows") == 0).alias("is_empty"))


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``__file`` and ``__row`` (0-based row within its file) to a DataFrame read straight from files."""
    return df.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__row"))


# Above this many input files the per-file offsets are joined with a shuffle instead of broadcast.
MAX_BROADCAST_FILES = 200_000


def with_row_number(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Number the rows 1.. in stored order (files by path, then row within file).

    Rows are never moved to one task: each file's row count is aggregated (one row per file), the
    counts are turned into starting offsets over that small per-file table, and the offsets are
    joined back by file. The offsets table has one row per input file; it is broadcast only when the
    scan's file list (known on the driver before any job runs) is under ``MAX_BROADCAST_FILES``.
    """
    located = with_file_position(df)
    from pyspark.sql import Window

    per_file = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    offsets = per_file.select(
        "__file",
        (F.sum("__n").over(Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1))).alias("__start"),
    ).select("__file", F.coalesce("__start", F.lit(0)).alias("__start"))
    small = len(df.inputFiles()) <= MAX_BROADCAST_FILES
    return (
        located.join(F.broadcast(offsets) if small else offsets, "__file")
        .withColumn(name, (F.col("__start") + F.col("__row") + 1).cast("bigint"))
        .drop("__start")
    )


def first_files(df: DataFrame, n: int) -> list[str]:
    """The files, by path, that hold the first ``n`` rows of a file scan. Row counts come from the files' footers."""
    chosen, rows = [], 0
    # Files without a host are listed as file:///name and read as file:/name.
    for path in sorted(re.sub(r"^(\w+):///", r"\1:/", f) for f in df.inputFiles()):
        if rows >= n:
            break
        chosen.append(path)
        rows += df.where(F.col("_metadata.file_path") == path).count()
    return chosen


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in stored order (files by path, rows within a file), numbered from 1.

    ``df`` must come straight from a file scan. Only the files that hold these rows are read.
    """
    from pyspark.sql import Window

    located = with_file_position(df.where(F.col("_metadata.file_path").isin(first_files(df, n))))
    top = located.orderBy("__file", "__row").limit(n)
    w = Window.orderBy("__file", "__row")
    return top.select(F.row_number().over(w).cast("int").alias("row_number"), *[F.col(f"`{c}`") for c in df.columns])
