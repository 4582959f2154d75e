"""Row filters and column shaping for raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.functions.missing import NA_TOKENS, is_missing, null_if_token


def project(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep and order the named columns (the scan reads only these)."""
    return df.select(*[F.col(f"`{n}`") for n in names])


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns that exist; absent ones are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def drop_incomplete(df: DataFrame, columns: list[str], tokens=None) -> DataFrame:
    """Drop rows with NULL in any of ``columns``; with ``tokens``, those strings count as missing too."""
    cond = F.lit(True)
    for c in columns:
        col = F.col(f"`{c}`")
        cond = cond & (~is_missing(col, tokens) if tokens is not None else col.isNotNull())
    return df.where(cond)


def require_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is a non-empty string, untrimmed: ``' '`` and ``'0'`` pass."""
    c = F.col(f"`{column}`")
    return df.where(c.isNotNull() & (c != ""))


def null_tokens(df: DataFrame, columns: list[str], tokens=NA_TOKENS) -> DataFrame:
    """Replace missing-value tokens with NULL in ``columns``; other columns unchanged."""
    return df.withColumns({c: null_if_token(F.col(f"`{c}`"), tokens) for c in columns})


def normalize_name(c) -> F.Column:
    """Trimmed, lower-cased name; NULL or empty after trimming becomes ``'unknown'``."""
    t = F.lower(F.trim(c))
    return F.when(t.isNull() | (t == ""), F.lit("unknown")).otherwise(t)
