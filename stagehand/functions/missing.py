"""Missing-value rules for raw text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 19 strings that pandas' CSV reader treats as missing by default, matched exactly.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(text, tokens=NA_TOKENS) -> Column:
    """True when the value is NULL or exactly one of ``tokens`` (no trimming, case as listed)."""
    t = _col(text)
    return t.isNull() | t.isin(list(tokens))


def null_if_token(text, tokens=NA_TOKENS) -> Column:
    """NULL when the value is a missing-value token, else the value unchanged."""
    t = _col(text)
    return F.when(~t.isin(list(tokens)), t)


def is_blank_or_null(text) -> Column:
    """True when NULL or the empty string (no trimming)."""
    t = _col(text)
    return t.isNull() | (t == "")
