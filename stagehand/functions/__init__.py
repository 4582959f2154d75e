"""Column-level helpers: every function takes and returns a ``pyspark.sql.Column``."""

from stagehand.functions.dates import (
    format_minute,
    parse_iso_minute,
    parse_table_timestamp,
    parse_us_minute,
)
from stagehand.functions.missing import NA_TOKENS, is_missing, null_if_token
from stagehand.functions.numbers import (
    decimal_number,
    is_decimal,
    is_whole,
    line_amount,
    money,
    normalize_customer_id,
    whole_number,
)

__all__ = [
    "NA_TOKENS",
    "decimal_number",
    "format_minute",
    "is_decimal",
    "is_missing",
    "is_whole",
    "line_amount",
    "money",
    "normalize_customer_id",
    "null_if_token",
    "parse_iso_minute",
    "parse_table_timestamp",
    "parse_us_minute",
    "whole_number",
]
