"""Shared steps over raw purchase lines (``user_purchase``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.functions.dates import parse_us_minute
from stagehand.functions.numbers import decimal_number, line_amount, normalize_customer_id, whole_number
from stagehand.operators.typing import PURCHASE_RAW_COLUMNS

BUSINESS = PURCHASE_RAW_COLUMNS


def distinct_lines(df: DataFrame) -> DataFrame:
    """The eight business columns, rows equal in all of them once (NULLs equal).

    A plain group-by: each task pre-aggregates its copies before the shuffle, so even a line
    repeated across a third of the table ships at most one row per task.
    """
    return df.select(*BUSINESS).distinct()


def quantity_value(df_col: str = "quantity") -> Column:
    return whole_number(df_col, "bigint")


def price_value(df_col: str = "unit_price") -> Column:
    return decimal_number(df_col)


def with_values(df: DataFrame) -> DataFrame:
    """Add parsed ``_ts``, ``_qty``, ``_price``, ``_amount`` and ``_customer`` next to the raw text."""
    return df.withColumns(
        {
            "_ts": parse_us_minute("invoice_date"),
            "_qty": quantity_value(),
            "_price": price_value(),
            "_customer": normalize_customer_id("customer_id"),
        }
    ).withColumn("_amount", line_amount(F.col("_qty"), F.col("_price")))


def is_counted_sale() -> Column:
    """A line that counts toward sales: date parses, quantity whole, price decimal."""
    return F.col("_ts").isNotNull() & F.col("_qty").isNotNull() & F.col("_price").isNotNull()


def is_cancellation(invoice_no="invoice_no") -> Column:
    c = F.col(invoice_no) if isinstance(invoice_no, str) else invoice_no
    return c.startswith("C")
