"""Numbers held as text.

Spark's casts trim blanks and, with ANSI off, turn garbage into NULL silently. These helpers first
check the exact text form with a regular expression and only then cast, so ``' 7'``, ``'7.0'`` or
``'1e3'`` never pass as whole numbers by accident.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = r"^[+-]?\d+\z"
DECIMAL = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# Exact-sum type for money: a quantity times a price with up to four decimals.
MONEY = "decimal(38,4)"
PRICE = "decimal(28,8)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole(text) -> Column:
    """True when the text is an optional sign and digits."""
    return _col(text).rlike(WHOLE)


def is_decimal(text) -> Column:
    """True when the text is a plain decimal number (sign, digits, optional point and fraction)."""
    return _col(text).rlike(DECIMAL)


def whole_number(text, type_: str = "bigint") -> Column:
    """The whole number the text spells, or NULL when it is not one or does not fit ``type_``."""
    t = _col(text)
    return F.when(is_whole(t), t.try_cast(type_))


def decimal_number(text, type_: str = PRICE) -> Column:
    """The decimal the text spells, rounded half away from zero to ``type_``; NULL if not one or too big."""
    t = _col(text)
    return F.when(is_decimal(t), t.try_cast(type_))


def integer_digits(text) -> Column:
    """Number of digits before the decimal point, leading zeros not counted."""
    t = F.regexp_replace(_col(text), r"^[+-]", "")
    int_part = F.regexp_replace(F.split(t, r"\.", 2).getItem(0), r"^0+", "")
    return F.length(int_part)


def normalize_customer_id(text) -> Column:
    """Customer number as bigint: trim, drop one trailing ``.0``, require a whole number."""
    t = F.regexp_replace(F.trim(_col(text)), r"\.0\z", "")
    return whole_number(t, "bigint")


def line_amount(quantity: Column, price: Column) -> Column:
    """``quantity * unit_price`` kept at six decimals, so sums stay exact for prices of up to six places.

    Sum these and cast the total with :func:`money` once; rounding each line first would not be exact.
    """
    return quantity.cast("decimal(20,0)") * price


def money(total: Column) -> Column:
    """A summed amount as ``decimal(38,4)``; NULL sums (no lines) become 0."""
    return F.coalesce(total, F.lit(0)).cast(MONEY)
