"""Wall-clock timestamps written as text.

Invoice dates arrive as ``M/d/yyyy H:mm`` with or without zero padding. They are parsed into
``timestamp_ntz`` values, so no session time zone (and no daylight-saving gap) can move them.
Invalid calendar dates such as ``2/30/2023`` parse to NULL here; strict loads turn NULL-for-non-NULL
into an error elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

US_MINUTE = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})\z"
ISO_MINUTE = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2})(?::(\d{2}))?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _checked_time(ok: Column, y, mo, d, h, mi, sec) -> Column:
    """``make_timestamp_ntz`` over extracted text fields when ``ok``; NULL if not a real time.

    Month, day (against the month's length), hour, minute and second are range-checked first, so the
    call never raises; that is cheaper than ``try_make_timestamp_ntz``. Fields are extracted with
    ``substring_index`` / ``substr`` rather than regular expressions, so repeating them inside
    conditional expressions, where Catalyst cannot share subexpressions, stays cheap.
    """
    y, mo, d, h, mi = (c.try_cast("int") for c in (y, mo, d, h, mi))
    sec = F.coalesce(sec.try_cast("int"), F.lit(0))
    month_ok = mo.between(1, 12)
    month_days = F.dayofmonth(F.last_day(F.make_date(y, F.when(month_ok, mo).otherwise(F.lit(1)), F.lit(1))))
    valid = (
        ok
        & month_ok
        & d.between(1, 31)
        & (d <= month_days)
        & h.between(0, 23)
        & mi.between(0, 59)
        & sec.between(0, 59)
        & y.between(1, 9999)
    )
    return F.when(valid, F.make_timestamp_ntz(y, mo, d, h, mi, sec))


def _us_fields(t: Column) -> tuple[Column, ...]:
    date, clock = F.substring_index(t, " ", 1), F.substring_index(t, " ", -1)
    return (
        F.substring_index(date, "/", -1),
        F.substring_index(date, "/", 1),
        F.substring_index(F.substring_index(date, "/", 2), "/", -1),
        F.substring_index(clock, ":", 1),
        F.substring_index(clock, ":", -1),
        F.lit(None).cast("string"),
    )


def _iso_fields(t: Column) -> tuple[Column, ...]:
    return tuple(F.substr(t, F.lit(start), F.lit(n)) for start, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)))


def parse_us_minute(text) -> Column:
    """``M/d/yyyy H:m`` (padding optional) to ``timestamp_ntz``; NULL when absent, malformed or not a real time."""
    t = _col(text)
    return _checked_time(t.rlike(US_MINUTE), *_us_fields(t))


def parse_iso_minute(text) -> Column:
    """``yyyy-MM-dd HH:mm[:ss]`` to ``timestamp_ntz``; NULL when malformed."""
    t = _col(text)
    return _checked_time(t.rlike(ISO_MINUTE), *_iso_fields(t))


def parse_table_timestamp(text) -> Column:
    """Either the cleaned ISO form or the raw US form, as a warehouse load accepts both.

    Each field is taken from whichever form the text has, and one range check covers both.
    """
    t = _col(text)
    iso = t.rlike(ISO_MINUTE)
    fields = [F.when(iso, a).otherwise(b) for a, b in zip(_iso_fields(t), _us_fields(t))]
    return _checked_time(iso | t.rlike(US_MINUTE), *fields)


def format_minute(ts) -> Column:
    """Minute-precision ISO text, ``yyyy-MM-dd HH:mm``, built from the wall-clock fields.

    ``date_format`` renders through the session time zone and moves times that fall in a
    daylight-saving gap; the fields of a ``timestamp_ntz`` never move.
    """
    t = _col(ts)
    text = F.format_string("%04d-%02d-%02d %02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t))
    return F.when(t.isNotNull(), text)


def format_month(ts) -> Column:
    """``yyyy-MM`` of a wall-clock timestamp, independent of the session time zone."""
    t = _col(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))
