"""Dates, numbers and missing values on edge rows."""

import datetime as dt
from decimal import Decimal

from stagehand.functions.dates import format_minute, parse_table_timestamp, parse_us_minute
from stagehand.functions.missing import NA_TOKENS, is_missing, null_if_token
from stagehand.functions.numbers import decimal_number, normalize_customer_id, whole_number


def test_us_dates(spark):
    cases = [
        ("1/2/2023 9:5", dt.datetime(2023, 1, 2, 9, 5), "2023-01-02 09:05"),
        ("01/05/2023 09:07", dt.datetime(2023, 1, 5, 9, 7), "2023-01-05 09:07"),
        ("3/26/2023 2:30", dt.datetime(2023, 3, 26, 2, 30), "2023-03-26 02:30"),
        ("3/12/2023 2:30", dt.datetime(2023, 3, 12, 2, 30), "2023-03-12 02:30"),
        ("2/30/2023 10:00", None, None),
        ("13/1/2023 1:00", None, None),
        ("1/1/2023 24:00", None, None),
        (" 1/1/2023 1:00", None, None),
        ("2023-01-01 10:00", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    rows = df.select(parse_us_minute("s").alias("ts"), format_minute(parse_us_minute("s")).alias("iso")).collect()
    assert [(r.ts, r.iso) for r in rows] == [(c[1], c[2]) for c in cases]


def test_table_timestamp_accepts_iso_and_us(spark):
    df = spark.createDataFrame([("2023-01-02 09:05",), ("2023-01-02 09:05:07",), ("1/2/2023 9:5",), ("2023-1-2 9:5",)], "s string")
    got = [r.ts for r in df.select(parse_table_timestamp("s").alias("ts")).collect()]
    assert got == [dt.datetime(2023, 1, 2, 9, 5), dt.datetime(2023, 1, 2, 9, 5, 7), dt.datetime(2023, 1, 2, 9, 5), None]


def test_numbers(spark):
    df = spark.createDataFrame(
        [("7", "2.5555"), ("-3", "100000"), ("+4", "-0.5"), (" 7", "1e3"), ("7.0", "."), ("NA", None), ("99999999999999999999", "2.")],
        "q string, p string",
    )
    rows = df.select(whole_number("q").alias("q"), decimal_number("p", "decimal(8,3)").alias("p")).collect()
    assert [r.q for r in rows] == [7, -3, 4, None, None, None, None]
    assert [r.p for r in rows] == [Decimal("2.556"), None, Decimal("-0.500"), None, None, None, Decimal("2.000")]


def test_customer_ids(spark):
    df = spark.createDataFrame([("20412.0",), (" 20412",), ("20412",), ("",), (" ",), (None,), ("0",), ("20412.00",)], "c string")
    got = [r.c for r in df.select(normalize_customer_id("c").alias("c")).collect()]
    assert got == [20412, 20412, 20412, None, None, None, 0, None]


def test_missing_tokens_exact(spark):
    values = list(NA_TOKENS) + [" NA", "Null", "-", " ", None, "ok"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(is_missing("v").alias("m"), null_if_token("v").alias("n")).collect()
    assert [r.m for r in rows] == [True] * 19 + [False, False, False, False, True, False]
    assert [r.n for r in rows][19:] == [" NA", "Null", "-", " ", None, "ok"]
    assert len(NA_TOKENS) == 19


def test_a_trailing_line_break_is_not_part_of_a_value(spark):
    from stagehand.functions.dates import parse_us_minute
    from stagehand.functions.numbers import DECIMAL, WHOLE

    row = spark.createDataFrame([("3/12/2023 2:30\n", "5\n")], "d string, n string")
    got = row.select(parse_us_minute("d"), row["n"].rlike(WHOLE), row["n"].rlike(DECIMAL)).first()
    assert tuple(got) == (None, False, False)
