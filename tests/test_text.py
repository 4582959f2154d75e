"""Tokens, stop words and keyword flags on hand-written reviews (invented for the tests)."""

import datetime as dt
from stagehand.plans import reviews

CASES = [
    ("a good good film", ["a", "good", "good", "film"], ["good", "good", "film"], 1),
    ("Good film", ["good", "film"], ["good", "film"], 0),
    ("not good", ["not", "good"], ["good"], 1),
    ("goodbye, THE end", ["goodbye,", "the", "end"], ["goodbye,", "end"], 1),
    (" x  y ", ["", "x", "", "y"], ["", "x", "", "y"], 0),
    ("", [""], [""], 0),
    ("   ", [], [], 0),
    ("tab\tsep\nline\r\n", ["tab", "sep", "line"], ["tab", "sep", "line"], 0),
    ("ÉCOLE Straße good", ["école", "straße", "good"], ["école", "straße", "good"], 1),
    (None, None, None, 0),
]


def test_stamps_are_one_time_for_all_rows(spark, odd):
    given = dt.datetime(2024, 3, 10, 2, 30)
    rows = reviews.stamp_reviews_run_time(spark, odd, given)
    n = spark.read.parquet(f"{odd}/movie_review.parquet").count()
    assert rows.count() == n and rows.select("insert_date").distinct().count() == 1
    now = reviews.stamp_reviews_current_time(spark, odd)
    stamps = now.select("insert_date").distinct().collect()
    assert now.count() == n and len(stamps) == 1 and stamps[0][0] is not None
