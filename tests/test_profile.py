"""Stored-order numbering and previews across several files; one-pass column profiles."""

import glob
import os

from pyspark.sql import functions as F

from stagehand.operators.profile import column_counts, preview, with_row_number


def write_files(spark, scratch):
    path = os.path.join(scratch, "t.parquet")
    os.makedirs(path)
    for k, rows in enumerate([["a", "b"], ["c"], ["d", "e", "f"]]):
        spark.createDataFrame([(v,) for v in rows], "v string").coalesce(1).write.parquet(os.path.join(path, f"part{k}"))
    return os.path.join(path, "part*")


def test_row_numbers_follow_file_then_row_order(spark, scratch):
    df = spark.read.parquet(write_files(spark, scratch))
    got = [(r.row_number, r.v) for r in with_row_number(df).orderBy("row_number").collect()]
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (6, "f")]


def test_preview_takes_the_first_rows(spark, scratch):
    df = spark.read.parquet(write_files(spark, scratch))
    assert [(r.row_number, r.v) for r in preview(df, 4).collect()] == [(1, "a"), (2, "b"), (3, "c"), (4, "d")]


def test_preview_reads_only_the_first_files(spark, scratch):
    path = write_files(spark, scratch)
    df = spark.read.parquet(path)
    shown = preview(df, 3)
    # The later file is no Parquet any more: reading it would fail.
    (last,) = glob.glob(os.path.join(path.replace("part*", "part2"), "*.parquet"))
    with open(last, "wb") as file:
        file.write(b"made unreadable for the test")
    assert [r.v for r in shown.collect()] == ["a", "b", "c"]
    assert [r.v for r in preview(df, 2).collect()] == ["a", "b"]


def test_preview_of_fewer_rows(spark, scratch):
    df = spark.read.parquet(write_files(spark, scratch))
    assert preview(df, 50).count() == 6


def test_column_counts_in_order(spark):
    df = spark.createDataFrame([("x", None), ("", "y"), (None, None)], "a string, b string")
    rows = column_counts(df, {"b": {"n_null": F.col("b").isNull()}, "a": {"n_null": F.col("a").isNull()}}).collect()
    assert [tuple(r) for r in rows] == [("b", 2, 3), ("a", 1, 3)]
