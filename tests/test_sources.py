"""CSV and tab-separated text round trips lose nothing; positional reads fail on ragged rows."""

import os
import uuid

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagehand.plans.reviews import scan_reviews_infer_file
from stagehand.sources import files
from stagehand.sources.delimited import read_delimited_text, write_delimited_text
from stagehand.sources.files import read_csv, read_csv_positional, write_csv

TEXT = st.one_of(
    st.none(),
    st.sampled_from(["", " ", '"', '""', ",", "\n", "\r\n", "\t", "\\", "\\N", "NA", " lead", "trail ", "é😀中"]),
    st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00"), max_size=30),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=12))
def test_csv_round_trip(spark, scratch, rows):
    path = os.path.join(scratch, uuid.uuid4().hex)
    df = spark.createDataFrame(rows, "a string, b string")
    write_csv(df, path)
    back = read_csv(spark, path, schema="a string, b string").collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=12))
def test_delimited_round_trip(spark, scratch, rows):
    path = os.path.join(scratch, uuid.uuid4().hex)
    write_delimited_text(spark.createDataFrame(rows, "a string, b string, c string"), path)
    back = read_delimited_text(spark, path, ["a", "b", "c"]).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)


def test_delimited_rejects_wrong_field_count(spark, scratch):
    path = os.path.join(scratch, "t.tsv")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w") as f:
        f.write("a\tb\tc\na\tb\n")
    with pytest.raises(Exception, match="tab-separated fields"):
        read_delimited_text(spark, path, ["a", "b", "c"]).collect()


def test_positional_read_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "p.csv")
    with open(path, "w") as f:
        f.write('whatever,names\n1,"x\ny"\n2,\n3,""\n')
    rows = read_csv_positional(spark, path, ["first", "second"]).orderBy("first").collect()
    assert [tuple(r) for r in rows] == [("1", "x\ny"), ("2", ""), ("3", "")]
    kept = read_csv_positional(spark, path, ["first", "second"], empty_as_null=True).orderBy("first").collect()
    assert [tuple(r) for r in kept] == [("1", "x\ny"), ("2", None), ("3", "")]


def test_review_id_types_are_inferred_and_the_text_is_not(spark, scratch):
    rows = [("9007199254740993", "007", "r1"), (None, "1.50", "r2")]
    write_csv(spark.createDataFrame(rows, "cid string, review_str string, id_review string"), f"{scratch}/reviews")
    read = scan_reviews_infer_file(spark, f"{scratch}/reviews")
    assert read.dtypes == [("cid", "bigint"), ("review_str", "string"), ("id_review", "string")]
    assert sorted(read.collect(), key=lambda r: r["id_review"]) == [(9007199254740993, "007", "r1"), (None, "1.50", "r2")]


def test_large_csv_parts_become_several_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(files, "FILE_RECORDS", 10)
    rows = spark.range(35).select(F.concat(F.lit("line\n"), "id").alias("text")).coalesce(1)
    for single, n in ((False, 4), (True, 1)):
        files.write_csv(rows, f"{scratch}/{n}", single_file=single)
        assert len([f for f in os.listdir(f"{scratch}/{n}") if f.endswith(".csv")]) == n
        assert sorted(files.read_csv(spark, f"{scratch}/{n}").collect()) == sorted(rows.collect())
