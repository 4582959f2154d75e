"""All-or-nothing loads, refreshes, defaults and exports on small purchase files built here."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from stagehand.operators.typing import PURCHASE_LIVE
from stagehand.plans import warehouse
from stagehand.sources.files import write_csv

RAW = "invoice_no string, stock_code string, description string, quantity string, invoice_date string, unit_price string, customer_id string, country string"

GOOD = [
    ("536365", "85123A", 'WHITE "HANGING" HEART, T-LIGHT', "6", "12/1/2010 8:26", "2.55", "17850", "United Kingdom"),
    ("536365", "71053", "line\nbreak", "-6", "1/2/2011 9:5", "2.5555", "0", "France"),
    ("C536379", "D", "", "1", "2010-12-01 09:41", "27.50", None, None),
    ("536365", "85123A", 'WHITE "HANGING" HEART, T-LIGHT', "6", "12/1/2010 8:26", "2.55", "17850", "United Kingdom"),
]


def table_name():
    return f"t_{uuid.uuid4().hex[:8]}.user_purchase"


def land(spark, scratch, rows, name="in.csv"):
    path = os.path.join(scratch, name)
    write_csv(spark.createDataFrame(rows, RAW), path)
    return path


def test_refresh_types_rows_and_is_idempotent(spark, scratch):
    src = land(spark, scratch, GOOD)
    table = table_name()
    assert warehouse.refresh_purchases_file(spark, src, table) == 4
    assert warehouse.refresh_purchases_file(spark, src, table) == 4
    rows = spark.table(table).collect()
    assert len(rows) == 4
    by_detail = {r.detail: r for r in rows}
    assert by_detail["line\nbreak"].unit_price == Decimal("2.556")
    assert by_detail["line\nbreak"].invoice_date == dt.datetime(2011, 1, 2, 9, 5)
    assert by_detail[""].customer_id is None and by_detail[""].invoice_date == dt.datetime(2010, 12, 1, 9, 41)


@pytest.mark.parametrize(
    "bad",
    [
        ("1", "S", "x" * 1001, "1", "1/1/2011 1:00", "1", "1", "UK"),
        ("1", "S", "d", "1.5", "1/1/2011 1:00", "1", "1", "UK"),
        ("1", "S", "d", "1", "2/30/2011 1:00", "1", "1", "UK"),
        ("1", "S", "d", "1", "1/1/2011 1:00", "100000", "1", "UK"),
        ("1", "S", "d", "", "1/1/2011 1:00", "1", "1", "UK"),
    ],
)
def test_failed_refresh_keeps_old_rows(spark, scratch, bad):
    table = table_name()
    warehouse.refresh_purchases_file(spark, land(spark, scratch, GOOD, "good.csv"), table)
    with pytest.raises(warehouse.DataRejected):
        warehouse.refresh_purchases_file(spark, land(spark, scratch, GOOD + [bad], "bad.csv"), table)
    assert spark.table(table).count() == 4


def test_wrong_field_count_is_rejected(spark, scratch):
    path = os.path.join(scratch, "short.csv")
    with open(path, "w") as f:
        f.write("a,b,c,d,e,f,g,h\n1,S,d,1,1/1/2011 1:00,1,1,UK\n2,S,d,1,1/1/2011 1:00,1\n")
    table = table_name()
    with pytest.raises(warehouse.DataRejected):
        warehouse.refresh_purchases_file(spark, path, table)
    assert spark.table(table).count() == 0


def test_append_is_all_or_nothing_and_repeats(spark, scratch):
    table = table_name()
    src = land(spark, scratch, GOOD[:2])
    warehouse.append_purchases_file(spark, src, table, PURCHASE_LIVE)
    warehouse.append_purchases_file(spark, src, table, PURCHASE_LIVE)
    bad = land(spark, scratch, GOOD[:2] + [("1", "S", "d", "x", "1/1/2011 1:00", "1", "1", "UK")], "bad.csv")
    with pytest.raises(warehouse.DataRejected):
        warehouse.append_purchases_file(spark, bad, table, PURCHASE_LIVE)
    assert spark.table(table).count() == 4


def test_known_customers_rules(spark):
    ok = [
        ("536365", "85123A", None, "6", "12/1/2010 8:26", "2.55", "17850", "UK"),
        ("536366", "85123A", "x", "6", "12/1/2010 8:26", "2.55", "0", "UK"),
        ("536367", "85123A", "x", "6", "2/30/2010 8:26", "2.55", None, "UK"),
        ("536368", "85123A", "x", "6", "12/1/2010 8:26", "2.55", "", "UK"),
    ]
    table = table_name()
    assert warehouse.load_known_customers_rows(spark, spark.createDataFrame(ok, RAW), table) == 2
    details = sorted(r.detail for r in spark.table(table).collect())
    assert details == ["", "x"]
    for bad_customer in (" ", "17850.0"):
        bad = ok + [("1", "S", "d", "1", "1/1/2011 1:00", "1", bad_customer, "UK")]
        with pytest.raises(warehouse.DataRejected):
            warehouse.load_known_customers_rows(spark, spark.createDataFrame(bad, RAW), table)
    assert spark.table(table).count() == 2


def test_export_keeps_empty_and_null_apart(spark, scratch):
    table = table_name()
    warehouse.refresh_purchases_file(spark, land(spark, scratch, GOOD), table)
    back = warehouse.export_table_csv(spark, table, os.path.join(scratch, "export"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, spark.table(table).collect()), key=str)


def test_clean_purchases_rules(spark, scratch):
    rows = GOOD[:2] + [
        ("1", "S", "N/A", "1", "1/1/2011 1:00", "1", "1", "UK"),
        ("1", "S", "d", "1", "1/1/2011 1:00", "1", "20412.0", "UK"),
        ("1", "S", "d", "NA", "2/30/2011 1:00", "1", "1", "UK"),
    ]
    out = warehouse.clean_purchases_to_csv(spark.createDataFrame(rows, RAW), os.path.join(scratch, "clean"))
    got = sorted(tuple(r) for r in out.rows.collect())
    assert sorted(r[4] for r in got) == ["2010-12-01 08:26", "2011-01-01 01:00", "2011-01-02 09:05"]
    assert "20412.0" in [r[6] for r in got]
    assert {r.stage: r.n_rows for r in out.shapes.collect()} == {"raw": 5, "clean": 3}
    assert all(r.n_missing == 0 for r in out.null_profile.collect())
    bad = rows + [("1", "S", "d", "1", "2/30/2011 1:00", "1", "1", "UK")]
    with pytest.raises(warehouse.DataRejected):
        warehouse.clean_purchases_to_csv(spark.createDataFrame(bad, RAW), os.path.join(scratch, "clean"))
    assert sorted(tuple(r) for r in out.rows.collect()) == got
