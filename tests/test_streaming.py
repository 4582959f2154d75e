"""Landing-file jobs: each file once, whole files accepted or rejected, restarts add nothing twice."""

import datetime as dt
import os
import re

from pyspark.sql import functions as F

from stagehand.plans import arrivals

LANDING = "invoice_no string, stock_code string, description string, quantity string, invoice_date string, unit_price string, customer_id string, country string, landed_at timestamp_ntz, source_file string"


def purchase(inv, qty="1", date="1/2/2023 9:00", price="2.50", file="f1.csv", landed=dt.datetime(2023, 1, 3)):
    return (inv, "S1", "desc", qty, date, price, "17850", "UK", landed, file)


def land(spark, root, rows):
    df = spark.createDataFrame(rows, LANDING)
    df.repartition("source_file").write.mode("append").partitionBy("source_file").options(
        header="true", quote='"', escape='"'
    ).csv(root)


def test_ingest_whole_files_once_across_restarts(spark, scratch):
    landing, out, rej, ck = (os.path.join(scratch, x) for x in ("landing", "out", "rej", "ck"))
    land(spark, landing, [purchase("1"), purchase("1"), purchase("2", file="f2.csv")])
    first = arrivals.ingest_purchases_on_arrival_files(spark, landing, out, rej, ck, max_files_per_trigger=1)
    assert first.count() == 3
    land(spark, landing, [purchase("3", file="f3.csv"), purchase("4", qty="x", file="f4.csv"), purchase("5", file="f4.csv")])
    again = arrivals.ingest_purchases_on_arrival_files(spark, landing, out, rej, ck, max_files_per_trigger=1)
    assert sorted(r.invoice_number for r in again.collect()) == ["1", "1", "2", "3"]
    assert [r.source_file for r in arrivals.rejected_files(spark, rej).collect()] == ["f4.csv"]
    rerun = arrivals.ingest_purchases_on_arrival_files(spark, landing, out, rej, ck)
    assert rerun.count() == 4
    ragged = os.path.join(landing, "source_file=f5.csv")
    os.makedirs(ragged)
    with open(os.path.join(ragged, "part-0.csv"), "w") as f:
        f.write("invoice_no,stock_code,description,quantity,invoice_date,unit_price,customer_id,country,landed_at\n")
        f.write("6,S1,desc,1,1/2/2023 9:00,2.50,17850,UK,2023-01-03 00:00:00\n7,S1,desc,1\n")
    last = arrivals.ingest_purchases_on_arrival_files(spark, landing, out, rej, ck)
    assert last.count() == 4
    assert sorted(r.source_file for r in arrivals.rejected_files(spark, rej).collect()) == ["f4.csv", "f5.csv"]


def test_daily_totals_count_each_line_once_in_any_order(spark, scratch):
    rows = [
        purchase("1", file="a.csv"),
        purchase("1", file="a.csv"),
        purchase("2", qty="3", date="1/3/2023 10:00", file="b.csv"),
        purchase("1", file="c_resend.csv"),
        purchase("3", date="1/2/2023 23:59", file="late.csv", landed=dt.datetime(2023, 9, 1)),
        purchase("4", qty="NA", file="c_resend.csv"),
    ]
    results = []
    for order in (rows, list(reversed(rows))):
        base = os.path.join(scratch, f"run{len(results)}")
        for i, r in enumerate(order):
            land(spark, f"{base}/landing", [r])
            got = arrivals.daily_purchase_totals_files(spark, f"{base}/landing", f"{base}/out", f"{base}/ck")
        results.append(sorted((str(r.invoice_day), r.n_lines, r.total_quantity, str(r.revenue)) for r in got.collect()))
    assert results[0] == results[1] == [("2023-01-02", 2, 2, "5.0000"), ("2023-01-03", 1, 3, "7.5000")]


def test_review_flags_once_per_file(spark, scratch):
    landing, out, ck = (os.path.join(scratch, x) for x in ("landing", "out", "ck"))
    reviews = spark.createDataFrame([("1", "good film", "10"), ("2", None, "11"), ("1", "Good", "12")], "cid string, review_str string, id_review string")
    reviews.repartition(3).write.options(header="true", quote='"', escape='"').csv(landing)
    got = arrivals.classify_reviews_on_arrival_files(spark, landing, out, ck, max_files_per_trigger=1)
    again = arrivals.classify_reviews_on_arrival_files(spark, landing, out, ck)
    assert sorted((r.review_id, r.is_positive) for r in again.collect()) == [("10", 1), ("11", 0), ("12", 0)]
    assert got.where(F.col("insert_date").isNull()).count() == 0


def test_daily_totals_read_only_the_days_of_a_batch(spark, scratch):
    from stagehand.operators.purchases import BUSINESS
    from stagehand.streaming.daily_totals import countable_lines, new_lines

    schema = ", ".join(f"{c} string" for c in BUSINESS)
    line = lambda invoice, day: (invoice, "S", "d", "1", f"1/{day}/2023 9:00", "2.5", "7", "UK")
    counted = countable_lines(spark.createDataFrame([line("1", 1), line("2", 2), line("3", 3)], schema))
    counted.withColumn("batch_id", F.lit(0)).write.partitionBy("batch_id", "invoice_day").parquet(f"{scratch}/lines")
    lines = countable_lines(spark.createDataFrame([line("2", 2), line("4", 2)], schema))
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    fresh = new_lines(lines, spark.read.parquet(f"{scratch}/lines"), 1)
    assert [r.invoice_no for r in fresh.collect()] == ["4"]
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    filters = plan[plan.index("PartitionFilters") :].split("PushedFilters")[0]
    assert re.search(r"invoice_day#\d+ = ", filters)
