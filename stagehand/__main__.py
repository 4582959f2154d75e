"""Command line: ``python -m stagehand <command> ...``.

Commands
    list                                  show the table jobs
    run JOB SOURCE_DIR [--out DIR] [--show N]
                                          run a table job over SOURCE_DIR/<table>.parquet; write Parquet to
                                          --out or print the first N rows
    classify-reviews INPUT_CSV OUTPUT_DIR [--keyword good]
                                          flag reviews in a header CSV, replace OUTPUT_DIR with header CSV
    extract-loans INPUT_CSV OUTPUT_DIR    keep six register columns as Parquet and print the input row count
    refresh-purchases INPUT_CSV TABLE     rebuild a purchase table from a headed CSV, all or nothing
    refresh-charts INPUT_TSV TABLE        rebuild the chart table from a tab-separated file, all or nothing

The session is stopped when the command ends.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from stagehand.plans import charts, inputs, loans, purchases, reviews, warehouse

TABLE_JOBS = {
    name: getattr(module, name)
    for module, names in (
        (reviews, [
            "review_tokens", "review_content_tokens", "reviews_with_keyword", "review_flag_token_mismatch",
            "review_text_quality", "customer_review_summary", "dedupe_reviews", "stamp_reviews_run_time",
            "stamp_reviews_current_time", "approx_review_length_quantiles", "keyword_flag_vs_labels",
            "reviews_csv_round_trip", "review_keyword_candidates", "review_near_duplicate_groups", "review_sentiment_model",
        ]),
        (purchases, [
            "normalize_invoice_dates", "purchases_with_customer", "drop_incomplete_purchases",
            "scan_purchases_na_tokens", "purchase_null_profile", "purchase_shape_report", "preview_purchases",
            "customer_purchase_summary", "customer_behavior_metrics", "monthly_sales_by_country",
            "duplicate_purchase_rows", "late_purchase_rows", "invoice_totals", "top_stock_codes",
            "stock_description_variants", "approx_distinct_customers_by_country", "approx_unit_price_quantiles",
            "approx_top_stock_codes", "dedupe_resent_purchases", "validate_purchase_types",
            "match_returns_to_purchases", "products_bought_together", "customer_cohort_retention",
        ]),
        (warehouse, ["clean_purchases", "load_known_customers", "clean_and_refresh_purchases"]),
        (loans, ["loan_summary_by_county", "loan_null_profile", "denials_with_weaker_approvals"]),
        (charts, ["validate_chart_types", "latest_chart_by_month", "chart_song_history"]),
        (inputs, ["table_row_counts"]),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stagehand")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job", choices=sorted(TABLE_JOBS))
    run.add_argument("source_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    cr = sub.add_parser("classify-reviews")
    cr.add_argument("input_csv")
    cr.add_argument("output_dir")
    cr.add_argument("--keyword", default="good")
    el = sub.add_parser("extract-loans")
    el.add_argument("input_csv")
    el.add_argument("output_dir")
    rp = sub.add_parser("refresh-purchases")
    rp.add_argument("input_csv")
    rp.add_argument("table")
    rc = sub.add_parser("refresh-charts")
    rc.add_argument("input_tsv")
    rc.add_argument("table")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(TABLE_JOBS)))
        return 0
    spark = SparkSession.builder.appName(f"stagehand-{args.command}").getOrCreate()
    try:
        if args.command == "run":
            df = TABLE_JOBS[args.job](spark, args.source_dir)
            if args.out:
                df.write.mode("overwrite").parquet(args.out)
            else:
                df.show(args.show, truncate=80)
        elif args.command == "classify-reviews":
            reviews.classify_reviews_file(spark, args.input_csv, args.output_dir, args.keyword)
        elif args.command == "extract-loans":
            _, n = loans.extract_loans_file(spark, args.input_csv, args.output_dir)
            print(f"Total number of records: {n}")
        elif args.command == "refresh-purchases":
            n = warehouse.refresh_purchases_file(spark, args.input_csv, args.table)
            print(f"{args.table}: {n} rows")
        elif args.command == "refresh-charts":
            n = charts.refresh_charts_file(spark, args.input_tsv, args.table)
            print(f"{args.table}: {n} rows")
    except warehouse.DataRejected as exc:
        print(f"rejected, nothing written: {exc}", file=sys.stderr)
        return 2
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
