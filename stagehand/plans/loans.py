"""Mortgage application register jobs: column extract, county summary and missing-value profile."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.numbers import whole_number
from stagehand.operators.dominance import count_weaker
from stagehand.operators.profile import column_counts
from stagehand.sources.files import read_csv, read_table, write_parquet_counted

EXTRACT_COLUMNS = [
    "loan_purpose_name", "county_name", "county_code",
    "applicant_ethnicity", "applicant_sex_name", "applicant_income_000s",
]
APPLICATION_KEY = ["as_of_year", "respondent_id", "sequence_number"]
ORIGINATED = "Loan originated"
APPROVED = [ORIGINATED, "Application approved but not accepted"]
DENIED = "Application denied by financial institution"


def extract_loans_file(spark: SparkSession, csv_path: str, output_path: str) -> tuple[DataFrame, int]:
    """Keep six register columns of a header CSV (all text), replace ``output_path`` with Parquet.

    Returns the written rows read back and the number of input rows: the projection keeps one row
    per input record, so the count of written rows (read from the Parquet footers) is the input count.
    """
    rows = read_csv(spark, csv_path).select(*EXTRACT_COLUMNS)
    n = write_parquet_counted(rows, output_path)
    logging.getLogger(__name__).info("Total number of records: %d", n)
    return spark.read.parquet(output_path).select(*EXTRACT_COLUMNS), n


def loan_summary_by_county(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (state, county): distinct applications, originations, denials and median applicant income.

    Repeated register rows collapse in a group-by on the application key (pre-aggregated per task);
    the county aggregation also pre-aggregates, and the exact median keeps one count per distinct
    income value per county, so a county with a large share of the register is still merged in parts.
    """
    df = read_table(
        spark, source_dir, "loan_application",
        APPLICATION_KEY + ["state_code", "county_code", "action_taken_name", "applicant_income_000s"],
    ).where(F.col("county_code").isNotNull())
    apps = df.groupBy("state_code", "county_code", *APPLICATION_KEY).agg(
        F.max("action_taken_name").alias("action"),
        F.max(whole_number("applicant_income_000s")).alias("income"),
    )
    return apps.groupBy("state_code", "county_code").agg(
        F.count(F.lit(1)).alias("n_applications"),
        F.count_if(F.col("action") == ORIGINATED).cast("bigint").alias("n_originated"),
        F.count_if(F.col("action") == DENIED).cast("bigint").alias("n_denied"),
        F.median(F.col("income").cast("double")).cast("double").alias("median_income"),
    )


def denials_with_weaker_approvals(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each denied application, the same lender's approvals with no higher income and no smaller loan.

    Compared are applications of the same year, lender and loan purpose whose income and amount are whole numbers. Many
    weaker approvals (``n_weaker`` of ``n_comparable``) are a reason to review the denial.
    """
    given = ["applicant_ethnicity", "applicant_sex_name"]
    values = ["action_taken_name", "loan_purpose_name", "applicant_income_000s", "loan_amount_000s", *given]
    rows = read_table(spark, source_dir, "loan_application", APPLICATION_KEY + values)
    # Copies of an application are equal; max of a struct keeps the values of one row together.
    applications = rows.groupBy(*APPLICATION_KEY).agg(F.max(F.struct(*values)).alias("v")).select(*APPLICATION_KEY, "v.*")
    counted = applications.select(
        *APPLICATION_KEY,
        *given,
        "action_taken_name",
        # A key that tells a missing purpose from an empty one and is never NULL itself.
        F.coalesce(F.concat(F.lit("="), "loan_purpose_name"), F.lit("")).alias("purpose"),
        whole_number("applicant_income_000s").alias("income"),
        whole_number("loan_amount_000s").alias("amount"),
    ).where(F.col("income").isNotNull() & F.col("amount").isNotNull())
    denied = counted.where(F.col("action_taken_name") == DENIED)
    keys = ["as_of_year", "respondent_id", "purpose"]
    weaker = count_weaker(counted.where(F.col("action_taken_name").isin(APPROVED)), denied, keys, "income", "amount")
    # Every denial finds the counts of its own values; outer, as a denial may have none to compare with.
    found = denied.join(weaker, [*keys, "income", "amount"], "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select(*APPLICATION_KEY, *given, count("n_comparable"), count("n_weaker"))


def loan_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per register column: NULL, empty and 'NA' counts, their total, and all rows; one scan."""
    df = read_table(spark, source_dir, "loan_application")
    checks = {
        c: {
            "n_null": F.col(f"`{c}`").isNull(),
            "n_empty": F.col(f"`{c}`") == "",
            "n_na": F.col(f"`{c}`") == "NA",
        }
        for c in df.columns
    }
    counts = column_counts(df, checks)
    return counts.select(
        "column_name", "n_null", "n_empty", "n_na",
        (F.col("n_null") + F.col("n_empty") + F.col("n_na")).alias("n_missing"),
        "n_rows",
    )
