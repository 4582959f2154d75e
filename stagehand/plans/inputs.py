"""Input size report over the raw tables the jobs receive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagehand.operators.profile import row_counts
from stagehand.sources.files import read_table

RAW_TABLES = ("user_purchase", "movie_review", "review_labels", "loan_application", "chart_entries")


def table_row_counts(spark: SparkSession, source_dir: str, tables=RAW_TABLES) -> DataFrame:
    """Rows of each raw table, repeats included; Parquet answers the counts from file footers."""
    return row_counts(spark, {name: read_table(spark, source_dir, name) for name in tables})
