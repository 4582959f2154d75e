"""Jobs that run as files land: review flags, typed purchase and chart loads, daily sales totals.

Every job takes a landing folder, an output folder and a checkpoint folder. Running it again later
(after a stop, or when new files have landed) continues from the checkpoint: files already taken are
never read again and every new file is taken once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.text import keyword_flag
from stagehand.operators.purchases import BUSINESS
from stagehand.operators.typing import CHART, CHART_RAW_COLUMNS, PURCHASE_LIVE
from stagehand.streaming.arrival import append_flagged_files, ingest_typed_files, read_batches
from stagehand.streaming.daily_totals import current_daily_totals, run_daily_totals

REVIEW_LANDING_SCHEMA = "cid string, review_str string, id_review string"
PURCHASE_LANDING_SCHEMA = ", ".join(f"`{c}` string" for c in BUSINESS) + ", landed_at string, source_file string"
CHART_LANDING_SCHEMA = ", ".join(f"`{c}` string" for c in CHART_RAW_COLUMNS) + ", landed_at string, source_file string"
FLAGGED_SCHEMA = "cid string, is_positive int, review_id string, insert_date timestamp"


def classify_reviews_on_arrival_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    keyword: str = "good",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keyword-flag each landed review file once and append the flags to ``output_dir`` as CSV.

    ``insert_date`` is the start time of the micro-batch that processed the row. Returns all flags
    written so far.
    """

    def flag(batch: DataFrame) -> DataFrame:
        return batch.select(
            F.col("cid"),
            keyword_flag("review_str", keyword).alias("is_positive"),
            F.col("id_review").alias("review_id"),
            F.current_timestamp().alias("insert_date"),
        )

    append_flagged_files(spark, landing_dir, REVIEW_LANDING_SCHEMA, flag, output_dir, checkpoint_dir, max_files_per_trigger)
    return read_batches(spark, output_dir, FLAGGED_SCHEMA, fmt="csv")


def ingest_purchases_on_arrival_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load each landed purchase file whole into the typed table, or list it as rejected; returns the table."""
    ingest_typed_files(
        spark, landing_dir, PURCHASE_LANDING_SCHEMA, PURCHASE_LIVE, BUSINESS,
        output_dir, rejected_dir, checkpoint_dir, max_files_per_trigger=max_files_per_trigger,
    )
    return read_batches(spark, output_dir, PURCHASE_LIVE.schema_string() + ", source_file string")


def ingest_charts_on_arrival_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Append each landed chart file whole to the typed chart table, or list it as rejected."""
    ingest_typed_files(
        spark, landing_dir, CHART_LANDING_SCHEMA, CHART, CHART_RAW_COLUMNS,
        output_dir, rejected_dir, checkpoint_dir, max_files_per_trigger=max_files_per_trigger,
    )
    return read_batches(spark, output_dir, CHART.schema_string() + ", source_file string")


def rejected_files(spark: SparkSession, rejected_dir: str) -> DataFrame:
    """Files refused by an ingest job, once each."""
    return read_batches(spark, rejected_dir, "source_file string").distinct()


def daily_purchase_totals_files(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running daily totals over landed purchase files; returns the current total per day.

    Lines are counted once however late or often they arrive (see ``streaming.daily_totals``).
    """
    run_daily_totals(spark, landing_dir, PURCHASE_LANDING_SCHEMA, output_dir, checkpoint_dir, max_files_per_trigger)
    return current_daily_totals(spark, output_dir)
