"""Running daily sales totals over landing purchase files.

Lines equal in the eight business columns count once even when they arrive in different files, and
a file may land any time after its invoices. The job therefore keeps, on shared storage, the table of
distinct countable lines it has already counted, partitioned by batch and invoice day:

1. a micro-batch takes the new files, keeps the countable lines and drops repeats within the batch;
2. it anti-joins them with the lines counted by earlier batches, reading only the folders of the invoice
   days that the batch touches;
3. it writes the new lines to ``lines/batch_id=n`` and their per-day sums to ``deltas/batch_id=n``.

The running total of a day is the sum of its deltas. No line is dropped for being late, the result
does not depend on arrival order, and a replayed batch overwrites its own folders and ignores its own
earlier attempt when it looks for seen lines, so restarts never double count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.dates import parse_us_minute
from stagehand.functions.numbers import money
from stagehand.operators.purchases import BUSINESS, is_counted_sale, with_values
from stagehand.streaming.arrival import BATCH_COLUMN, batch_path, landed_csv_stream, run_until_caught_up

RESULT_SCHEMA = "invoice_day date, n_lines bigint, total_quantity bigint, revenue decimal(38,4)"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def countable_lines(batch: DataFrame) -> DataFrame:
    """Distinct countable lines of ``batch`` with their invoice day."""
    return (
        with_values(batch.select(*BUSINESS))
        .where(is_counted_sale())
        .select(*BUSINESS)
        .distinct()
        .withColumn("invoice_day", F.to_date(parse_us_minute("invoice_date")))
    )


def new_lines(lines: DataFrame, seen: DataFrame | None, batch_id: int) -> DataFrame:
    """``lines`` not counted by an earlier batch. Of ``seen``, only the days in ``lines`` are read."""
    if seen is None:
        return lines
    days = [row["invoice_day"] for row in lines.select("invoice_day").distinct().collect()]
    earlier = seen.where((F.col(BATCH_COLUMN) < batch_id) & F.col("invoice_day").isin(days)).select(*BUSINESS, "invoice_day")
    cond = [lines["invoice_day"] == earlier["invoice_day"]] + [lines[c].eqNullSafe(earlier[c]) for c in BUSINESS]
    return lines.join(earlier, cond, "left_anti")


def day_deltas(lines: DataFrame) -> DataFrame:
    """Per-day line count, quantity and exact revenue of ``lines``."""
    return with_values(lines).groupBy("invoice_day").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("_qty").alias("total_quantity"),
        F.sum("_amount").alias("revenue"),
    )


def run_daily_totals(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: str,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet seen, updating the counted lines and the per-day deltas."""
    lines_dir = f"{output_dir.rstrip('/')}/lines"
    deltas_dir = f"{output_dir.rstrip('/')}/deltas"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = countable_lines(batch).persist()
        fresh = new_lines(lines, _read_or_none(spark, lines_dir), batch_id).persist()
        try:
            # A day's lines are written together, or each task would add a small file to every day.
            fresh.hint("rebalance", "invoice_day").write.mode("overwrite").partitionBy("invoice_day").parquet(batch_path(lines_dir, batch_id))
            day_deltas(fresh).write.mode("overwrite").parquet(batch_path(deltas_dir, batch_id))
        finally:
            fresh.unpersist()
            lines.unpersist()

    stream = landed_csv_stream(spark, landing_dir, raw_schema, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint_dir, per_batch)


def current_daily_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Running totals per day: the sum of every batch's deltas (one small row per day and batch)."""
    deltas = _read_or_none(spark, f"{output_dir.rstrip('/')}/deltas")
    if deltas is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return deltas.groupBy("invoice_day").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"),
        F.sum("total_quantity").cast("bigint").alias("total_quantity"),
        money(F.sum("revenue")).alias("revenue"),
    )
