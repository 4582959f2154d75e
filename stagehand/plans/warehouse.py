"""Purchase warehouse jobs: clean to CSV, strict loads, refresh, append, export and table upkeep.

Loads are all or nothing. Typing is strict (see ``operators.typing``): a value the table cannot store
raises inside the write itself, the write job aborts, and no file of it becomes visible. A refresh
writes a staging table and swaps it in only after that write committed, so a failed refresh keeps
the old rows; an append writes straight into the table in one job.

The ``*_file`` functions take the input file and the table name; the other functions read the raw
``user_purchase`` table from a folder.
"""

from __future__ import annotations

import logging
import os
import time
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.functions.dates import format_minute, parse_us_minute
from stagehand.functions.missing import NA_TOKENS, is_missing
from stagehand.operators.clean import drop_incomplete, require_non_empty
from stagehand.operators.profile import column_counts
from stagehand.operators.purchases import BUSINESS
from stagehand.operators.tables import (
    append_rows,
    clear_table,
    create_table,
    drop_table,
    replace_rows,
    table_definition,
    table_exists,
)
from stagehand.operators.typing import (
    PURCHASE_BACKUP,
    PURCHASE_KNOWN_CUSTOMERS,
    PURCHASE_LIVE,
    REJECT_MARK,
    TableSpec,
    coerce,
    strict_value,
)
from stagehand.sources.files import read_csv, read_csv_positional, read_table, write_csv
from stagehand.workspace import run_folder, unique_name

CLEAN_SCHEMA = ", ".join(f"`{c}` string" for c in BUSINESS)


class DataRejected(RuntimeError):
    """A load or cleaning step met a value it must not store; nothing was written."""


# Spark error classes raised for a record with the wrong number of fields under FAILFAST.
_MALFORMED = ("MALFORMED_CSV_RECORD", "MALFORMED_RECORD_IN_PARSING")


def is_rejection(exc: BaseException) -> bool:
    text = str(exc)
    return REJECT_MARK in text or any(m in text for m in _MALFORMED)


def run_all_or_nothing(action):
    """Run a write; turn a typing rejection raised inside Spark into :class:`DataRejected`."""
    try:
        return action()
    except (PySparkException, Exception) as exc:  # Spark surfaces task errors under several types
        if is_rejection(exc):
            raise DataRejected(str(exc).split("\n")[0][:500]) from exc
        raise


def _path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that Spark reads it from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.fspath(path))
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def wait_for_path(spark: SparkSession, path: str, timeout_s: float = 0.0, poll_s: float = 5.0) -> bool:
    """Wait until ``path`` exists, polling every ``poll_s`` seconds; returns whether it does."""
    deadline = time.monotonic() + timeout_s
    while True:
        if _path_exists(spark, path):
            return True
        if time.monotonic() >= deadline:
            return False
        time.sleep(poll_s)


# --- cleaning -------------------------------------------------------------------------------------


@dataclass
class CleanedPurchases:
    rows: DataFrame
    null_profile: DataFrame
    shapes: DataFrame
    path: str


def can_be_cleaned() -> Column:
    """Whether cleaning takes a row: a business field is missing, which drops it, or its date parses."""
    missing = F.lit(False)
    for c in BUSINESS:
        missing |= is_missing(F.col(c), NA_TOKENS)
    return missing | parse_us_minute("invoice_date").isNotNull()


def clean_purchase_rows(raw: DataFrame) -> DataFrame:
    """Drop rows with a missing business field (NULL or a missing-value token); rewrite the date.

    A kept row whose date does not parse raises, so a job writing this frame fails as a whole.
    """
    kept = drop_incomplete(raw.select(*BUSINESS), BUSINESS, tokens=NA_TOKENS)
    with_ts = kept.withColumn("__ts", parse_us_minute("invoice_date"))
    iso = F.when(F.col("__ts").isNotNull(), format_minute("__ts")).otherwise(
        F.raise_error(F.concat(F.lit(f"{REJECT_MARK} invoice_date does not parse: "), F.col("invoice_date")))
    )
    return with_ts.withColumn("invoice_date", iso).drop("__ts")


def clean_purchases_to_csv(raw: DataFrame, output_path: str, single_file: bool = False) -> CleanedPurchases:
    """Clean purchase rows, replace ``output_path`` with header CSV, and profile the result.

    The raw row count comes from the Parquet footers of the input when it is a plain scan; the cleaned
    count and the missing-value profile come from the written file, as a reader of that file sees it.
    Rows are cleaned into a folder of this run first, so a refused value leaves the old output as it was.
    Row counts and missing values per column go to the log.
    ``single_file`` writes one CSV file through one task, for small outputs.
    """
    spark = raw.sparkSession
    accepted = f"{run_folder(spark, 'cleaned_purchases')}/rows"
    run_all_or_nothing(lambda: clean_purchase_rows(raw).write.parquet(accepted))
    cleaned = spark.read.schema(CLEAN_SCHEMA).parquet(accepted)
    write_csv(cleaned, output_path, single_file=single_file)
    rows = read_csv(spark, output_path, schema=CLEAN_SCHEMA)
    n_raw, n_clean = raw.count(), rows.count()
    shapes = spark.createDataFrame(
        [("raw", n_raw, len(BUSINESS)), ("clean", n_clean, len(BUSINESS))], "stage string, n_rows bigint, n_columns int"
    )
    profile = column_counts(rows, {c: {"n_missing": is_missing(F.col(c))} for c in BUSINESS})
    counted = {r["column_name"]: r["n_missing"] for r in profile.collect()}
    log = logging.getLogger(__name__)
    log.info("purchases cleaned: raw %d rows, clean %d rows, %d columns; missing values: %s", n_raw, n_clean, len(BUSINESS), counted)
    return CleanedPurchases(rows, profile, shapes, output_path)


def clean_purchases(spark: SparkSession, source_dir: str, output_path: str | None = None) -> DataFrame:
    """Cleaned purchase rows as written to CSV. Raises :class:`DataRejected` on a bad value."""
    output_path = output_path or f"{run_folder(spark, 'clean_purchases')}/cleaned_user_purchase"
    return clean_purchases_to_csv(read_table(spark, source_dir, "user_purchase", BUSINESS), output_path).rows


# --- loads ----------------------------------------------------------------------------------------


def read_purchase_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed purchase CSV bound by position; unquoted empty is NULL, quoted empty is ''."""
    return read_csv_positional(spark, path, PURCHASE_LIVE.names, empty_as_null=True)


def refresh_purchases_file(spark: SparkSession, csv_path: str, table: str, wait_s: float = 0.0) -> int:
    """Rebuild ``table`` from a purchase CSV: wait for the file, type strictly, stage, swap.

    Returns the new table's row count. Raises :class:`DataRejected` (table unchanged) on a bad value.
    """
    if not wait_for_path(spark, csv_path, wait_s):
        raise FileNotFoundError(csv_path)
    create_table(spark, table, PURCHASE_LIVE)
    typed = coerce(read_purchase_csv(spark, csv_path), PURCHASE_LIVE)
    return run_all_or_nothing(lambda: replace_rows(spark, table, typed, PURCHASE_LIVE))


def append_purchases_file(spark: SparkSession, csv_path: str, table: str, spec: TableSpec = PURCHASE_BACKUP) -> int:
    """Append a whole purchase CSV to ``table`` (created if absent); nothing is added on a bad value."""
    create_table(spark, table, spec)
    typed = coerce(read_csv_positional(spark, csv_path, spec.names, empty_as_null=True), spec)
    return run_all_or_nothing(lambda: append_rows(typed, table))


def load_purchases_csv_file(spark: SparkSession, csv_path: str, table: str) -> int:
    """Append a quoted, comma-separated purchase file with a header to the live table by position."""
    return append_purchases_file(spark, csv_path, table, PURCHASE_LIVE)


def load_known_customers_rows(spark: SparkSession, raw: DataFrame, table: str) -> int:
    """Append purchases that name a customer (non-NULL, non-empty id) to the notebook purchase table.

    Rows without a customer are dropped before typing, so they are never validated. A missing detail
    is stored as ''. Any kept value that does not fit fails the whole append.
    """
    create_table(spark, table, PURCHASE_KNOWN_CUSTOMERS)
    kept = require_non_empty(raw.select(*BUSINESS), "customer_id").withColumn(
        "description", F.coalesce(F.col("description"), F.lit(""))
    )
    typed = coerce(kept, PURCHASE_KNOWN_CUSTOMERS, raw_names=BUSINESS)
    return run_all_or_nothing(lambda: append_rows(typed, table))


def load_known_customers(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """The purchase table after appending the rows that name a customer.

    Raises :class:`DataRejected` on a bad value; the table then stays as it was.
    """
    table = table or f"{unique_name('purchases')}.user_purchase"
    load_known_customers_rows(spark, read_table(spark, source_dir, "user_purchase", BUSINESS), table)
    return spark.table(table)


def clean_and_refresh_rows(spark: SparkSession, raw: DataFrame, table: str, clean_path: str | None = None) -> int:
    """Clean raw purchase rows to CSV and refresh ``table`` straight from that file; returns its number of rows.

    If the cleaning or the load refuses a value, the table keeps its previous rows and :class:`DataRejected` is raised.
    """
    clean_path = clean_path or f"{run_folder(spark, 'clean_and_refresh')}/cleaned_user_purchase"
    create_table(spark, table, PURCHASE_LIVE)
    clean_purchases_to_csv(raw, clean_path)
    return refresh_purchases_file(spark, clean_path, table)


def clean_and_refresh_purchases(
    spark: SparkSession, source_dir: str, table: str | None = None, clean_path: str | None = None
) -> DataFrame:
    """The purchase table after ``clean_and_refresh_rows`` on the raw purchases of a folder."""
    table = table or f"{unique_name('purchases')}.user_purchase"
    clean_and_refresh_rows(spark, read_table(spark, source_dir, "user_purchase", BUSINESS), table, clean_path)
    return spark.table(table)


# --- table upkeep ---------------------------------------------------------------------------------


def export_table_csv(spark: SparkSession, table: str, folder: str, spec: TableSpec = PURCHASE_LIVE) -> DataFrame:
    """Replace ``folder`` with header CSV of every row of ``table``; returns the files read back typed."""
    write_csv(spark.table(table).select(*spec.names), folder)
    return read_csv(spark, folder, schema=spec.schema_string())


def clear_table_report(spark: SparkSession, table: str) -> DataFrame:
    """Clear ``table`` and report rows left, columns, and whether its definition survived."""
    before = table_definition(spark, table)
    clear_table(spark, table)
    after = table_definition(spark, table)
    n = spark.table(table).count()
    return spark.createDataFrame(
        [(n, len(after), before == after)], "n_rows bigint, n_columns int, same_definition boolean"
    )


def drop_table_report(spark: SparkSession, table: str) -> DataFrame:
    """Drop ``table`` twice: it existed, it is gone, and the second drop raised nothing."""
    existed = drop_table(spark, table)
    exists_after = table_exists(spark, table)
    try:
        drop_table(spark, table)
        second_ok = True
    except Exception:
        second_ok = False
    return spark.createDataFrame(
        [(existed, exists_after, second_ok)], "existed_before boolean, exists_after boolean, second_drop_ok boolean"
    )


def insert_with_defaults(spark: SparkSession, raw: DataFrame, table: str, spec: TableSpec = PURCHASE_LIVE) -> int:
    """Insert rows naming only their non-NULL columns; omitted columns take the table's defaults.

    The defaults are read from the table's definition in the catalog, and each row's omitted columns
    are filled from them in one projection, which is what an INSERT naming a column subset does row
    by row. A column without a default becomes NULL when omitted; a named value is typed strictly.
    """
    from stagehand.operators.typing import with_typed

    defaults = {name: expr for name, _, expr in table_definition(spark, table)}
    typed = with_typed(raw, spec, BUSINESS)
    cols = []
    for i, (c, raw_name) in enumerate(zip(spec.columns, BUSINESS)):
        rc = F.col(f"`{raw_name}`")
        default = F.expr(defaults[c.name]) if defaults.get(c.name) else F.lit(None)
        value = strict_value(c, rc, F.col(f"__typed_{i}"))
        cols.append(F.when(rc.isNull(), default.cast(c.spark_type)).otherwise(value).alias(c.name))
    return run_all_or_nothing(lambda: append_rows(typed.select(*cols), table))


def refresh_purchases_jdbc_file(
    spark: SparkSession, csv_path: str, url: str, table: str, properties: dict[str, str] | None = None
) -> int:
    """Rebuild a purchase table in an external database from a purchase CSV, all or nothing.

    The database commits each writer separately, so every row is validated in a first pass (one
    aggregation, nothing written); only when no value fails are the rows typed and written, replacing
    the target's rows while keeping its definition (the target is created when absent).
    """
    from stagehand.operators.typing import flag_valid
    from stagehand.sources.jdbc import replace_jdbc_rows

    raw = read_purchase_csv(spark, csv_path)
    bad = run_all_or_nothing(lambda: flag_valid(raw, PURCHASE_LIVE).where(~F.col("__valid")).limit(1).count())
    if bad:
        raise DataRejected(f"{csv_path} holds values the purchase table cannot store; nothing written")
    typed = coerce(raw, PURCHASE_LIVE)
    replace_jdbc_rows(typed, url, table, properties)
    return typed.count()
