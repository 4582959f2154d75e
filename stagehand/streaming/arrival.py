"""Ingest files as they land, with Structured Streaming.

A landing folder receives files over time. A file stream with a declared schema picks up each new
file exactly once; its checkpoint records which files were taken, so a stopped job resumes with only
the files it has not seen. Each file is read whole inside one micro-batch.

Writes are idempotent per micro-batch: batch ``n`` writes to ``<output>/batch_id=n`` in overwrite
mode, so if a batch is replayed after a failure it replaces its own earlier attempt instead of adding
rows twice. Readers take the whole output folder and ignore the ``batch_id`` column.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.typing import TableSpec, flag_valid
from stagehand.sources.files import RFC4180_READ, RFC4180_WRITE, read_csv

BATCH_COLUMN = "batch_id"
# Holds the raw text of a record whose field count does not match the schema; NULL otherwise.
CORRUPT_COLUMN = "_corrupt_record"


def landed_csv_stream(
    spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of header CSV files under ``landing_dir`` (``key=value`` sub-folders become columns).

    Records are parsed permissively so one ragged file cannot stop the stream; such records keep
    their raw text in ``_corrupt_record``, which the ingest treats as a failing value.
    """
    opts = {k: v for k, v in RFC4180_READ.items() if k != "mode"}
    opts["columnNameOfCorruptRecord"] = CORRUPT_COLUMN
    reader = spark.readStream.schema(f"{schema}, {CORRUPT_COLUMN} string").options(**opts)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(landing_dir)


def run_until_caught_up(stream: DataFrame, checkpoint_dir: str, batch_fn: Callable[[DataFrame, int], None]) -> None:
    """Process every file that has landed so far, in as many micro-batches as needed, then stop."""
    query = (
        stream.writeStream.foreachBatch(batch_fn)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def batch_path(output_dir: str, batch_id: int) -> str:
    return f"{output_dir.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def read_batches(spark: SparkSession, output_dir: str, schema: str, fmt: str = "parquet") -> DataFrame:
    """All committed batch folders under ``output_dir`` as one table (no rows if nothing was written)."""
    try:
        if fmt == "csv":
            df = read_csv(spark, output_dir, schema=f"{schema}, {BATCH_COLUMN} bigint")
        else:
            df = spark.read.parquet(output_dir)
    except Exception as exc:  # an empty output folder has no files to infer from
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    names = [f.split("`")[1] if "`" in f else f.strip().split(" ")[0] for f in _split_schema(schema)]
    return df.select(*names)


def _split_schema(schema: str) -> list[str]:
    parts, depth, cur = [], 0, ""
    for ch in schema:
        if ch == "<" or ch == "(":
            depth += 1
        elif ch == ">" or ch == ")":
            depth -= 1
        if ch == "," and depth == 0:
            parts.append(cur)
            cur = ""
        else:
            cur += ch
    if cur.strip():
        parts.append(cur)
    return parts


def split_whole_files(batch: DataFrame, spec: TableSpec, raw_names: list[str], file_column: str) -> tuple[DataFrame, DataFrame]:
    """Accepted rows (every row of their file types) and the names of rejected files.

    Validity is aggregated per file (one row per file in the batch) and joined back by file name, so a
    file is accepted or rejected whole.
    """
    flagged = flag_valid(batch, spec, raw_names, "__ok").withColumn(
        "__ok", F.col("__ok") & F.col(CORRUPT_COLUMN).isNull()
    )
    per_file = flagged.groupBy(file_column).agg(F.bool_and("__ok").alias("__file_ok"))
    accepted = flagged.join(per_file.where("__file_ok"), file_column, "left_semi").drop("__ok", CORRUPT_COLUMN)
    rejected = per_file.where(~F.col("__file_ok")).select(file_column)
    return accepted, rejected


def ingest_typed_files(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: str,
    spec: TableSpec,
    raw_names: list[str],
    output_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    file_column: str = "source_file",
    max_files_per_trigger: int | None = None,
) -> None:
    """Append each landed file, typed by ``spec``, to ``output_dir`` once; list rejected files once.

    A file with any value its table cannot store adds no row and is written to ``rejected_dir``.
    """
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            accepted, rejected = split_whole_files(batch, spec, raw_names, file_column)
            typed = accepted.select(
                *[c.typed(F.col(f"`{r}`")).cast(c.spark_type).alias(c.name) for c, r in zip(spec.columns, raw_names)],
                F.col(file_column),
            )
            typed.write.mode("overwrite").parquet(batch_path(output_dir, batch_id))
            rejected.write.mode("overwrite").parquet(batch_path(rejected_dir, batch_id))
        finally:
            batch.unpersist()

    stream = landed_csv_stream(spark, landing_dir, raw_schema, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint_dir, per_batch)


def append_flagged_files(
    spark: SparkSession,
    landing_dir: str,
    raw_schema: str,
    transform: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Apply a row-wise ``transform`` to each landed file and append the result as header CSV."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        transform(batch).write.mode("overwrite").options(**RFC4180_WRITE).csv(batch_path(output_dir, batch_id))

    stream = landed_csv_stream(spark, landing_dir, raw_schema, max_files_per_trigger)
    run_until_caught_up(stream, checkpoint_dir, per_batch)
