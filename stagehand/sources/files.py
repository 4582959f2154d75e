"""Readers and writers for CSV and Parquet folders.

Spark's CSV defaults escape quotes with a backslash, end a record at any newline and trim values on
write, which splits or alters free text. ``RFC4180_WRITE`` / ``RFC4180_READ`` double quotes, keep
quoted line breaks inside a field and keep every blank, so a write followed by a read returns the
same rows. A sentinel ``nullValue`` on read keeps a quoted empty field (``''``) apart from an
unquoted empty one (NULL).

A multi-line CSV file cannot be split between tasks, so large inputs should arrive as many files;
``write_csv`` starts a new file after ``FILE_RECORDS`` records for that reason and collapses to one file only on request.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# A value that never occurs in data, used so that only an unquoted empty field reads as NULL.
NULL_SENTINEL = "\u0000<null>\u0000"
FILE_RECORDS = 100_000

RFC4180_WRITE = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

RFC4180_READ = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_SENTINEL,
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a raw table stored as ``<base_dir>/<name>.parquet``."""
    return f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read a raw Parquet table; selecting ``columns`` here lets the scan prune the rest."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    infer_types: bool = False,
    **options: str,
) -> DataFrame:
    """Read header CSV. Without a schema every column is text; ``infer_types`` costs one extra pass."""
    opts = dict(RFC4180_READ)
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", "true")
    return reader.csv(os.fspath(path))


def read_csv_positional(spark: SparkSession, path: str, names: list[str], empty_as_null: bool = False) -> DataFrame:
    """Bind fields by position to ``names``, skipping the header whatever it says.

    Every column is text. A record with another field count fails the read. The reader
    prunes no columns, so that even a count parses every field and sees a ragged record.
    ``empty_as_null`` keeps an unquoted empty field as NULL; otherwise empty fields give ``''``.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    opts = dict(RFC4180_READ, enforceSchema="true", columnPruning="false")
    if not empty_as_null:
        opts["emptyValue"] = ""
    df = spark.read.options(**opts).schema(schema).csv(os.fspath(path))
    if not empty_as_null:
        from pyspark.sql import functions as F

        df = df.select(*[F.coalesce(F.col(f"`{n}`"), F.lit("")).alias(n) for n in names])
    return df


def write_csv(df: DataFrame, path: str, single_file: bool = False, mode: str = "overwrite", **options: str) -> None:
    """Replace ``path`` with header CSV parts that read back exactly with :func:`read_csv`."""
    opts = dict(RFC4180_WRITE, maxRecordsPerFile=str(0 if single_file else FILE_RECORDS))
    opts.update({k: str(v) for k, v in options.items()})
    # repartition, not coalesce: the work before the write stays parallel, only the write is one task.
    out = df.repartition(1) if single_file else df
    out.write.mode(mode).options(**opts).csv(os.fspath(path))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Replace ``path`` with Parquet files."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.fspath(path))


def write_parquet_counted(df: DataFrame, path: str) -> int:
    """Replace ``path`` with Parquet and return the number of rows written.

    The count is read back from the written files' footers, so the input is scanned only once.
    """
    write_parquet(df, path)
    return df.sparkSession.read.parquet(os.fspath(path)).count()
