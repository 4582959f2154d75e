"""Sources and sinks: CSV, Parquet, tab-separated bulk-load text and JDBC."""

from stagehand.sources.delimited import read_delimited_text, write_delimited_text
from stagehand.sources.files import (
    RFC4180_READ,
    RFC4180_WRITE,
    read_csv,
    read_csv_positional,
    read_table,
    table_path,
    write_csv,
    write_parquet,
    write_parquet_counted,
)

__all__ = [
    "RFC4180_READ",
    "RFC4180_WRITE",
    "read_csv",
    "read_csv_positional",
    "read_delimited_text",
    "read_table",
    "table_path",
    "write_csv",
    "write_delimited_text",
    "write_parquet",
    "write_parquet_counted",
]
