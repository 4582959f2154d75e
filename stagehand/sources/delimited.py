"""Tab-separated text in the bulk-load format of relational databases.

One line per row, fields separated by a tab, no header and no quoting. NULL is written ``\\N``;
a backslash, tab, line feed or carriage return inside a value is written ``\\\\``, ``\\t``, ``\\n``
or ``\\r``. Reading decodes the same escapes and fails on a line with the wrong number of fields.
Both directions are plain Spark expressions over ``spark.read.text`` / ``DataFrame.write.text``,
so a file of any size is read and written in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.operators.typing import REJECT_MARK

NULL_MARK = r"\N"
# U+0000 cannot occur in this format, so it can stand in for an escaped backslash while decoding.
_HOLD = "\u0000"


def encode_field(c: Column) -> Column:
    """One value in bulk-load text form."""
    s = c.cast("string")
    s = F.replace(s, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit("\t"), F.lit("\\t"))
    s = F.replace(s, F.lit("\n"), F.lit("\\n"))
    s = F.replace(s, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(s, F.lit(NULL_MARK))


def decode_field(c: Column) -> Column:
    """Inverse of :func:`encode_field`: ``\\N`` gives NULL, escapes are decoded."""
    s = F.replace(c, F.lit("\\\\"), F.lit(_HOLD))
    s = F.replace(s, F.lit("\\t"), F.lit("\t"))
    s = F.replace(s, F.lit("\\n"), F.lit("\n"))
    s = F.replace(s, F.lit("\\r"), F.lit("\r"))
    s = F.replace(s, F.lit(_HOLD), F.lit("\\"))
    return F.when(c != F.lit(NULL_MARK), s)


def write_delimited_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace ``path`` with tab-separated text files, one line per row, no header."""
    line = F.concat_ws("\t", *[encode_field(F.col(f"`{c}`")) for c in df.columns]).alias("value")
    df.select(line).write.mode(mode).option("lineSep", "\n").text(os.fspath(path))


def read_delimited_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read tab-separated text into text columns ``names``; a wrong field count raises an error."""
    raw = spark.read.option("lineSep", "\n").text(os.fspath(path))
    fields = F.split(F.col("value"), "\t", -1)
    n = len(names)
    checked = F.when(
        F.size(fields) == n, fields
    ).otherwise(
        F.raise_error(F.concat(F.lit(f"{REJECT_MARK} expected {n} tab-separated fields in line: "), F.col("value")))
    )
    return raw.select(checked.alias("_f")).select(
        *[decode_field(F.col("_f").getItem(i)).alias(name) for i, name in enumerate(names)]
    )
