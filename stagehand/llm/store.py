"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.workspace import run_folder

#: Rows of a few numbers each that fit into the memory of every executor.
MOST_HELD = 2_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    The copy ends the lineage: a lost executor costs a re-read, not the steps that made the rows, and
    several later steps can use the rows without computing them again.
    """
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held(rows: DataFrame) -> DataFrame:
    """``rows``, a stored table of a few numbers a row, marked to go to every executor if it is not too long.

    A join with it then leaves the texts on its other side where they are. Longer tables are joined by a shuffle.
    """
    return F.broadcast(rows) if rows.count() <= MOST_HELD else rows
