"""Every library query that has a DuckDB statement of its result matches it, on clean and odd tables."""

import os
from pathlib import Path

import pytest

from rowcompare import diff, duck_rows, spark_rows
from stagehand.plans import inputs, loans, purchases, reviews, warehouse
from stagehand.workspace import run_folder

SQL_DIR = Path(__file__).resolve().parents[1] / "stagehand" / "plans" / "sql"
JOBS = {}
for module in (reviews, purchases, warehouse, loans, inputs):
    for path in SQL_DIR.glob("*.sql"):
        if hasattr(module, path.stem):
            JOBS[path.stem] = getattr(module, path.stem)


def accepted_purchases(spark, source):
    """Cleaning refuses the whole table for one impossible date, so it gets the rows it takes."""
    raw = warehouse.read_table(spark, source, "user_purchase").where(warehouse.can_be_cleaned())
    return warehouse.clean_purchases_to_csv(raw, f"{run_folder(spark, 'accepted_purchases')}/cleaned").rows


JOBS["clean_purchases"] = accepted_purchases


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_query_matches_sql(spark, name, scale):
    source = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = spark_rows(JOBS[name](spark, source))
    want = duck_rows((SQL_DIR / f"{name}.sql").read_text(), source)
    assert diff(got, want) == ""
