"""Physical plans: no Python in tasks, column pruning at the scan, no shuffle for row-wise jobs."""

import pytest

from stagehand.plans import purchases, reviews

ROW_WISE = [
    reviews.review_tokens, reviews.review_content_tokens, reviews.reviews_with_keyword,
    reviews.review_flag_token_mismatch, purchases.normalize_invoice_dates, purchases.purchases_with_customer,
    purchases.drop_incomplete_purchases, purchases.scan_purchases_na_tokens, purchases.late_purchase_rows,
]


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ROW_WISE, ids=lambda j: j.__name__)
def test_row_wise_jobs_do_not_shuffle_or_call_python(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(purchases.normalize_invoice_dates(spark, sf001))
    assert "ReadSchema: struct<invoice_no:string,invoice_date:string>" in text


def test_keyword_filter_reaches_the_scan(spark, sf001):
    text = plan(reviews.reviews_with_keyword(spark, sf001))
    assert "PushedFilters: [IsNotNull(review_str), StringContains(review_str,good)]" in text
