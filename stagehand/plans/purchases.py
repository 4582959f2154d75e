"""Purchase jobs over the raw ``user_purchase`` drops: cleaning, profiles, sales summaries and checks.

Each job takes the folder holding ``user_purchase.parquet`` and returns a DataFrame. Money is summed
exactly as decimals. Lines that are equal in the eight business columns are counted once where a job
says so; that de-duplication is a group-by that pre-aggregates per task before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stagehand.functions.dates import format_minute, format_month, parse_us_minute
from stagehand.functions.missing import NA_TOKENS, is_missing
from stagehand.functions.numbers import DECIMAL, WHOLE, money, normalize_customer_id, whole_number
from stagehand.operators.clean import drop_incomplete, normalize_name, null_tokens, require_non_empty
from stagehand.operators.matching import match_first_in_first_out
from stagehand.operators.merge import merge_rows, merged_rows
from stagehand.operators.pairs import frequent_pairs
from stagehand.operators.profile import null_profile, preview, with_row_number
from stagehand.operators.purchases import (
    BUSINESS,
    distinct_lines,
    is_cancellation,
    is_counted_sale,
    with_values,
)
from stagehand.operators.typing import PURCHASE_LIVE, ColumnSpec, TableSpec, keep_valid, violations
from stagehand.sources.files import read_table, write_parquet
from stagehand.workspace import run_folder, unique_name

ALL_COLUMNS = BUSINESS + ["source_file", "landed_at"]
#: The live purchase table as raw rows must fit it: their dates are all written month first.
US_PURCHASE = TableSpec(
    tuple(
        ColumnSpec(c.name, c.kind, c.max_length, c.precision, c.scale, c.default, timestamp_forms="us")
        for c in PURCHASE_LIVE.columns
    )
)


def _purchases(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, "user_purchase", columns or ALL_COLUMNS)


def normalize_invoice_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw invoice dates parsed to ``timestamp_ntz`` and minute ISO text; NULL where they do not parse.

    The timestamp is computed in its own projection and the text is formatted from that column, so
    the parse runs once per row.
    """
    parsed = _purchases(spark, source_dir, ["invoice_no", "invoice_date"]).select(
        "invoice_no", "invoice_date", parse_us_minute("invoice_date").alias("invoice_ts")
    )
    return parsed.select("invoice_no", "invoice_date", "invoice_ts", format_minute("invoice_ts").alias("invoice_iso"))


def purchases_with_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose customer id is a non-empty string, untrimmed and untyped."""
    return require_non_empty(_purchases(spark, source_dir), "customer_id")


def drop_incomplete_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows with no NULL among the eight business fields; empty strings and tokens count as present."""
    return drop_incomplete(_purchases(spark, source_dir), BUSINESS)


def scan_purchases_na_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eight business fields with the 19 standard missing-value tokens read as NULL."""
    return null_tokens(_purchases(spark, source_dir, BUSINESS), BUSINESS)


def purchase_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of ``user_purchase``: NULL, or a missing-value token in a text field."""
    df = _purchases(spark, source_dir)
    return null_profile(df, {c: is_missing(F.col(c), NA_TOKENS) for c in BUSINESS})


def purchase_shape_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and columns of the raw purchase data and of the rows with no missing business field."""
    complete = F.lit(True)
    for c in BUSINESS:
        complete = complete & ~is_missing(F.col(c))
    counts = _purchases(spark, source_dir, BUSINESS).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(complete).alias("clean")
    )
    n_cols = len(BUSINESS)
    return counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows"), F.lit(n_cols).alias("n_columns")),
                F.struct(F.lit("clean").alias("stage"), F.col("clean").alias("n_rows"), F.lit(n_cols).alias("n_columns")),
            )
        ).alias("s")
    ).select("s.stage", F.col("s.n_rows").cast("bigint").alias("n_rows"), F.col("s.n_columns").cast("int").alias("n_columns"))


def preview_purchases(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` purchase rows in stored order with their position."""
    return preview(read_table(spark, source_dir, "user_purchase"), n).select("row_number", *ALL_COLUMNS)


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per known customer: invoices, lines, quantity, exact amount and first and last purchase time.

    Filter the countable lines first (row-local), then drop repeated lines, then aggregate per
    (customer, invoice) and per customer. Every aggregation pre-aggregates before its shuffle, so a
    customer holding a tenth of all lines is summed in parts and merged.
    """
    raw = _purchases(spark, source_dir, BUSINESS)
    countable = with_values(raw).where(
        F.col("_customer").isNotNull() & F.col("_qty").isNotNull() & F.col("_price").isNotNull()
    )
    lines = with_values(distinct_lines(countable))
    per_invoice = lines.groupBy("_customer", "invoice_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("_qty").alias("q"),
        F.sum("_amount").alias("a"),
        F.min("_ts").alias("first"),
        F.max("_ts").alias("last"),
    )
    return per_invoice.groupBy(F.col("_customer").alias("customer_id")).agg(
        F.count_if(~is_cancellation()).cast("bigint").alias("n_invoices"),
        F.sum("n").cast("bigint").alias("n_lines"),
        F.sum("q").cast("bigint").alias("total_quantity"),
        money(F.sum("a")).alias("amount_spent"),
        F.min("first").alias("first_purchase"),
        F.max("last").alias("last_purchase"),
    )


def _dated_customer_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct lines of known customers with a whole quantity, a decimal price and a date that parses."""
    known = F.col("_customer").isNotNull() & is_counted_sale()
    return with_values(distinct_lines(with_values(_purchases(spark, source_dir, BUSINESS)).where(known)))


def match_returns_to_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which earlier invoices the units of each returned product came from, oldest purchase first.

    Lines of one invoice and product add up to one purchase or return at their earliest time. At the same time
    purchases come before returns, then smaller invoice numbers first. Returned units that no earlier purchase covers
    have a NULL ``purchase_invoice``.
    """
    lines = _dated_customer_lines(spark, source_dir).select(F.col("_customer").alias("customer_id"), "stock_code", "invoice_no", "_qty", "_ts")
    # What a customer never gave back matches nothing. Only lines of products with a return are sorted.
    back = lines.where("_qty < 0").select(F.col("customer_id").alias("_by"), F.col("stock_code").alias("_code")).distinct()
    returned = (F.col("customer_id") == F.col("_by")) & F.col("stock_code").eqNullSafe(F.col("_code"))
    moves = lines.join(back, returned, "left_semi").groupBy("customer_id", "stock_code", "invoice_no").agg(
        F.sum("_qty").alias("quantity"), F.min("_ts").alias("time")
    )
    order = [F.col("time"), F.col("quantity") < 0, F.col("invoice_no")]
    matched = match_first_in_first_out(moves, ["customer_id", "stock_code"], order, "invoice_no", "quantity")
    return matched.withColumnsRenamed({"taken_by": "return_invoice", "taken_from": "purchase_invoice"})


def products_bought_together(spark: SparkSession, source_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pairs of products on at least ``min_share`` of all invoices, and how strongly each goes with the other.

    ``share_a`` is the part of the invoices with ``code_a`` that also have ``code_b``; ``lift`` compares the pair with what chance would give.
    """
    held = _purchases(spark, source_dir, ["invoice_no", "stock_code"]).where(~is_cancellation())
    n_both = F.col("n_both").cast("double")
    return frequent_pairs(held, "invoice_no", "stock_code", min_share).select(
        F.col("item_a").alias("code_a"),
        F.col("item_b").alias("code_b"),
        F.col("n_both").alias("n_baskets"),
        (n_both / F.col("n_a")).alias("share_a"),
        (n_both / F.col("n_b")).alias("share_b"),
        (n_both * F.col("n_baskets") / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers by the month of their first purchase, and the share of them that buys in each later month.

    Lines shrink to one row for each customer and month before anything is compared.
    """
    month = (F.year("_ts") * 12 + F.month("_ts") - 1).alias("month")
    lines = _dated_customer_lines(spark, source_dir).where(~is_cancellation())
    active = lines.select("_customer", month).distinct()
    first = active.withColumn("cohort", F.min("month").over(Window.partitionBy("_customer")))
    counts = first.groupBy("cohort", (F.col("month") - F.col("cohort")).cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in the first month of their cohort.
    size = F.first("active_customers").over(Window.partitionBy("cohort").orderBy("months_since"))
    return counts.withColumn("cohort_size", size).select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def monthly_sales_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per month and country; country compared trimmed and lower-cased, blanks as 'unknown'."""
    raw = _purchases(spark, source_dir, BUSINESS)
    lines = with_values(distinct_lines(with_values(raw).where(is_counted_sale())))
    keyed = lines.select(
        format_month(F.col("_ts")).alias("month"),
        normalize_name(F.col("country")).alias("country"),
        "invoice_no",
        "_amount",
    )
    per_invoice = keyed.groupBy("month", "country", "invoice_no").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_amount").alias("a")
    )
    return per_invoice.groupBy("month", "country").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.sum("n").cast("bigint").alias("n_lines"),
        money(F.sum("a")).alias("revenue"),
    )


def duplicate_purchase_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines occurring more than once, with their number of copies and of distinct landed files."""
    per_file = _purchases(spark, source_dir, BUSINESS + ["source_file"]).groupBy(*BUSINESS, "source_file").agg(
        F.count(F.lit(1)).alias("c")
    )
    return (
        per_file.groupBy(*BUSINESS)
        .agg(F.sum("c").cast("bigint").alias("n_copies"), F.count(F.lit(1)).cast("bigint").alias("n_files"))
        .where(F.col("n_copies") > 1)
    )


def late_purchase_rows(spark: SparkSession, source_dir: str, max_delay_days: int = 2) -> DataFrame:
    """Rows whose file landed more than ``max_delay_days`` days after the invoice time (row-local)."""
    ts = parse_us_minute("invoice_date")
    df = _purchases(spark, source_dir, ["invoice_no", "stock_code", "source_file", "invoice_date", "landed_at"])
    return (
        df.select("invoice_no", "stock_code", "source_file", ts.alias("invoice_ts"), "landed_at")
        .where(F.col("invoice_ts").isNotNull())
        .where(F.col("landed_at") > F.col("invoice_ts") + F.make_dt_interval(F.lit(max_delay_days)))
        .withColumn("delay_days", F.expr("EXTRACT(DAY FROM landed_at - invoice_ts)").cast("int"))
    )


def invoice_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per invoice: lines, valid lines, quantity and exact amount over valid lines, cancellation."""
    lines = with_values(distinct_lines(_purchases(spark, source_dir, BUSINESS)))
    valid = F.col("_qty").isNotNull() & F.col("_price").isNotNull()
    return lines.groupBy("invoice_no").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(valid).cast("bigint").alias("n_valid"),
        F.coalesce(F.sum(F.when(valid, F.col("_qty"))), F.lit(0)).cast("bigint").alias("total_quantity"),
        money(F.sum(F.when(valid, F.col("_amount")))).alias("amount"),
    ).withColumn("is_cancelled", is_cancellation())


def top_stock_codes(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` products with the largest total quantity sold (cancellations excluded), ranked.

    The ranking is a top-``n`` (per-task limit, then a merge of ``n`` rows per task), not a global sort.
    """
    raw = _purchases(spark, source_dir, BUSINESS)
    sold = raw.where(~is_cancellation() & F.col("quantity").rlike(WHOLE))
    totals = distinct_lines(sold).groupBy("stock_code").agg(
        F.sum(whole_number("quantity")).cast("bigint").alias("total_quantity")
    )
    top = totals.orderBy(F.col("total_quantity").desc(), F.col("stock_code").asc()).limit(n)
    w = Window.orderBy(F.col("total_quantity").desc(), F.col("stock_code").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "stock_code", "total_quantity")


def stock_description_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold under two or more descriptions after trimming and upper-casing."""
    norm = F.upper(F.trim(F.col("description")))
    pairs = (
        _purchases(spark, source_dir, ["stock_code", "description"])
        .where(~is_missing(F.col("description")))
        .select("stock_code", norm.alias("variant"))
        .distinct()
    )
    return (
        pairs.groupBy("stock_code")
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("variant")).alias("variants"))
        .where(F.col("n_variants") >= 2)
    )


def approx_distinct_customers_by_country(
    spark: SparkSession, source_dir: str, rsd: float = 0.01, exact_below: int = 200
) -> DataFrame:
    """Distinct known customers per country from a HyperLogLog++ sketch (relative error ``rsd``).

    Sketches merge per task, so the shuffle carries one small sketch per task and country. Countries
    whose estimate is under ``exact_below`` are recounted exactly; that second pass keeps only rows
    of those countries, and their distinct (country, customer) pairs are few by construction.
    """
    known = _purchases(spark, source_dir, ["customer_id", "country"]).select(
        normalize_name(F.col("country")).alias("country"), normalize_customer_id("customer_id").alias("customer")
    ).where(F.col("customer").isNotNull())
    est = known.groupBy("country").agg(F.approx_count_distinct("customer", rsd).alias("est"))
    small = est.where(F.col("est") < exact_below).select("country")
    exact = (
        known.join(small, "country", "left_semi")
        .groupBy("country")
        .agg(F.count_distinct("customer").alias("exact"))
    )
    return est.join(exact, "country", "left").select(
        "country", F.coalesce(F.col("exact"), F.col("est")).cast("double").alias("approx_customers")
    )


def approx_unit_price_quantiles(
    spark: SparkSession, source_dir: str, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Median, 90th and 99th percentile of unit price from a mergeable quantile summary."""
    price = F.when(F.col("unit_price").rlike(DECIMAL), F.col("unit_price").cast("double"))
    agg = _purchases(spark, source_dir, ["unit_price"]).select(price.alias("p")).where(F.col("p").isNotNull()).agg(
        F.percentile_approx("p", list(quantiles), accuracy).alias("v"), F.count(F.lit(1)).alias("n_values")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return agg.select(F.explode(pairs).alias("x"), "n_values").select(
        F.col("x.q").cast("double").alias("q"), F.col("x.value").cast("double").alias("value"), "n_values"
    )


def approx_top_stock_codes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all purchase lines.

    Counting per code is a partial-aggregated group-by; the total comes from the same per-code counts.
    Counts are exact, which is within any error bound a sketch would be allowed.
    """
    counts = _purchases(spark, source_dir, ["stock_code"]).groupBy("stock_code").agg(
        F.count(F.lit(1)).alias("approx_lines")
    )
    total = counts.agg(F.sum("approx_lines")).first()[0] or 0
    return counts.where(F.col("approx_lines") >= F.lit(share * total))


def merge_purchase_files(spark: SparkSession, table: str, landed: DataFrame) -> list[str]:
    """Merge whole landed purchase files into ``table`` and return the invoice months whose partitions were rewritten.

    The table keeps how often each file holds each line (``copies``). Merging files in any order, together, one at a time or again
    gives the same table.
    """
    counts = landed.groupBy(*BUSINESS, "source_file").agg(F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("copies"))
    # A file that is merged again brings the counts that it brought before.
    same = lambda rows: rows.groupBy(*BUSINESS, "source_file").agg(F.min("landed_at").alias("landed_at"), F.max("copies").alias("copies"))
    return merge_rows(spark, table, counts, format_month(parse_us_minute("invoice_date")), same, source=landed)


def lines_without_resent_copies(spark: SparkSession, table: str) -> DataFrame:
    """The lines that ``merge_purchase_files`` keeps, each as often as in the one file that holds it most often.

    The copies carry the earliest-landed such file (equal times go to the smaller file name).
    """
    best = merged_rows(spark, table).groupBy(*BUSINESS).agg(
        F.min(F.struct((-F.col("copies")).alias("fewer"), "landed_at", "source_file")).alias("w")
    )
    copies = F.sequence(F.lit(1).cast("bigint"), -F.col("w.fewer"))
    return best.select(*BUSINESS, "w.source_file", "w.landed_at", F.explode(copies).alias("_copy")).drop("_copy")


def dedupe_resent_purchases(spark: SparkSession, source_dir: str, table: str | None = None) -> DataFrame:
    """Purchase lines without those that a re-sent file repeats; repeats within one file stay.

    All landed files are merged into ``table``, by default a new one.
    """
    table = table or f"{unique_name('purchases')}.landed_lines"
    merge_purchase_files(spark, table, _purchases(spark, source_dir))
    return lines_without_resent_copies(spark, table)


def validate_purchase_types(spark: SparkSession, source_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Every purchase field the live table would reject, with the row's position in file order.

    The failures are written to ``quarantine_path`` (Parquet) and read back. Numbering uses per-file
    offsets joined back by file, so no step ever sees all rows in one task.
    """
    numbered = with_row_number(read_table(spark, source_dir, "user_purchase"))
    bad = violations(numbered, US_PURCHASE, raw_names=BUSINESS, keep=["row_number"])
    quarantine_path = quarantine_path or f"{run_folder(spark, 'validate_purchase_types')}/quarantine"
    write_parquet(bad, quarantine_path)
    return spark.read.parquet(quarantine_path).select("row_number", "column_name", "raw_value", "reason")


def valid_purchase_rows(df: DataFrame) -> DataFrame:
    """Rows whose eight business fields all fit the live purchase table (the rows validation does not list)."""
    return keep_valid(df, US_PURCHASE, BUSINESS)


def customer_behavior_metrics(spark: SparkSession, source_dir: str, keyword: str = "good") -> DataFrame:
    """Each customer's spending next to their review activity, one row per customer on either side.

    Both sides are aggregated to one row per customer before the full outer join, so the join is
    between two tables keyed by customer and a heavy customer cannot skew it.
    """
    from stagehand.plans.reviews import customer_review_summary

    spend = customer_purchase_summary(spark, source_dir).select(
        "customer_id", "amount_spent", F.lit(True).alias("has_purchases")
    )
    reviews = customer_review_summary(spark, source_dir, keyword).select(
        F.col("cid").alias("customer_id"),
        F.col("n_reviews").alias("review_count"),
        F.col("n_positive").alias("positive_count"),
        F.lit(True).alias("has_reviews"),
    )
    joined = spend.join(reviews, "customer_id", "full")
    return joined.select(
        F.col("customer_id").cast("bigint").alias("customer_id"),
        money(F.col("amount_spent")).alias("amount_spent"),
        F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
        F.coalesce("positive_count", F.lit(0)).cast("bigint").alias("positive_count"),
        F.coalesce("has_purchases", F.lit(False)).alias("has_purchases"),
        F.coalesce("has_reviews", F.lit(False)).alias("has_reviews"),
    )
