"""Movie review jobs: tokens, keyword flags, profiles, per-customer summaries and de-duplication.

Each job takes the folder that holds the raw tables (``movie_review.parquet``, ``review_labels.parquet``)
and returns a DataFrame; jobs that also write files take the output folder as a parameter.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from stagehand.functions.text import (
    char_length,
    contains_keyword,
    keyword_flag,
    remove_stop_words,
    token_match_flag,
    tokenize,
)
from stagehand.operators.profile import count_if
from stagehand.sources.files import read_csv, read_table, write_csv
from stagehand.workspace import run_folder

REVIEW_COLUMNS = ["cid", "review_str", "id_review"]
_log = logging.getLogger(__name__)


def _reviews(spark: SparkSession, source_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, source_dir, "movie_review", columns or REVIEW_COLUMNS)


def _labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "review_labels", ["id_review", "label", "labeled_at"])


def latest_labels(labels: DataFrame) -> DataFrame:
    """Each labelled review's most recent label; equal times go to the larger label."""
    return labels.groupBy("id_review").agg(
        F.max_by("label", F.struct("labeled_at", "label")).cast("int").alias("label")
    )


def review_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-case whitespace tokens of each review, punctuation attached, as the classifier sees them."""
    tokens = tokenize("review_str")
    return _reviews(spark, source_dir, ["review_str", "id_review"]).select(
        "id_review", tokens.alias("tokens"), F.size(tokens).cast("int").alias("n_tokens")
    ).select("id_review", "tokens", F.when(F.col("tokens").isNotNull(), F.col("n_tokens")).alias("n_tokens"))


def review_content_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review tokens without English stop words; order, repeats and empty tokens kept."""
    content = remove_stop_words(tokenize("review_str"))
    return _reviews(spark, source_dir, ["review_str", "id_review"]).select(
        "id_review", content.alias("content_tokens")
    ).select(
        "id_review",
        "content_tokens",
        F.when(F.col("content_tokens").isNotNull(), F.size("content_tokens")).cast("int").alias("n_content"),
    )


def reviews_with_keyword(spark: SparkSession, source_dir: str, keyword: str = "good") -> DataFrame:
    """Reviews whose raw text contains ``keyword`` case-sensitively; the filter is pushed to the scan."""
    return _reviews(spark, source_dir).where(contains_keyword("review_str", keyword))


def review_flag_token_mismatch(spark: SparkSession, source_dir: str, keyword: str = "good") -> DataFrame:
    """Reviews where the raw substring flag and a whole-token match of ``keyword`` disagree."""
    df = _reviews(spark, source_dir, ["id_review", "review_str"]).where(F.col("review_str").isNotNull())
    flagged = df.select(
        "id_review",
        keyword_flag("review_str", keyword).alias("substring_flag"),
        token_match_flag("review_str", keyword).alias("token_flag"),
        "review_str",
    )
    return flagged.where(F.col("substring_flag") != F.col("token_flag"))


def review_text_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-row profile of review text: missing, empty, blank, multi-line, quoted, non-ASCII, very long."""
    t = F.col("review_str")
    return _reviews(spark, source_dir, ["cid", "review_str"]).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(t.isNull()).alias("n_null"),
        count_if(t == "").alias("n_empty"),
        count_if((t != "") & t.rlike(r"^\s+$")).alias("n_blank"),
        count_if(t.rlike("[\\n\\r]")).alias("n_multiline"),
        count_if(t.contains('"')).alias("n_quote"),
        count_if(t.rlike("[^\\x00-\\x7F]")).alias("n_non_ascii"),
        count_if(char_length(t) > 1000).alias("n_over_1000"),
        count_if(F.col("cid").isNull()).alias("n_null_cid"),
    )


def customer_review_summary(spark: SparkSession, source_dir: str, keyword: str = "good") -> DataFrame:
    """Per customer: distinct reviews, distinct keyword-positive reviews and their share.

    Exact repeat rows collapse in the first aggregation (one row per customer and review, with the
    review's flag); the second aggregation is per customer. Both aggregate partially before their
    shuffle, so a customer who wrote a large share of all reviews does not overload one task.
    """
    per_review = (
        _reviews(spark, source_dir)
        .where(F.col("cid").isNotNull())
        .groupBy("cid", "id_review")
        .agg(F.max(keyword_flag("review_str", keyword)).alias("flag"))
    )
    return per_review.groupBy("cid").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.sum("flag").cast("bigint").alias("n_positive"),
    ).select(
        "cid", "n_reviews", "n_positive", (F.col("n_positive") / F.col("n_reviews")).cast("double").alias("positive_share")
    )


def dedupe_reviews(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """One row per review id; ids whose rows disagree in cid or text go to a quarantine.

    Exact repeats collapse in a group-by that pre-aggregates per task before its shuffle, so even a
    row copied across a third of the table ships once per task. Versions per id are counted by a
    second partial aggregation and joined back by id. Kept rows and quarantined rows are written in
    the same job to ``<output_dir>/status=kept`` and ``<output_dir>/status=quarantined``; the kept
    rows are returned.
    """
    output_dir = output_dir or f"{run_folder(spark, 'dedupe_reviews')}/reviews"
    distinct_rows = _reviews(spark, source_dir).select(*REVIEW_COLUMNS).distinct()
    versions = distinct_rows.groupBy("id_review").agg(F.count(F.lit(1)).alias("versions"))
    classified = distinct_rows.join(versions, "id_review").select(
        "cid",
        "review_str",
        "id_review",
        F.when(F.col("versions") == 1, F.lit("kept")).otherwise(F.lit("quarantined")).alias("status"),
    )
    classified.write.mode("overwrite").partitionBy("status").parquet(output_dir)
    return (
        spark.read.schema("cid bigint, review_str string, id_review bigint, status string").parquet(output_dir)
        .where(F.col("status") == "kept")
        .select(F.col("cid").cast("bigint"), "review_str", F.col("id_review").cast("bigint"))
    )


def stamp_reviews_run_time(spark: SparkSession, source_dir: str, run_time: _dt.datetime | None = None) -> DataFrame:
    """Every review with one run timestamp fixed before the job starts (the driver's clock if not given)."""
    run_time = run_time or _dt.datetime.now()
    return _reviews(spark, source_dir).withColumn("insert_date", F.lit(run_time).cast("timestamp"))


def stamp_reviews_current_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every review with the query's start time; Spark evaluates it once per query."""
    return _reviews(spark, source_dir).withColumn("insert_date", F.current_timestamp())


def approx_review_length_quantiles(
    spark: SparkSession, source_dir: str, quantiles=(0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Quartiles and the 99th percentile of review length in characters, rank error at most 1/accuracy.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so the cost is one scan with a
    tiny merge, whatever the number of reviews.
    """
    length = char_length("review_str")
    agg = _reviews(spark, source_dir, ["review_str"]).where(F.col("review_str").isNotNull()).agg(
        F.percentile_approx(length, list(quantiles), accuracy).alias("v"),
        F.count(F.lit(1)).alias("n_values"),
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("q"), F.col("v").alias("length"))
    return agg.select(F.explode(pairs).alias("p"), "n_values").select(
        F.col("p.q").cast("double").alias("q"), F.col("p.length").cast("bigint").alias("length"), "n_values"
    )


def keyword_flag_vs_labels(spark: SparkSession, source_dir: str, keyword: str = "good") -> DataFrame:
    """Agreement table of the keyword flag against each labelled review's latest human label.

    Only ids with a positive row leave the review scan (filter pushed down, then de-duplicated), and
    they are joined to the latest labels; an id without a positive row has flag 0.
    """
    labels = latest_labels(_labels(spark, source_dir))
    positive_ids = (
        _reviews(spark, source_dir, ["id_review", "review_str"])
        .where(contains_keyword("review_str", keyword))
        .select("id_review")
        .distinct()
        .withColumn("flag", F.lit(1))
    )
    joined = labels.join(positive_ids, "id_review", "left")
    return joined.groupBy(F.coalesce("flag", F.lit(0)).cast("int").alias("flag"), "label").agg(
        F.count(F.lit(1)).alias("n_reviews")
    )


def review_keyword_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word of the labelled reviews, scored as a keyword that marks positive reviews.

    An id counts once for each of its words, however many rows or repeats it has. ``precision`` is the positive part of the
    ids with the word, ``recall`` the part of all positive ids that have it.
    """
    labels = latest_labels(_labels(spark, source_dir)).select("id_review", (F.col("label") == 1).alias("positive"))
    all_positive = labels.where("positive").count()
    content = F.array_distinct(remove_stop_words(tokenize("review_str")))
    reviews = _reviews(spark, source_dir, ["review_str", "id_review"]).join(labels, "id_review")
    words = reviews.select("id_review", "positive", F.explode(content).alias("word")).where("word != ''").distinct()
    # Counts are summed in each task before the shuffle, so a word of nearly all reviews does not gather in one.
    counts = words.groupBy("word").agg(
        F.count_if("positive").cast("bigint").alias("n_positive"), F.count_if(~F.col("positive")).cast("bigint").alias("n_negative")
    )
    n, found = F.col("n_positive").cast("double"), F.col("n_positive") + F.col("n_negative")
    return counts.select(
        "word",
        "n_positive",
        "n_negative",
        (n / found).alias("precision"),
        (n / max(all_positive, 1)).alias("recall"),
        (2 * n / (found + all_positive)).alias("f1"),
    )


def reviews_csv_round_trip(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write reviews as header CSV to ``folder`` (replacing it) and read them back as text."""
    folder = folder or f"{run_folder(spark, 'reviews_csv_round_trip')}/reviews_csv"
    write_csv(_reviews(spark, source_dir), folder)
    return read_csv(spark, folder, schema="cid string, review_str string, id_review string")


# --- file-to-file jobs -------------------------------------------------------------------------


def classify_reviews_file(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    keyword: str = "good",
    run_time: _dt.datetime | None = None,
) -> DataFrame:
    """Flag reviews in a header CSV and replace ``output_path`` with header CSV of the flags.

    Columns: ``cid``, ``is_positive`` (1 when the raw text contains ``keyword``), ``review_id`` and
    ``insert_date`` (one run timestamp). Returns the written rows read back with their types.
    The flag is a built-in expression, so the whole job is one scan-project-write stage.
    """
    run_time = run_time or _dt.datetime.now()
    df = read_csv(spark, input_path)
    if "id_review" in df.columns:
        df = df.withColumnRenamed("id_review", "review_id")
    out = df.select(
        F.col("cid").cast("string").alias("cid"),
        keyword_flag("review_str", keyword).alias("is_positive"),
        F.col("review_id").cast("string").alias("review_id"),
        F.lit(run_time).cast("timestamp").alias("insert_date"),
    )
    write_csv(out, output_path)
    return read_csv(spark, output_path, schema="cid string, is_positive int, review_id string, insert_date timestamp")


def classify_reviews_typed_file(spark: SparkSession, input_path: str, output_path: str, keyword: str = "good") -> DataFrame:
    """Same flag over a CSV read with inferred types; ids come out as 64-bit integers, no stamp.

    Type inference costs one extra pass over the input; the ids are widened to bigint afterwards
    because inference picks int when every value happens to fit.
    """
    df = read_csv(spark, input_path, infer_types=True)
    if "id_review" in df.columns:
        df = df.withColumnRenamed("id_review", "review_id")
    out = df.select(
        F.col("cid").cast("bigint").alias("cid"),
        keyword_flag(F.col("review_str").cast("string"), keyword).alias("positive_review"),
        F.col("review_id").cast("bigint").alias("review_id"),
    )
    write_csv(out, output_path)
    return read_csv(spark, output_path, schema="cid bigint, positive_review int, review_id bigint")


def scan_reviews_infer_file(spark: SparkSession, input_path: str) -> DataFrame:
    """Read a review CSV with the types of both ids inferred from their values; the review text is kept as written.

    Numbers become 64-bit integers, as does a column without values; other ids stay text. Inference costs one
    extra pass over the input. It only decides the type: values are converted from the text, so long ids stay exact.
    """
    types, rows = read_csv(spark, input_path, infer_types=True).schema, read_csv(spark, input_path)

    def inferred(name: str) -> Column:
        number = isinstance(types[name].dataType, NumericType) or rows.where(F.col(name).isNotNull()).isEmpty()
        return F.col(name).cast("decimal(38,4)").cast("bigint").alias(name) if number else F.col(name)

    return rows.select(inferred("cid"), "review_str", inferred("id_review"))


# --- near duplicates ----------------------------------------------------------------------------


def review_near_duplicate_groups(
    spark: SparkSession, source_dir: str, similarity: tuple[int, int] = (4, 5), min_tokens: int = 5
) -> DataFrame:
    """Groups of reviews that are near copies, following chains of similar pairs.

    Each distinct (id, text) gets the set of its distinct non-empty tokens; sets under ``min_tokens``
    take no part. Two ids are linked when some pair of their sets has Jaccard similarity of at least
    ``similarity[0] / similarity[1]``; groups are the connected components of linked ids. Output: one
    row per id in a group of two or more, with the group's smallest id and its size.
    """
    from stagehand.operators.similarity import connected_components, distinct_sets, similar_pairs
    from stagehand.workspace import cut_lineage

    num, den = similarity
    texts = _reviews(spark, source_dir, ["id_review", "review_str"]).where(F.col("review_str").isNotNull()).distinct()
    token_sets = texts.select(
        "id_review", F.array_distinct(F.filter(tokenize("review_str"), lambda t: t != "")).alias("tokens")
    )
    sets, links = distinct_sets(token_sets, "id_review", "tokens", min_tokens)
    pairs = cut_lineage(similar_pairs(sets, num, den))
    # Only a set shared by two ids, or one in a similar pair, can join ids; other sets are dead ends.
    shared = links.groupBy("set").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("set")
    paired = pairs.select(F.col("set_a").alias("set")).unionByName(pairs.select(F.col("set_b").alias("set")))
    useful = links.join(shared.unionByName(paired).distinct(), "set", "left_semi")
    edges = useful.select(
        F.concat(F.lit("i:"), F.col("member").cast("string")).alias("src"),
        F.concat(F.lit("s:"), F.col("set").cast("string")).alias("dst"),
    ).unionByName(
        pairs.select(
            F.concat(F.lit("s:"), F.col("set_a").cast("string")).alias("src"),
            F.concat(F.lit("s:"), F.col("set_b").cast("string")).alias("dst"),
        )
    )
    labels = connected_components(edges)
    ids = labels.where(F.col("node").startswith("i:")).select(
        F.substring("node", 3, 40).cast("bigint").alias("id_review"), "label"
    )
    groups = ids.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"), F.min("id_review").alias("group_id"))
    return ids.join(groups.where(F.col("group_size") >= 2), "label").select("id_review", "group_id", "group_size")


# --- sentiment model ------------------------------------------------------------------------------


def review_documents(reviews: DataFrame) -> DataFrame:
    """(id_review, words): the distinct words over every non-blank text of each review id."""
    from stagehand.operators.classify import document_words

    texts = reviews.where(F.col("review_str").rlike(r"\S")).select("id_review", "review_str")
    return document_words(texts, "id_review", "review_str")


def train_review_sentiment(spark: SparkSession, source_dir: str, model_path: str | None = None, folds: int = 5):
    """Train the sentiment classifier on latest human labels; score every review id out of fold.

    Returns the :class:`stagehand.operators.classify.Scored` result; the model trained on all labels
    is written to ``model_path``. Ids without any non-blank text get the share of positive labels. Where the
    labels to learn from are all equal, that share is the score; without labels it is 0.5 and no model is written.
    """
    from stagehand.operators.classify import score_out_of_fold

    reviews = _reviews(spark, source_dir, ["id_review", "review_str"])
    labels = latest_labels(_labels(spark, source_dir))
    scored = score_out_of_fold(review_documents(reviews), labels, "id_review", folds)
    model_path = model_path or f"{run_folder(spark, 'review_sentiment_model')}/model"
    if scored.model:
        scored.model.write().overwrite().save(model_path)
    report = spark.createDataFrame(
        [(scored.accuracy, scored.n_labelled, folds)], "out_of_fold_accuracy double, labelled_ids bigint, folds int"
    )
    report.coalesce(1).write.mode("overwrite").json(f"{model_path}_report")
    _log.info("sentiment model at %s: out-of-fold accuracy %s over %d labelled ids", model_path, scored.accuracy, scored.n_labelled)
    prior = labels.agg(F.avg(F.col("label").cast("double")).alias("prior")).first()["prior"]
    prior = 0.5 if prior is None else prior
    all_ids = reviews.select("id_review").distinct()
    result = all_ids.join(scored.scores, "id_review", "left").select(
        "id_review",
        F.coalesce("p_positive", F.lit(prior)).cast("double").alias("p_positive"),
        F.coalesce("predicted", F.lit(1 if prior >= 0.5 else 0)).cast("int").alias("predicted"),
    )
    return result, scored


def review_sentiment_model(spark: SparkSession, source_dir: str, model_path: str | None = None) -> DataFrame:
    """Sentiment score and prediction per review id (labelled ids scored out of fold)."""
    result, _ = train_review_sentiment(spark, source_dir, model_path)
    return result
