"""Text classification with Spark ML, scored out of fold.

Features are the words present in the text, hashed into a fixed-width 0/1 vector (no vocabulary to
collect on the driver), fed to an L2-regularised logistic regression. On the review labels this beat
term counts, IDF weighting and added word pairs on held-out accuracy.
Labelled rows are split into ``folds`` by a hash of their id; each fold is scored by a model trained
on the other folds, so no labelled row is ever scored by a model that saw its label. Unlabelled rows
are scored by a model trained on every labelled row. Everything runs as Spark ML stages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.store import stored

# Words are runs of letters, digits and apostrophes; everything else separates them.
WORD_SPLIT = r"[^\p{L}\p{N}']+"


def words_of(text) -> F.Column:
    """Lower-cased words of a text (runs of letters, digits and apostrophes), empty strings dropped."""
    col = F.col(text) if isinstance(text, str) else text
    return F.filter(F.split(F.lower(col), WORD_SPLIT), lambda w: F.length(w) > 0)


def document_words(texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, words): the distinct words over all texts of each id.

    The words of an id with one text stay in their row. Those of other ids are exploded and de-duplicated before they are
    gathered, so what one id collects is bounded by the vocabulary, however many texts or copies the id has.
    """
    several = texts.groupBy(F.col(id_col).alias("_id")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_id")
    same = F.col(id_col).eqNullSafe(F.col("_id"))
    single = texts.join(several, same, "left_anti").select(id_col, F.array_sort(F.array_distinct(words_of(text_col))).alias("words"))
    pairs = texts.join(several, same, "left_semi").select(id_col, F.explode(words_of(text_col)).alias("word")).distinct()
    gathered = pairs.groupBy(id_col).agg(F.array_sort(F.collect_list("word")).alias("words"))
    return single.where(F.size("words") > 0).unionByName(gathered)


def text_pipeline(num_features: int = 1 << 16, reg: float = 0.1, max_iter: int = 50) -> Pipeline:
    """``words`` (distinct words of a document) and ``label`` -> ``probability`` of label 1."""
    return Pipeline(
        stages=[
            HashingTF(inputCol="words", outputCol="features", numFeatures=num_features, binary=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter, tol=1e-4),
        ]
    )


@dataclass
class Scored:
    scores: DataFrame  # id, p_positive, predicted
    accuracy: float | None  # out-of-fold accuracy over labelled rows with text
    n_labelled: int
    model: PipelineModel | None  # None without rows of both labels


def _fit_and_score(train: DataFrame, by_label: dict[float, int], held: DataFrame) -> tuple[DataFrame, PipelineModel | None]:
    """``held`` with ``p_positive``. If ``train`` lacks a label, that is its share of label 1, or 0.5 without rows."""
    if len(by_label) < 2:
        share = by_label.get(1.0, 0) / sum(by_label.values()) if by_label else 0.5
        return held.withColumn("p_positive", F.lit(float(share))), None
    model = text_pipeline().fit(train)
    return model.transform(held).withColumn("p_positive", vector_to_array(F.col("probability")).getItem(1)), model


def score_out_of_fold(docs: DataFrame, labels: DataFrame, id_col: str, folds: int = 5) -> Scored:
    """Score every row of ``docs`` (id, words); labelled rows out of fold.

    ``labels`` has (id, label). Returns scores with ``p_positive`` and ``predicted`` (p >= 0.5).
    """
    # Stored, as each fold reads them, and the scores do once more when they are used.
    docs = stored(docs, "document_words")
    fold = F.pmod(F.xxhash64(F.col(id_col)), F.lit(folds))
    labelled = docs.join(labels, id_col).withColumn("fold", fold).withColumn("label", F.col("label").cast("double"))
    labelled = stored(labelled, "labelled_words")
    counts = labelled.groupBy("fold", "label").count().collect()
    parts = []

    def by_label(left_out: int | None) -> dict[float, int]:
        totals: dict[float, int] = {}
        for row in counts:
            if row["fold"] != left_out:
                totals[row["label"]] = totals.get(row["label"], 0) + row["count"]
        return totals

    for k in range(folds):
        held, _ = _fit_and_score(labelled.where(F.col("fold") != k), by_label(k), labelled.where(F.col("fold") == k))
        parts.append(held.select(id_col, "p_positive", "label"))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    rest, full = _fit_and_score(labelled, by_label(None), docs.join(labels, id_col, "left_anti"))
    rest = rest.select(id_col, "p_positive", F.lit(None).cast("double").alias("label"))
    scored = oof.unionByName(rest).withColumn("predicted", (F.col("p_positive") >= 0.5).cast("int"))
    acc_row = scored.where(F.col("label").isNotNull()).agg(
        F.avg((F.col("predicted") == F.col("label").cast("int")).cast("double")).alias("acc")
    ).first()
    return Scored(scored.select(id_col, "p_positive", "predicted"), acc_row["acc"], sum(row["count"] for row in counts), full)
