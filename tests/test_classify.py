"""The sentiment classifier: out-of-fold scores, priors for blank texts, held-out accuracy."""

import datetime as dt
import os
import random
import uuid

import pytest

from stagehand.operators.classify import document_words, score_out_of_fold
from stagehand.plans.reviews import train_review_sentiment

# Invented reviews: positive and negative words with noise, made up for the test.
POS = ["great", "wonderful", "charming", "superb", "fresh"]
NEG = ["awful", "boring", "dull", "tedious", "bland"]
FILL = ["film", "plot", "actor", "scene", "music", "the", "a", "was"]


def build(spark, scratch, n=600, seed=7):
    rng = random.Random(seed)
    reviews, labels = [], []
    for i in range(n):
        y = rng.random() < 0.5
        words = [rng.choice(POS if y else NEG) for _ in range(3)] + [rng.choice(FILL) for _ in range(8)]
        rng.shuffle(words)
        reviews.append((1, " ".join(words), i))
        if i % 2 == 0:
            labels.append((i, int(y) if rng.random() > 0.05 else int(not y), dt.datetime(2023, 1, 1)))
    reviews += [(1, "   ", n), (1, None, n + 1)]
    labels += [(n, 1, dt.datetime(2023, 1, 1))]
    path = os.path.join(scratch, uuid.uuid4().hex)
    spark.createDataFrame(reviews, "cid bigint, review_str string, id_review bigint").write.parquet(f"{path}/movie_review.parquet")
    spark.createDataFrame(labels, "id_review bigint, label int, labeled_at timestamp_ntz").write.parquet(f"{path}/review_labels.parquet")
    return path, {i: y for i, y, _ in labels}


def test_scores_every_id_out_of_fold(spark, scratch):
    path, labels = build(spark, scratch)
    result, scored = train_review_sentiment(spark, path, model_path=os.path.join(scratch, "model"))
    rows = {r.id_review: r for r in result.collect()}
    assert len(rows) == 602
    assert all(0.0 <= r.p_positive <= 1.0 and r.predicted == int(r.p_positive >= 0.5) for r in rows.values())
    prior = sum(labels.values()) / len(labels)
    assert abs(rows[600].p_positive - prior) < 1e-9 and abs(rows[601].p_positive - prior) < 1e-9
    assert scored.accuracy is not None and scored.accuracy >= 0.8
    assert os.path.isdir(os.path.join(scratch, "model"))
    again, _ = train_review_sentiment(spark, path, model_path=os.path.join(scratch, "model2"))
    assert {r.id_review: r.predicted for r in again.collect()} == {i: r.predicted for i, r in rows.items()}


@pytest.mark.parametrize("labels, expected", [([], [0.5, 0.5, 0.5]), ([(1, 1)], [0.5, 1.0, 1.0]), ([(1, 0), (2, 0)], [0.0, 0.0, 0.0])])
def test_few_or_equal_labels(spark, labels, expected):
    docs = spark.createDataFrame([(1, ["a"]), (2, ["b"]), (3, ["c"])], "id long, words array<string>")
    scored = score_out_of_fold(docs, spark.createDataFrame(labels, "id long, label int"), "id")
    assert [r.p_positive for r in scored.scores.orderBy("id").collect()] == expected
    assert scored.model is None and scored.n_labelled == len(labels)


def test_scores_read_stored_words(spark):
    texts = spark.createDataFrame([(1, "Good good film"), (2, "a dull plot"), (2, "dull music"), (3, "..."), (4, "good")], "id int, text string")
    words = document_words(texts, "id", "text")
    assert {r.id: r.words for r in words.collect()} == {1: ["film", "good"], 2: ["a", "dull", "music", "plot"], 4: ["good"]}
    labels = spark.createDataFrame([(1, 1), (2, 0)], "id int, label int")
    assert "Generate" not in score_out_of_fold(words, labels, "id", 2).scores._jdf.queryExecution().optimizedPlan().toString()
