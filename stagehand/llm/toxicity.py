"""Toxicity scores from a linear classifier over character n-grams.

An n-gram that is more common in toxic texts than in others gets a high log-count ratio, as in
naive Bayes. The classifier is a logistic regression whose features, the presence of an n-gram in a text, are
scaled by these ratios, so that strong evidence needs little weight and chance occurrences stay weak. Character n-grams
also catch inflected and misspelled words.

The classifier is small: it learns from about ``SAMPLE_TEXTS`` labelled texts and uses the ``FEATURES`` n-grams whose ratios are
the most certain. Scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagehand.llm.store import stored

SIZES = (3, 4, 5, 6)
SAMPLE_TEXTS = 10_000
FEATURES = 4_000
_BITS = 20
_BATCH_CHARS = 4_000_000


@dataclass(frozen=True)
class Toxicity:
    """``grams``: sorted hashes of the n-grams used; ``weights``: of their presence; ``bias``: of every text."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def _hashed(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(number of the text, hash) of all n-grams of one size, for each size."""
    lower = [f" {' '.join(t.lower().split())} " for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(t) for t in lower])
    rolled = codes.copy()
    for size in range(2, max(SIZES) + 1):
        if len(codes) < size:
            return
        rolled = rolled[:-1] * np.uint32(0x01000193) + codes[size - 1 :]
        if size in SIZES:
            mixed = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(size)
            whole = owner[: len(rolled)] == owner[size - 1 :]
            yield owner[: len(rolled)][whole], (mixed >> np.uint32(32 - _BITS))[whole]


def _chunks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Texts in runs of bounded size, each with the number of its first."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size > _BATCH_CHARS:
            yield begin, texts[begin : k + 1]
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]


def _present(texts: list[str], grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the text, place in ``grams``) of every listed n-gram that a text holds, once each."""
    place = np.full(1 << _BITS, -1, np.int32)
    place[grams] = np.arange(len(grams))
    found = [np.zeros(0, np.int64)]
    for begin, chunk in _chunks(texts):
        for owner, hashes in _hashed(chunk):
            at = place[hashes]
            hit = at >= 0
            found.append(np.unique((owner[hit].astype(np.int64) + begin) * len(grams) + at[hit]))
    both = np.unique(np.concatenate(found))
    return both // max(1, len(grams)), both % max(1, len(grams))


def _gram_counts(sample: DataFrame) -> DataFrame:
    """In how many texts of each class an n-gram occurs."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((2, 1 << _BITS), np.int32)
        for batch in batches:
            label = batch["label"].to_numpy()
            for begin, chunk in _chunks(batch["text"].tolist()):
                for owner, hashes in _hashed(chunk):
                    both = np.unique((owner.astype(np.int64) << _BITS) | hashes)
                    of, gram = label[(both >> _BITS) + begin], both & ((1 << _BITS) - 1)
                    for k in (0, 1):
                        totals[k] += np.bincount(gram[of == k], minlength=1 << _BITS).astype(np.int32)
        used = np.flatnonzero(totals.any(axis=0))
        for part in np.array_split(used, -(-len(used) // 100_000)) if len(used) else ():
            yield pd.DataFrame({"gram": part, "clean": totals[0][part], "toxic": totals[1][part]})

    return sample.mapInPandas(count, "gram long, clean long, toxic long").groupBy("gram").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _fit(held: list[bytes], labels: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a ridge logistic regression by accelerated descent; ``held`` has a bit for each n-gram of a text."""
    features = np.empty((len(held), len(scale)), np.float32)
    for row, bits in zip(features, held, strict=True):
        np.multiply(np.unpackbits(np.frombuffer(bits, np.uint8), count=len(scale)), scale, out=row, casting="same_kind")
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    weights, bias = np.zeros(len(scale), np.float32), float(np.log(share / (1 - share)))
    ahead, ahead_bias = weights, bias
    step = np.float32(40 / (np.einsum("ij,ij->i", features, features).max(initial=0) + 1))
    for k in range(400):
        p = 1 / (1 + np.exp(-np.clip(features @ ahead + np.float32(ahead_bias), -50, 50)))
        error = ((p - labels) / len(labels)).astype(np.float32)
        new = ahead - step * (error @ features + np.float32(1e-5) * ahead)
        new_bias = ahead_bias - float(step * error.sum())
        onward = k / (k + 3)
        ahead, ahead_bias = new + np.float32(onward) * (new - weights), new_bias + onward * (new_bias - bias)
        weights, bias = new, new_bias
    return weights.astype(float), bias


def train(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> Toxicity:
    """Fit a classifier on texts that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    At most about ``sample_texts`` labelled texts are used, chosen by a hash of their id. Without
    labels of both kinds every text gets the same score.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    share = min(1.0, sample_texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int"))
    # The sample is small; few tasks make few partial counts.
    sample = stored(labelled.repartition(8), "toxicity_sample")
    by_label = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    if len(by_label) < 2:
        share = (by_label.get(1, 0) + 1) / (sum(by_label.values()) + 2)
        return Toxicity(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    toxic, clean = (F.col(c) + 1.0 for c in ("toxic", "clean"))
    ratio = F.log(toxic / (by_label[1] + 2.0)) - F.log(clean / (by_label[0] + 2.0))
    # The ratio in units of its own uncertainty; the strongest features are kept.
    certainty = F.abs(ratio) / F.sqrt(1 / toxic + 1 / clean)
    best = _gram_counts(sample).select("gram", ratio.alias("ratio"), certainty.alias("certainty")).orderBy(F.desc("certainty"), "gram").limit(FEATURES)
    table = best.toPandas().sort_values("gram")
    grams, scale = table["gram"].to_numpy(), table["ratio"].to_numpy()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, columns = _present(batch["text"].tolist(), grams)
            held = np.zeros((len(batch), len(grams)), bool)
            held[rows, columns] = True
            yield pd.DataFrame({"label": batch["label"], "held": [bits.tobytes() for bits in np.packbits(held, axis=1)]})

    made = sample.mapInPandas(features, "label int, held binary").toPandas()
    weights, bias = _fit(made["held"].tolist(), made["label"].to_numpy(), scale.astype(np.float32))
    return Toxicity(grams, weights * scale, bias)


def score(docs: DataFrame, model: Toxicity) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) for every row; a NULL text counts as empty."""

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, columns = _present(batch["text"].tolist(), model.grams)
            total = model.bias + (np.bincount(rows, model.weights[columns], len(batch)) if len(rows) else np.zeros(len(batch)))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(total, -50, 50)))})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInPandas(scored, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
