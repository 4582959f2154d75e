"""Quality scores from a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of UTF-8 text. It needs no word lists,
works for every language, and gives junk (symbol noise, shouting, broken markup) a high
perplexity. A document is kept while its perplexity is not far above what is usual for trusted text in its language.

A model of a few million n-grams goes to every executor, and documents are scored where they are read. Larger
models are never gathered in one place: documents are handled in blocks of a few megabytes, and a block asks for the
probabilities of its distinct n-grams only. These requests are joined with the counts, level by level, and the answers
meet the block's text in the task that scores it. Both ways give the same scores.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.store import held, stored

ORDER = 5
# Larger blocks ask for fewer n-grams in all, as each asks once for what its texts share.
BLOCK_BYTES = 16_000_000
COUNTED_BYTES = 4_000_000
PART_BYTES = 1_000_000
# N-grams of all levels, at 16 bytes each, that every Python worker can hold.
MOST_GRAMS = 5_000_000
# A text is drawn towards its language's usual score as if this many bytes of usual text followed it.
PRIOR_BYTES = 200
# Highest ordinary score: upper quartile + FENCE * (interquartile range, at least LEAST_SPREAD).
FENCE, LEAST_SPREAD = 4.0, 0.05
MOST_LANGUAGES = 10_000
_PAD = b"\n" * (ORDER - 1)
_NO_ID = np.iinfo(np.int64).min


def _grams(data: bytes) -> np.ndarray:
    """The n-gram that ends at each byte from the ``ORDER``-th on, as a number of ``ORDER`` bytes."""
    codes = np.frombuffer(data, np.uint8)
    n = len(codes) - ORDER + 1
    grams = np.zeros(max(0, n), np.int64)
    for k in range(ORDER):
        grams <<= 8
        grams |= codes[k : k + n]
    return grams


def _distinct(data: bytes) -> np.ndarray:
    """The sorted distinct n-grams of ``data``, found a part at a time, as all of them take many times its memory."""
    parts = [np.unique(_grams(data[at : at + PART_BYTES + ORDER - 1])) for at in range(0, len(data), PART_BYTES)]
    return np.unique(np.concatenate(parts))


def _text_bits(cost: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Bits of each of the padded texts, of ``sizes`` bytes, whose n-grams cost ``cost`` bits."""
    total, ends = np.concatenate([[0.0], np.cumsum(cost)]), np.cumsum(sizes)
    return total[ends - len(_PAD)] - total[ends - sizes]


def _blocks(batches: Iterator[pd.DataFrame], most: int = BLOCK_BYTES) -> Iterator[tuple[int, list, list, list[bytes]]]:
    """(block, document ids, languages, padded texts), each of about ``most`` bytes."""
    block, ids, langs, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0
    for batch in batches:
        for doc_id, lang, text in zip(batch["doc_id"], batch["lang"], batch["text"], strict=True):
            ids.append(doc_id)
            langs.append(lang)
            texts.append(_PAD + text.encode("utf-8", "replace"))
            size += len(texts[-1])
            if size >= most:
                yield block, ids, langs, texts
                block, ids, langs, texts, size = block + 1, [], [], [], 0
    if ids:
        yield block, ids, langs, texts


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(_NO_ID))).alias("doc_id"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")
    )


def count_grams(docs: DataFrame) -> DataFrame:
    """``level``, ``gram`` and ``n``: how often each n-gram occurs in ``docs``; below the top level, after how many bytes."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, _, texts in _blocks(batches, COUNTED_BYTES):
            grams, n = np.unique(np.concatenate([_grams(t) for t in texts]), return_counts=True)
            yield pd.DataFrame({"gram": grams, "n": n})

    level = _texts(docs).mapInPandas(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    top = stored(level.select(F.lit(ORDER).alias("level"), "gram", "n"), "gram_counts")
    levels, below = [top], top
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        below = below.groupBy(suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n")).select(F.lit(size).alias("level"), "gram", "n")
        levels.append(below)
    counts = levels[0]
    for level in levels[1:]:
        counts = counts.unionByName(level)
    return stored(counts, "gram_levels")


def _discounts(counts: DataFrame) -> dict[int, list[float]]:
    """Modified Kneser-Ney discounts of counts 1, 2 and 3 or more, for each level."""
    rows = counts.where("n <= 4").groupBy("level", "n").count().collect()
    seen = {(r["level"], r["n"]): r["count"] for r in rows}
    out = {}
    for level in range(1, ORDER + 1):
        n = [0, *(seen.get((level, k), 0) for k in range(1, 5))]
        y = n[1] / max(1, n[1] + 2 * n[2])
        out[level] = [min(k, max(0.1 * k, k - (k + 1) * y * n[k + 1] / n[k])) if n[k] else 0.5 for k in (1, 2, 3)]
    return out


def probabilities(wanted: DataFrame, counts: DataFrame) -> DataFrame:
    """``gram`` and ``p``, the chance of its last byte after the others, for each distinct ``gram`` in ``wanted``."""
    # The n-grams of each level are the endings of those above it, of which there are ever fewer.
    asked_at = {ORDER: stored(wanted.select("gram").distinct(), "asked_grams")}
    for size in range(ORDER - 1, 0, -1):
        ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        asked_at[size] = stored(asked_at[size + 1].select(ending.alias("gram")).distinct(), "asked_grams")
    lower = None
    for level, (one, two, more) in sorted(_discounts(counts).items()):
        here = counts.where(F.col("level") == level).select("gram", "n")
        discount = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context: Column = F.shiftright("gram", 8)
        contexts = here.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(discount).alias("left"))
        asked = asked_at[level].withColumn("context", context).join(here.withColumn("own", F.col("n") - discount).drop("n"), "gram", "left").join(contexts, "context", "left")
        if lower is None:
            rest = F.lit(1 / 256)
        else:
            asked = asked.withColumn("shorter", F.col("gram").bitwiseAND(F.lit((1 << 8 * (level - 1)) - 1)))
            asked = asked.join(lower.select(F.col("gram").alias("shorter"), F.col("p").alias("rest")), "shorter")
            rest = F.col("rest")
        p = F.when(F.col("total").isNull(), rest).otherwise((F.coalesce("own", F.lit(0.0)) + F.col("left") * rest) / F.col("total"))
        lower = asked.select("gram", p.alias("p"))
    return lower


def gathered(counts: DataFrame) -> list[tuple[np.ndarray, ...]]:
    """For each level its n-grams, their chances, the contexts, and the share that each context leaves to shorter ones."""
    level_of, grams, ns = (counts.select("level", "gram", "n").toArrow()[c].to_numpy() for c in ("level", "gram", "n"))
    model: list[tuple[np.ndarray, ...]] = []
    for level, discounts in sorted(_discounts(counts).items()):
        here = np.flatnonzero(level_of == level)
        if not len(here):
            break
        here = here[np.argsort(grams[here])]
        known, n = grams[here], ns[here]
        discount = np.array(discounts)[np.minimum(n, 3) - 1]
        contexts, first, size = np.unique(known >> 8, return_index=True, return_counts=True)
        total = np.add.reduceat(n, first)
        left = np.add.reduceat(discount, first) / total
        p = (n - discount) / np.repeat(total, size) + np.repeat(left, size) * chances(model, known)
        model.append((known, p, contexts, left))
    return model


def chances(model: list[tuple[np.ndarray, ...]], grams: np.ndarray) -> np.ndarray:
    """The chance of the last byte of each of ``grams`` after the others, by the levels in ``model``."""
    if not model:
        return np.full(len(grams), 1 / 256)
    known, p, contexts, left = model[-1]
    grams = grams & ((1 << 8 * len(model)) - 1)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    found, new = p[at], np.flatnonzero(known[at] != grams)
    if len(new):
        context = grams[new] >> 8
        at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
        found[new] = np.where(contexts[at] == context, left[at], 1.0) * chances(model[:-1], grams[new])
    return found


def score_texts(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_bytes`` and ``bits`` (all bytes of the text together) for every row."""
    if counts.count() > MOST_GRAMS:
        return score_by_requests(docs, counts)
    model = docs.sparkSession.sparkContext.broadcast(gathered(counts))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, ids, langs, texts in _blocks(batches, PART_BYTES):
            sizes = np.array([len(t) for t in texts])
            grams, at = np.unique(_grams(b"".join(texts)), return_inverse=True)
            bits = _text_bits(-np.log2(chances(model.value, grams))[at], sizes)
            yield pd.DataFrame({"doc_id": ids, "lang": langs, "n_bytes": sizes - len(_PAD), "bits": bits})

    return _texts(docs).mapInPandas(score, "doc_id long, lang string, n_bytes long, bits double")


def score_by_requests(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """The scores of :func:`score_texts` by a model of any size.

    ``docs`` is read twice and must come in the same partitions each time, as stored tables do.
    """
    docs = _texts(docs)

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, _, _, texts in _blocks(batches):
            yield pd.DataFrame({"block": block, "gram": _distinct(b"".join(texts))})

    def wrap(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block, ids, langs, texts in _blocks(batches):
            sizes, data = [len(t) for t in texts], zlib.compress(b"".join(texts), 1)
            yield pd.DataFrame({"block": [block], "ids": [ids], "langs": [langs], "sizes": [sizes], "data": [data]})

    def score(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        answers = answers.sort_values("gram")
        known, cost = answers["gram"].to_numpy(), -np.log2(answers["p"].to_numpy())
        row = texts.iloc[0]
        data, sizes = zlib.decompress(row["data"]), np.asarray(row["sizes"], np.int64)
        ends = np.cumsum(sizes)
        bits = np.zeros(len(sizes))
        # The texts' n-grams take many times their memory, so a few texts are scored at a time.
        for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(ends // PART_BYTES)) + 1):
            start = ends[part[0]] - sizes[part[0]]
            grams = _grams(data[start : ends[part[-1]]])
            at = np.searchsorted(known, grams)
            if len(grams) and (at.max() >= len(known) or (known[at] != grams).any()):
                raise RuntimeError("the documents came in other partitions when they were read again; store them first")
            bits[part] = _text_bits(cost[at], sizes[part])
        return pd.DataFrame({"doc_id": row["ids"], "lang": row["langs"], "n_bytes": sizes - len(_PAD), "bits": bits})

    asked = stored(docs.mapInPandas(ask, "block long, gram long"), "gram_requests")
    answers = asked.join(probabilities(asked, counts), "gram")
    wrapped = docs.mapInPandas(wrap, "block long, ids array<long>, langs array<string>, sizes array<int>, data binary")
    return wrapped.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, "doc_id long, lang string, n_bytes long, bits double")


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``perplexity`` (per byte), ``highest`` and ``kept`` for every row of ``docs``.

    ``labels`` (``doc_id``, ``quality``) marks trusted texts with 1; all of them train the model. ``highest`` is the
    language's limit, or that of all trusted text where a language has none. NULL and empty texts have nothing
    against them and are kept, and so is everything if no text is trusted.
    """
    trusted = held(stored(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct(), "trusted_ids"))
    counts = count_grams(docs.join(trusted, "doc_id", "left_semi"))
    scores = stored(score_texts(docs, counts), "quality_scores").withColumn("rate", F.col("bits") / F.greatest("n_bytes", F.lit(1)))
    known = scores.where("n_bytes > 0").join(trusted, "doc_id", "left_semi")

    def limits(rows: DataFrame) -> DataFrame:
        low, mid, high = (F.percentile_approx("rate", q, 1000) for q in (0.25, 0.5, 0.75))
        return rows.agg(mid.alias("usual"), (high + FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD))).alias("highest"))

    overall = limits(known).first()
    own = stored(limits(known.groupBy("lang")), "language_limits")
    # A row for each language; a wrong column with a value for each document would not fit into every task's memory.
    judged = scores.join(F.broadcast(own) if own.count() <= MOST_LANGUAGES else own, "lang", "left")
    usual, highest = (F.coalesce(c, F.lit(overall[c]).cast("double")) for c in ("usual", "highest"))
    drawn = (F.col("bits") + PRIOR_BYTES * usual) / (F.col("n_bytes") + PRIOR_BYTES)
    return judged.select(
        F.nullif("doc_id", F.lit(int(_NO_ID))).alias("doc_id"),
        F.pow(F.lit(2.0), "rate").alias("perplexity"),
        F.pow(F.lit(2.0), highest).alias("highest"),
        F.coalesce(drawn <= highest, F.lit(True)).alias("kept"),
    )
