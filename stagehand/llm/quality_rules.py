"""Rule-based quality filtering with thresholds learned from the data.

Fixed cut-offs that suit one language or site are wrong for the next. Each text gets a few ratios; the
values of every language and source go into mergeable quantile sketches, and a text is dropped
when a ratio lies far outside what its own language and source usually show. Two fixed base rules (too few
words, too much repetition) apply everywhere.

All steps are built-in functions. One pass computes the ratios, the sketches take partial results from every task,
and the thresholds, one row for each language and source, are joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagehand.llm.store import stored

WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# A ratio is too high above upper quartile + FENCE * max(interquartile range, its least spread).
FENCE = 4.0
LEAST_SPREAD = {"symbols": 0.02, "dup_lines": 0.1, "word_length": 1.0}
_SPACE = "[\\x20\\x09-\\x0D]+"


def _with_windows(split: DataFrame) -> DataFrame:
    """Add ``windows``, a hash of each window of eight ``words``, built by pairing: two words, four, eight.

    Each step is a projection of its own, so that what it uses twice is computed once.
    """
    hashed = split.withColumn("windows", F.col("words"))
    for step in (1, 2, 4):
        later = F.slice("windows", step + 1, F.size("words"))
        hashed = hashed.withColumn("windows", F.zip_with("windows", later, lambda a, b: F.xxhash64(a, b)))
    return hashed.withColumn("windows", F.slice("windows", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))))


def _covered_words(ordered: Column) -> Column:
    """Words inside windows that occur twice or more; ``ordered`` has (hash, place) of all, sorted."""
    same = lambda a, b: F.coalesce(F.get(ordered, a)["h"] == F.get(ordered, b)["h"], F.lit(False))
    repeated = F.filter(ordered, lambda _, i: same(i, i - 1) | same(i, i + 1))
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["p"])),
        zero,
        lambda s, p: F.struct((s["n"] + p + WINDOW - F.greatest(s["end"], p)).alias("n"), (p + WINDOW).alias("end")),
        lambda s: s["n"],
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every text; a NULL text has no words.

    Words are runs of anything but ASCII white space. ``word_chars``: characters in words.
    ``n_symbols``: markup and symbol characters. ``n_dup_lines``: lines with a word that repeat an
    earlier line. ``n_repeat_words``: words in eight-word windows that the text holds twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, _SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    split = docs.select("doc_id", "lang", "source", text.alias("text"), words.alias("words"), lines.alias("lines"))
    windows = _with_windows(split)
    # Few texts repeat a window; only those are put in order.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("p")))
    ordered = windows.withColumn("ordered", F.when(repeats, F.sort_array(placed)))
    return ordered.select(
        "doc_id",
        "lang",
        "source",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", "[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(_covered_words(F.col("ordered")), F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def _ratios() -> dict[str, Column]:
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {
        "symbols": per("n_symbols", "word_chars"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "word_length": per("word_chars", "n_words"),
    }


def thresholds(measures: DataFrame) -> DataFrame:
    """The highest ordinary value of each ratio by ``lang`` and ``source``, from quantile sketches."""
    usable = measures.where(~F.col("base_failed")).select("lang", "source", *[r.alias(n) for n, r in _ratios().items()])
    sketches = usable.groupBy("lang", "source").agg(*[F.kll_sketch_agg_double(n).alias(n) for n in LEAST_SPREAD])

    def limit(name: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(name), F.lit(q)) for q in (0.25, 0.75))
        return (high + FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD[name]))).alias(f"max_{name}")

    return sketches.select("lang", "source", *[limit(n) for n in LEAST_SPREAD])


def filter_by_rules(docs: DataFrame) -> DataFrame:
    """One row per document: the counts of ``text_measures``, ``base_failed`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; NULLs in the last two form groups of their own.
    Repeated rows each get a row.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measures = stored(text_measures(docs).withColumn("base_failed", failed), "quality_rules")
    limits = thresholds(measures).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    within = F.lit(True)
    for name, ratio in _ratios().items():
        within &= ratio <= F.coalesce(f"max_{name}", F.lit(float("inf")))
    here = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    judged = measures.join(limits, here, "left").withColumn("kept", ~F.col("base_failed") & within)
    return judged.drop("of_lang", "of_source", *[f"max_{n}" for n in LEAST_SPREAD])
