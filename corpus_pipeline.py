"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote: junk goes, one document of each group of near duplicates
stays, documents with benchmark text go, personal data gets pseudonyms, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import queries
from stagehand.llm.decontamination import find_benchmark_text
from stagehand.llm.language_model import classify_quality
from stagehand.llm.near_duplicates import near_duplicates
from stagehand.llm.pseudonyms import pseudonymize
from stagehand.llm.store import held, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for the ids in ``dropped``; rows without an id stay."""
    ids = stored(dropped.select("doc_id").distinct(), "dropped_ids")
    return docs.join(held(ids), "doc_id", "left_anti").select(docs.columns)


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a language model of trusted text finds unlikely."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _without(docs, classify_quality(docs, labels).where("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where("doc_id != component_id"))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by pseudonyms and count characters anew."""
    replaced = pseudonymize(docs, queries.PSEUDONYM_KEY)
    return replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return queries.pack_texts(docs)


STAGES = [
    ("quality classifier", drop_junk),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, writing each stage's result before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
