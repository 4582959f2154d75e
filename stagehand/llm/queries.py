"""The operators of this package applied to a folder of tables, each over its whole table.

The folder holds ``documents``, ``pages``, ``labels`` and ``benchmark`` as ``<table>.parquet``. Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagehand.llm import (
    decontamination,
    language_model,
    line_runs,
    main_text,
    near_duplicates,
    packing,
    pseudonyms,
    quality_rules,
    secrets,
    token_alignment,
    token_files,
    toxicity,
)
from stagehand.llm.store import stored
from stagehand.workspace import run_folder

SEQUENCE_TOKENS = 2048
#: Sets the pseudonyms of these queries; a real release uses a secret of its own.
PSEUDONYM_KEY = "stagehand"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(_table(spark, folder, "pages"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether it is kept."""
    return language_model.classify_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by keyed pseudonyms."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, PSEUDONYM_KEY)


def documents_by_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether base rules and learned thresholds keep it."""
    judged = quality_rules.filter_by_rules(_table(spark, folder, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents; one in five, by a hash of the id, is held out of training."""
    docs = _table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents as compact files and digests what the files hold."""
    docs = _table(spark, folder, "documents")
    written, files = token_files.write_token_files(docs, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_token_files(written, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials and keys found in every document, by place."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    known = F.filter("spans", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.KNOWN],
        F.sha2(secrets.written(known), 256).alias("base_sha256"),
        secrets.written(F.col("spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontamination.find_benchmark_text(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in packed training sequences."""
    return pack_texts(_table(spark, folder, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """``docs`` tokenized, cut and packed; pieces are described by a checksum of their ids."""
    pieces = packing.token_pieces(docs, _tokenizer("word_bpe_49k.json"), end_id=0, room=SEQUENCE_TOKENS)
    digests = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token_pieces")
    return packing.pack(digests, SEQUENCE_TOKENS)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that documents with smaller ids hold, as counts and a digest of the text."""
    kept = line_runs.drop_repeated_lines(_table(spark, folder, "documents"), f"{run_folder(spark, 'line_runs')}/runs")
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual the pairs of tokens are."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    paths = _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(_table(spark, folder, "documents"), *paths, keep=digest)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
