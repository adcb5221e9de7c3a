"""The operators of this package, applied to the whole ``documents`` table.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds ``documents.parquet``
(doc_id, text, lang, source) and, where named, ``labels.parquet`` or ``benchmark.parquet``. Tokenizer files are
read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    byte_pairs,
    decontamination,
    disclosure,
    jaccard_join,
    language_id,
    piece_model,
    quality_model,
    quality_rules,
    secret_scan,
    spans,
    token_store,
)
from ledgerlake.session import new_work_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """Fixed number from 0 to ``folds`` - 1 for every document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 on four-word shingles."""
    return jaccard_join.link_documents(
        _table(spark, tables_dir, "documents"), jaccard_join.Similarity(words=4, percent=85)
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of likely secrets, one row per document.

    ``base_sha256`` is the digest of the known-pattern spans alone.
    """
    found = secret_scan.find_secrets(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(spans.count_kind(found["spans"], kind).alias(f"n_{kind}") for kind in secret_scan.KINDS),
        spans.digest(found["spans"], secret_scan.KINDS).alias("base_sha256"),
        spans.written(found["spans"]).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rule cascade keeps it."""
    return quality_rules.judge_documents(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages of ten words in every document, with the items they come from."""
    found = decontamination.find_benchmark_passages(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token ids, read the files back, and describe each document in them."""
    path = new_work_dir(spark, "token-store")
    tokenizer = _tokenizer_file("byte_bpe_50k.json").read_text()
    token_store.write_store(_table(spark, tables_dir, "documents"), path, tokenizer, end_id=2)
    return token_store.read_store(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train(docs.filter(_fold(5) != 0).select(F.col("doc_id").alias("key"), "text", "lang"))
    return language_id.predict(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("lang").alias("lang_pred"), F.col("probability").alias("score")
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document as the labels mark it, learnt from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = quality_model.train(docs, labels.filter(_fold(5) != 0))
    return quality_model.score(docs, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("probability").alias("score"),
        (F.col("probability") >= 0.3).cast("int").alias("predicted"),
    )


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to the same text."""
    model = _tokenizer_file("piece_bpe_32k.model").read_bytes()
    encoded = piece_model.encode_pieces(_table(spark, tables_dir, "documents"), model)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "lossless", "differing")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and spans of personal data and of words that reveal it, one row per document.

    ``base_sha256`` is the digest of the spans that the patterns find.
    """
    found = disclosure.find_personal_data(_table(spark, tables_dir, "documents"))
    return found.select(
        "doc_id",
        *(spans.count_kind(found["spans"], kind).alias(f"n_{kind}") for kind in disclosure.KINDS),
        spans.digest(found["spans"], disclosure.KINDS).alias("base_sha256"),
        spans.written(found["spans"]).alias("spans"),
    )


def byte_pair_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text that they decode to."""
    tokenizer = _tokenizer_file("byte_bpe_50k.json").read_text()
    encoded = byte_pairs.encode_texts(_table(spark, tables_dir, "documents"), tokenizer)
    return byte_pairs.decode_ids(encoded, tokenizer).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
