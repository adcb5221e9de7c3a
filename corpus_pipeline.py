"""Prepare a document collection for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. All but the last keep the columns
of ``documents``. Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm import decontamination, disclosure, jaccard_join, piece_model, quality_rules
from ledgerlake.session import new_work_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by a Jaccard similarity of 0.8 on five-word shingles."""
    return jaccard_join.keep_one_of_each_group(docs, jaccard_join.Similarity(words=5, percent=80))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the evaluation benchmark."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with personal data and the words that reveal it hidden in their texts."""
    return disclosure.hide_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document: (doc_id, ids, lossless, differing)."""
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    return piece_model.encode_pieces(docs, model)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", hide_personal_data),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written below the shared folder and read again."""
    path = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
