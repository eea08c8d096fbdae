"""Corpus preparation in stages: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``: the documents that its predecessor
kept, and the folder of source tables for labels.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from permitflow.llm import near_duplicates, packing, quality_rules, secret_scan, toxicity
from permitflow.session import new_work_dir
from permitflow.sources.tables import table_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the base rules and the learned ones."""
    labels = spark.read.parquet(table_path(root, "labels"))
    return quality_rules.good_documents(docs, labels)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that score below one half."""
    labels = spark.read.parquet(table_path(root, "labels"))
    lexicon = toxicity.fit_lexicon(docs, labels.where(~toxicity.held_out()))
    return docs.where(toxicity.toxicity(lexicon) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their secrets replaced by the kind of secret."""
    return secret_scan.redact(docs, new_work_dir(spark, "secret-ledger"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of all documents in training sequences."""
    return packing.pack_all(docs)


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written to the
    shared folder and read again by the next."""
    folder = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(table_path(root, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
