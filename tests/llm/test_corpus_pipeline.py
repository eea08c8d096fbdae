"""The stages of the corpus pipeline, one after another."""

from __future__ import annotations

import corpus_pipeline
from permitflow.sources.tables import table_path


def test_stages_keep_the_columns_and_take_effect(spark, scratch, corpus):
    docs = spark.read.parquet(table_path(corpus, "documents"))
    columns, rows = docs.columns, [docs.count()]
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, corpus).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        rows.append(docs.count())
        assert number == len(corpus_pipeline.STAGES) - 1 or docs.columns == columns
    assert rows[0] > rows[1] > rows[2] > rows[3] == rows[4]
    assert docs.select("doc_id").distinct().count() == rows[4]


def test_quality_stage_takes_odd_rows_and_any_column_names(spark, odd_documents, corpus):
    odd = odd_documents.selectExpr("*", "'mine' as kept", "1 as base_failed", "2 as text_statistics")
    for documents in (odd, odd.limit(0)):
        kept = corpus_pipeline.drop_low_quality(spark, documents, corpus)
        assert kept.columns == odd.columns
        assert all(row.kept == "mine" and row.text for row in kept.collect())


def test_near_duplicate_stage_broadcasts_only_small_tables(spark, scratch, corpus):
    docs = spark.read.parquet(table_path(corpus, "documents"))
    usual = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "4MB")
    try:
        corpus_pipeline.drop_near_duplicates(spark, docs, corpus).write.parquet(f"{scratch}/kept")
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", usual)
    assert 0 < spark.read.parquet(f"{scratch}/kept").count() < docs.count()


def test_near_duplicate_stage_broadcasts_nothing(spark, scratch, corpus):
    """Its tables grow with the documents; the driver's memory does not."""
    docs = spark.read.parquet(table_path(corpus, "documents"))
    usual = spark.conf.get("spark.sql.maxBroadcastTableSize")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        corpus_pipeline.drop_near_duplicates(spark, docs, corpus).write.parquet(f"{scratch}/kept")
    finally:
        spark.conf.set("spark.sql.maxBroadcastTableSize", usual)
    assert 0 < spark.read.parquet(f"{scratch}/kept").count() < docs.count()
