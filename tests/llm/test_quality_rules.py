"""Text statistics against plain counting; learned rules on held-out labels."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from permitflow.llm import quality_rules as q
from permitflow.sources.tables import table_path
from tests.llm.conftest import ODD_TEXTS


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(8)}
    seen, doubled = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            doubled += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), doubled, len(repeated)


def test_statistics_match_plain_counts(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(corpus, "documents")).collect()}
    for row in q.document_quality(spark, corpus).collect():
        counts = plain_counts(texts[row.doc_id])
        assert tuple(row)[1:6] == counts
        assert row.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (row.base_failed and row.kept)


def test_statistics_of_odd_texts():
    for text in ODD_TEXTS:
        if len(text or "") < 50_000:
            assert q.text_statistics(text)[:5] == plain_counts(text)
    assert q.text_statistics("long " * 60_000)[4] == 60_000


def test_rules_hold_for_documents_not_learned_from(spark, corpus):
    documents, labels = (spark.read.parquet(table_path(corpus, t)) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    rules = q.fit_rules(documents, labels.where(~held))
    judged = q.with_statistics(documents).join(labels.where(held), "doc_id").where(~q.base_failed())
    right, total = judged.agg(F.count_if(q.as_column(rules) == (F.col("quality") == 1)), F.count("*")).first()
    assert rules and total > 50 and right >= 0.97 * total


def test_learned_list_covers_two_kinds_of_bad_rows():
    rng = np.random.default_rng(3)
    values = rng.random((600, 3))
    bad = (values[:, 0] > 0.8) | ((values[:, 1] < 0.3) & (values[:, 2] > 0.6))
    rules = q.learn_decision_list(values, bad)
    found = np.logical_or.reduce([q.covers(rule, values) for rule in rules])
    assert (found == bad).mean() > 0.95
    assert q.learn_decision_list(values, np.zeros(600, bool)) == []


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0, None), (1, 1, 1), (None, 0, 0), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    judged = q.judged(odd_documents, labels)
    assert judged.count() == odd_documents.count() and judged.where("kept is null").count() == 0
    assert q.judged(no_documents, labels.limit(0)).count() == 0
