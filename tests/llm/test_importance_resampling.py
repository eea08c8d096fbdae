"""Importance resampling against a version that looks at every text word by word."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from permitflow.llm import importance_resampling as ir
from permitflow.sources.tables import table_path

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def features(text: str | None, longest_run: int) -> list[int]:
    found = WORD.findall(lower(text or ""))
    return [crc32(" ".join(found[i:i + size]).encode()) % ir.BUCKETS
            for size in range(1, longest_run + 1) for i in range(len(found) - size + 1)]


def expected(documents: list[tuple], target: list[str], longest_run: int) -> list[tuple]:
    s = Counter(f for _, text in documents for f in features(text, longest_run))
    t = Counter(f for text in target for f in features(text, longest_run))
    total_s, total_t = sum(s.values()), sum(t.values())

    def gain(f: int) -> int:
        return math.floor(1000 * math.log((t[f] + 1) * (total_s + 10000) / ((s[f] + 1) * (total_t + 10000))))

    rows = []
    for doc_id, text in documents:
        found = features(text, longest_run)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))),
                     len(WORD.findall(lower(text or "")))))
    eligible = sorted((row for row in rows if row[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = {row[0]: place for place, row in enumerate(eligible[:10 * len(eligible) // 100], 1)}
    return [(*row[:4], drawn.get(row[0])) for row in rows]


@pytest.mark.parametrize("longest_run", [1, 3])
def test_draw_matches_plain_counting(spark, corpus, longest_run):
    documents = spark.read.parquet(table_path(corpus, "documents"))
    target = spark.read.parquet(table_path(corpus, "benchmark")).select("text")
    found = ir.resample(documents, target, longest_run=longest_run).collect()
    rows = [(row.doc_id, row.text) for row in documents.collect()]
    assert sorted(map(tuple, found)) == sorted(expected(rows, [row.text for row in target.collect()], longest_run))


def test_runs_over_line_breaks_are_counted_once():
    lines = [b"one two", b"", b"three", b"four five six"]
    for longest in (1, 2, 3, 4):
        inside = [f for line in lines for f in ir.run_buckets(ir.words(line), longest, 97)]
        across = ir.crossing_buckets(lines, longest, 97).tolist()
        assert sorted(inside + across) == sorted(ir.run_buckets(ir.words(b"\n".join(lines)), longest, 97).tolist())


def test_odd_documents(spark, odd_documents, no_documents):
    found = ir.resample(odd_documents, no_documents.select("text"), percent=100).collect()
    assert len(found) == odd_documents.count()
    assert sorted(row["rank"] for row in found if row["rank"]) == [1]  # one text has 20 words
    assert {row.n_features for row in found if row.doc_id in (0, 1, 2)} == {0}
    assert ir.resample(no_documents, odd_documents.select("text")).count() == 0


def test_ties_go_to_the_smaller_id(spark):
    scored = spark.createDataFrame([(i, i // 4) for i in range(20)] + [(None, 4)], "doc_id long, score long")
    ranked = ir.with_ranks(scored, scored.score < 5, 50).where("rank is not null").orderBy("rank").collect()
    assert [(row["rank"], row.doc_id) for row in ranked] == list(enumerate([16, 17, 18, 19, None, 12, 13, 14, 15, 8], 1))
