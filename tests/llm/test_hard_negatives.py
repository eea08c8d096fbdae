"""Hard negatives against sorting all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from permitflow.llm import hard_negatives as hn
from permitflow.sources.tables import table_path


def expected(rows: list[tuple], is_anchor, positives: int = 5, negatives: int = 5, least: int = 80) -> list[tuple]:
    """``rows(vec_id, label, components)`` with distinct ids."""
    found = []
    for anchor_id, label, anchor in filter(is_anchor, rows):
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other) for i, other, v in rows
                        if i != anchor_id and len(v) == len(anchor))
        for p, positive_id in [(-s, i) for s, i, other in scored if other == label][:positives]:
            close = [(i, -s) for s, i, other in scored if other != label and least * p <= -100 * s <= 100 * p]
            found += [(anchor_id, positive_id, rank, i, p, s) for rank, (i, s) in enumerate(close[:negatives], 1)]
    return sorted(found)


def test_embeddings_match_sorted_scores(spark, corpus):
    rows = [(r.vec_id, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label, [math.floor(256 * x) for x in r.embedding])
            for r in spark.read.parquet(table_path(corpus, "embeddings")).collect()]
    found = sorted(map(tuple, hn.embedding_hard_negatives(spark, corpus).collect()))
    assert found and found == expected(rows, lambda row: row[0] % 100 == 0)


@pytest.mark.parametrize("scale", [1, 10 ** 7])
def test_several_blocks_and_lengths(spark, monkeypatch, scale):
    monkeypatch.setattr(hn, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 20)
    monkeypatch.setattr(hn, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-9, 9, (300, 5)) * rng.integers(0, 6, (300, 1)) * scale  # zero vectors and many ties
    rows = [(i, i % 3, v.tolist()) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows, "vec_id long, label int, components array<long>")
    found = sorted(map(tuple, hn.hard_negatives(frame, frame.vec_id % 5 == 0, 3, 4, 70).collect()))
    assert found == expected(rows, lambda row: row[0] % 5 == 0, 3, 4, 70)


def test_ranges_leave_out_vectors_that_cannot_reach_the_score():
    rng = np.random.default_rng(7)
    vectors = rng.integers(-100, 100, (500, 4)).astype(float)
    bucket, = hn.length_buckets(vectors, np.arange(500))
    anchor = vectors[3]
    length = float(np.sqrt(anchor @ anchor))
    least = int(0.95 * length * bucket.longest)
    rows, scores = bucket.reaching(anchor, length, least)
    assert set(np.flatnonzero(vectors @ anchor >= least)) <= set(rows) and len(rows) < 100
    assert (scores == vectors[rows] @ anchor).all()


def test_repeated_unusable_and_clashing_rows(spark):
    rows = [(1, 0, [2, 0]), (2, 0, [2, 0]), (2, 0, [2, 0]), (3, 1, [2, 0]), (3, 1, [2, 0]), (4, 1, [1, 1]),
            (5, None, [2, 0]), (None, 1, [2, 0]), (6, 1, None), (7, 1, [2, None]), (8, 1, [2, 0, 0]), (9, 1, [])]
    frame = (spark.createDataFrame(rows, "vec_id long, label int, components array<long>")
             .selectExpr("*", "'x' as row_key", "1 as rank", "2 as dimensions"))
    found = sorted(map(tuple, hn.hard_negatives(frame, frame.vec_id == 1).collect()))
    assert found == [(1, 2, 1, 3, 4, 4)]
    assert hn.hard_negatives(frame.limit(0), frame.vec_id == 1).count() == 0


def test_rows_can_be_counted_without_their_columns(spark):
    frame = spark.createDataFrame([(1, 0, [2, 0]), (2, 0, [2, 0]), (3, 1, [2, 0])],
                                  "vec_id long, label int, components array<long>")
    assert hn.hard_negatives(frame, frame.vec_id == 1).count() == 1
