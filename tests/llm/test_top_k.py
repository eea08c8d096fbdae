"""Top-k search against sorting all scores."""

from __future__ import annotations

import math

import numpy as np

from permitflow.llm import top_k as tk
from permitflow.sources.tables import table_path


def best(vectors: dict[int, list[int]], query: int, k: int) -> list[tuple[int, int]]:
    scores = [(-sum(a * b for a, b in zip(vectors[query], v)), i) for i, v in vectors.items() if i != query]
    return [(i, -score) for score, i in sorted(scores)[:k]]


def test_embeddings_match_sorted_scores(spark, corpus):
    rows = spark.read.parquet(table_path(corpus, "embeddings")).collect()
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in rows}
    found: dict[int, list] = {}
    for row in sorted(tk.nearest_vectors(spark, corpus).collect()):
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert found == {i: best(vectors, i, 5) for i in vectors if i % 50 == 0}


def test_bounds_never_lose_a_vector():
    rng = np.random.default_rng(11)
    vectors = rng.integers(-9, 9, (3000, 6)) * np.array([900, 9, 3, 1, 1, 0])  # few dimensions decide: stops early
    vectors[7] = 0
    ids = rng.permutation(3000)
    known = {int(i): v.tolist() for i, v in zip(ids, vectors)}
    lists = tk.SortedLists(ids, vectors)
    for at in range(50):
        assert lists.best(vectors[at], ids[at], 4) == best(known, int(ids[at]), 4)
    assert lists.entries_read < 50 * vectors.size / 4


def test_scores_beyond_double_precision_are_exact():
    vectors = np.array([[2 ** 31, 1], [2 ** 31, 2], [2 ** 31, 3], [2 ** 31, 0]] + [[-5, 7]] * 60)
    lists = tk.SortedLists(np.arange(64), vectors)
    assert lists.best(vectors[0], 0, 3) == [(2, 2 ** 62 + 3), (1, 2 ** 62 + 2), (3, 2 ** 62)]


def test_ties_repeated_unusable_and_few_rows(spark):
    rows = [(1, [1, 0]), (2, [1, 0]), (2, [1, 0]), (3, [1, 0]), (4, None), (None, [9, 9]), (5, [1, 2, 3]), (6, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, components array<long>")
    found = sorted(tuple(r) for r in tk.top_k(vectors, vectors.vec_id.isin(1, 5), 3).collect())
    assert found == [(1, 1, 2, 1), (1, 2, 2, 1), (1, 3, 3, 1)]
    assert tk.top_k(vectors.limit(0), vectors.vec_id > 0, 3).count() == 0
