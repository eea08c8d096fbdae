"""Exact top-k search by inner product, without random access.

Vectors are split into blocks.  Within a block, each dimension is a list sorted
by value; a query reads all lists in step, each from the end that raises its
score.  What was read gives every vector's score a lower and an upper bound: an
unread entry is no better than the last one read from its list, and no worse
than the list's far end.  Vectors whose upper bound lies below the k-th best
lower bound are dropped.  Each round reads twice as much as the one before; once
resolving all vectors left costs less than another round, their scores are
resolved.  The best k of all blocks are the result.

A block's lists are sorted once for up to ``BLOCK_QUERIES`` queries, and a
task's memory grows with the number of neither vectors nor queries.  Ties go to
the smaller id.  NULL vectors, and those that hold NULL components, take no
part; nor do rows without an id.  Only vectors of the same length are compared.
Repeated rows are candidates of their own, and count once as queries.  Scores
are exact as long as they fit into 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.session import ensure_checkpoint_dir
from permitflow.sources.tables import table_path

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 16384
# Entries read from each list in the first round.
FIRST_READS = 32
# Reading an entry of a list costs about as much as resolving this many components of a score.
READ_COST = 8
# Widens bounds by more than their rounding errors.
SLACK = 1e-12


class SortedLists:
    """A block of vectors with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")  # ties to the smaller id
        self.ids, self.vectors = ids[order], vectors[order].astype(np.int64)
        self.rows = np.ascontiguousarray(np.argsort(self.vectors, axis=0).T)
        self.values = np.take_along_axis(self.vectors.T, self.rows, axis=1).astype(np.float64)
        self.entries_read = 0

    def best(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """``(id, score)`` of the ``k`` vectors with the highest scores, apart from those with the id ``own_id``."""
        count = len(self.ids)
        lists = np.flatnonzero(query)[:, None]
        weights = query[lists].astype(np.float64)
        best_end, onwards = np.where(weights > 0, count - 1, 0), np.where(weights > 0, -1, 1)
        worst = (weights * self.values[lists, best_end + onwards * (count - 1)])[:, 0]
        slack = SLACK * float((np.abs(weights) * np.abs(self.values[lists, [0, -1]]).max(axis=1, keepdims=True)).sum())
        known, unread = np.zeros(count), np.ones((count, len(lists)), np.float32)
        left = np.flatnonzero(self.ids != own_id)
        depth, reads = 0, FIRST_READS
        while depth < count and len(left) > max(k, READ_COST * min(reads, count - depth)):
            at = best_end + onwards * np.arange(depth, min(count, depth + reads))
            rows, terms = self.rows[lists, at], weights * self.values[lists, at]
            known += np.bincount(rows.ravel(), terms.ravel(), count)
            unread[rows, np.arange(len(lists))[:, None]] = 0
            self.entries_read += rows.size
            depth, reads = depth + reads, 2 * reads
            rest = unread[left] @ np.stack([worst, terms[:, -1]], axis=1)
            lower, upper = known[left] + rest[:, 0], known[left] + rest[:, 1]
            left = left[upper + slack >= np.partition(lower, -k)[-k] - slack]
        scores = self.vectors[left] @ query
        first = np.argsort(-scores, kind="stable")[:k]
        return list(zip(self.ids[left[first]].tolist(), scores[first].tolist()))


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows of ``vectors(vec_id, components)`` with the highest inner
    product for every row where ``is_query`` holds: ``query_id``, ``rank``,
    ``vec_id``, ``score``.  Components are whole numbers."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.where("vec_id is not null and size(components) > 0 and forall(components, x -> x is not null)")
            .select("vec_id", F.col("components").cast("array<long>"), is_query.alias("is_query"))
            .groupBy("vec_id", "components").agg(F.max("is_query").alias("is_query"), F.count("*").alias("copies"))
            .withColumn("dimensions", F.size("components")).checkpoint())
    # No more than k copies of a row can be among the best k.
    candidates = rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(k)))))
    queries = rows.where("is_query").withColumn("copy", F.lit(0))
    vector_blocks = -(-candidates.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    keys = ["dimensions", "vector_block", "query_block"]

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        """Rows go to blocks by their values, so a task that runs again finds the same rows."""
        return (side.withColumn("row_key", F.xxhash64("vec_id", "components", "copy"))
                .withColumn(own, F.pmod("row_key", F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).groupBy(*keys))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            lists = SortedLists(block["vec_id"].to_numpy(), np.stack(block["components"]))
            for key, query_id, query in zip(asked["row_key"], asked["vec_id"], asked["components"]):
                found += [(key, query_id, *match) for match in lists.best(query, query_id, k)]
        return pd.DataFrame(found, columns=["query_key", "query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id", "query_key").orderBy(F.desc("score"), "vec_id")
    return (dealt(candidates, "vector_block", vector_blocks, "query_block", query_blocks)
            .cogroup(dealt(queries, "query_block", query_blocks, "vector_block", vector_blocks))
            .applyInPandas(search, "query_key long, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 5 embeddings with the highest inner product for every fiftieth one.
    Components are taken in steps of 1/256, which makes scores exact."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vectors = (spark.read.parquet(table_path(root, "embeddings")).where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("components")))
    return top_k(vectors, F.col("vec_id") % 50 == 0, 5)
