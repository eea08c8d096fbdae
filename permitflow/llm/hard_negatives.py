"""Hard negatives for contrastive training, found exactly.

An anchor's positives are the rows of its own label with the highest inner
product.  Its hard negatives for a positive are the rows of other labels that
score nearly as high: at least ``least_percent`` of the positive's score, and no
more than it.

Vectors are searched in blocks.  A block puts its vectors into buckets of similar
length, and every bucket keeps one sorted list for each coordinate of the vectors'
directions.  A score to reach limits the angle between an anchor and a vector, and
so the values that the vector's direction may have in the anchor's largest
coordinates, its focus.  Each focus coordinate's list gives the vectors within its
range; those in all ranges are verified by their exact scores.  Buckets come by
falling length, and the score to reach rises with what was found, until no bucket
is left that could reach it.

Anchors are dealt to blocks too, so a task's memory does not grow with the data.

Components are whole numbers.  Rows without an id, label or vector and those with
a NULL component take no part; only vectors of the same number of components are
compared.  Repeated rows count once.  Different rows that share an id are
candidates of their own, but not for each other.  Ties go to the smaller id.
Scores are exact as long as they fit into 64 bits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.session import ensure_checkpoint_dir
from permitflow.sources.tables import table_path

BLOCK_VECTORS = 4096
BLOCK_ANCHORS = 16384
BUCKET_VECTORS = 512
FOCUS = 5
# Widens ranges by more than any rounding error of the directions.
SLACK = 1e-9


class LengthBucket:
    """Vectors of similar length, with a sorted list of values for each coordinate of their directions."""

    def __init__(self, rows: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.rows, self.vectors, self.longest = rows, vectors, lengths.max()
        directions = vectors / np.maximum(lengths, 1)[:, None]
        order = np.argsort(directions, axis=0)
        self.order = np.ascontiguousarray(order.T)
        self.values = np.ascontiguousarray(np.take_along_axis(directions, order, axis=0).T)

    def reaching(self, anchor: np.ndarray, length: float, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows whose score may be ``least`` or more, and the scores."""
        if least <= 0:  # says nothing about the angle
            return self.rows, self.vectors @ anchor
        focus = np.argsort(-np.abs(anchor))[:FOCUS]
        apart = np.arccos(min(1.0, least / (length * self.longest)))
        at = np.arccos(np.clip(anchor[focus] / length, -1, 1))
        lowest = np.cos(np.minimum(np.pi, at + apart)) - SLACK
        highest = np.cos(np.maximum(0, at - apart)) + SLACK
        ranges_met = np.zeros(len(self.rows), np.int8)
        for coordinate, low, high in zip(focus, lowest, highest):
            first, last = np.searchsorted(self.values[coordinate], (low, high))
            ranges_met[self.order[coordinate, first:last]] += 1
        feasible = np.flatnonzero(ranges_met == len(focus))
        return self.rows[feasible], self.vectors[feasible] @ anchor


def length_buckets(vectors: np.ndarray, rows: np.ndarray) -> list[LengthBucket]:
    """Some rows of ``vectors`` in buckets of falling length."""
    lengths = _length(vectors[rows])
    by_length = np.argsort(-lengths, kind="stable")
    parts = [by_length[i:i + BUCKET_VECTORS] for i in range(0, len(rows), BUCKET_VECTORS)]
    return [LengthBucket(rows[part], vectors[rows[part]], lengths[part]) for part in parts]


def _length(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=-1))


def _reachable(length: float, bucket: LengthBucket, least: int) -> bool:
    return least <= length * bucket.longest * (1 + SLACK)


def best_matches(buckets: list[LengthBucket], anchor: np.ndarray, ids: np.ndarray, own_id: int,
                 k: int) -> list[tuple[int, int]]:
    """``(id, score)`` of the ``k`` rows with the highest scores."""
    length = float(_length(anchor))
    found: list[tuple[int, int]] = []
    least = -2 ** 63
    for bucket in buckets:
        if not _reachable(length, bucket, least):
            break
        rows, scores = bucket.reaching(anchor, length, least)
        good = (scores >= least) & (ids[rows] != own_id)
        found += zip((-scores[good]).astype(np.int64).tolist(), ids[rows[good]].tolist())
        found = sorted(found)[:k]
        if len(found) == k:
            least = -found[-1][0]
    return [(row_id, -score) for score, row_id in found]


def best_within(buckets: list[LengthBucket], anchor: np.ndarray, ids: np.ndarray, allowed: np.ndarray,
                windows: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
    """For each window of scores, ``(id, score)`` of the ``k`` allowed rows with the highest scores in it."""
    length = float(_length(anchor))
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    reach = [low for low, _ in windows]
    for bucket in buckets:
        least = min(reach)
        if not _reachable(length, bucket, least):
            break
        rows, scores = bucket.reaching(anchor, length, least)
        good = (scores >= least) & allowed[rows]
        rows, scores = rows[good], scores[good].astype(np.int64)
        for at, (_, high) in enumerate(windows):
            inside = (scores >= reach[at]) & (scores <= high)
            found[at] = sorted(found[at] + list(zip((-scores[inside]).tolist(), ids[rows[inside]].tolist())))[:k]
            if len(found[at]) == k:
                reach[at] = -found[at][-1][0]
    return [[(row_id, -score) for score, row_id in best] for best in found]


def _matrices(block: pd.DataFrame, anchors: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Components of both sides, as floating-point numbers where all scores are exact in these."""
    left, right = np.stack(block["components"]), np.stack(anchors["components"])
    largest = float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1]
    exact = np.float64 if largest < 2 ** 53 else np.int64
    return left.astype(exact), right.astype(exact)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: for every row of
    ``vectors(vec_id, label, components)`` where ``is_anchor`` holds and each of its best ``positives`` rows of the
    same label, the best ``negatives`` rows of other labels within the range of scores."""
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = (vectors.where("vec_id is not null and label is not null and size(components) > 0"
                          " and forall(components, x -> x is not null)")
            .select("vec_id", "label", F.col("components").cast("array<long>"), is_anchor.alias("is_anchor")).distinct()
            .withColumn("row_key", F.xxhash64("vec_id", "label", "components"))
            .withColumn("dimensions", F.size("components")).checkpoint())
    anchors = rows.where("is_anchor")
    vector_blocks = -(-rows.count() // BLOCK_VECTORS) or 1
    anchor_blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    keys = ["dimensions", "vector_block", "anchor_block"]

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # Both sides stem from the same rows.  Columns of its own keep a side whole when the planner drops unused ones.
        return (side.select(*(F.col(name).alias(name) for name in side.columns))
                .withColumn(own, F.pmod("row_key", F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))).groupBy(*keys))

    def find_positives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            components, anchor_components = _matrices(block, asked)
            ids = block["vec_id"].to_numpy()
            same_label = {label: length_buckets(components, np.asarray(at))
                          for label, at in block.groupby("label").indices.items()}
            for key, own_id, label, anchor in zip(asked["row_key"], asked["vec_id"], asked["label"], anchor_components):
                found += [(key, *match) for match in
                          best_matches(same_label.get(label, []), anchor, ids, own_id, positives)]
        return pd.DataFrame(found, columns=["row_key", "positive_id", "positive_score"])

    def find_negatives(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            components, anchor_components = _matrices(block, asked)
            ids, labels = block["vec_id"].to_numpy(), block["label"].to_numpy()
            buckets = length_buckets(components, np.arange(len(block)))
            for row, anchor in zip(asked.itertuples(), anchor_components):
                allowed = (labels != row.label) & (ids != row.vec_id)
                windows = [(-(-least_percent * p["positive_score"] // 100), p["positive_score"]) for p in row.positives]
                for p, best in zip(row.positives, best_within(buckets, anchor, ids, allowed, windows, negatives)):
                    found += [(row.row_key, row.vec_id, p["positive_id"], p["positive_score"], *match) for match in best]
        return pd.DataFrame(found, columns=["row_key", "anchor_id", "positive_id", "positive_score", "negative_id",
                                            "negative_score"])

    best_positives = Window.partitionBy("row_key").orderBy(F.desc("positive_score"), "positive_id")
    matched = (dealt(rows, "vector_block", vector_blocks, "anchor_block", anchor_blocks)
               .cogroup(dealt(anchors, "anchor_block", anchor_blocks, "vector_block", vector_blocks))
               .applyInPandas(find_positives, "row_key long, positive_id long, positive_score long")
               .withColumn("place", F.row_number().over(best_positives)).where(F.col("place") <= positives)
               # A negative score has no rows between a share of it and itself.
               .where("positive_score >= 0")
               .groupBy("row_key").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    asked = anchors.join(matched, "row_key").checkpoint()
    best_negatives = (Window.partitionBy("row_key", "positive_id", "positive_score")
                      .orderBy(F.desc("negative_score"), "negative_id"))
    return (dealt(rows, "vector_block", vector_blocks, "anchor_block", anchor_blocks)
            .cogroup(dealt(asked, "anchor_block", anchor_blocks, "vector_block", vector_blocks))
            .applyInPandas(find_negatives, "row_key long, anchor_id long, positive_id long, positive_score long, "
                                           "negative_id long, negative_score long")
            .withColumn("rank", F.row_number().over(best_negatives)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Components are taken in steps of 1/256, which makes scores
    exact; every seventh row stands under the next of the ten labels, so that close rows of another label exist."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(table_path(root, "embeddings")).where(finite).select(
        "vec_id", moved.alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("components"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0)
