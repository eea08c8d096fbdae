"""Importance resampling of documents towards a target text collection.

Texts are described by hashed features: all runs of 1 to ``longest_run``
consecutive words, counted in ``buckets`` buckets.  A bucket that is commoner
in the target than in the corpus has a gain above zero, and a document's weight
is the mean gain of its features.  Gumbel noise, fixed by the seed and the
document's id, turns the highest scores into a draw without replacement in
which likelier documents come first.

Corpora repeat many lines (headers, menus, notices).  A line break separates
words, so every text is cut into lines and the features inside a line are
counted once for each distinct line, then multiplied by how often it occurs.
Runs that reach over a line break belong to no line and are added separately,
document by document.

NULL and empty texts have no features and weight 0.  Repeated rows are
documents of their own; their scores are equal.  A row without an id is drawn
as if its id were empty text, after equal scores that have one.  A target or
corpus without any feature gives gains from the smoothing alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.session import ensure_checkpoint_dir
from permitflow.sources.tables import table_path

BUCKETS = 10_000
# Bytes to words: A-Z become a-z; digits, letters and everything beyond ASCII stay; the rest separates.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


def run_buckets(tokens: list[bytes], longest_run: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest_run`` consecutive tokens."""
    hashes = list(map(crc32, tokens))
    for size in range(2, longest_run + 1):
        hashes += map(crc32, map(b" ".join, zip(*(tokens[i:] for i in range(size)))))
    return np.array(hashes, np.int64) % buckets


def crossing_buckets(lines: list[bytes], longest_run: int, buckets: int) -> np.ndarray:
    """The bucket of every run that begins in one line and ends in a later one."""
    tokens: list[bytes] = []
    ends: list[int] = []  # for each token, where its line ends
    for line in lines:
        found = words(line)
        tokens += found
        ends += [len(tokens)] * len(found)
    hashes = [crc32(b" ".join(tokens[start:start + size])) for size in range(2, longest_run + 1)
              for start in range(len(tokens) - size + 1) if start + size > ends[start]]
    return np.array(hashes, np.int64) % buckets


def feature_counts(texts: DataFrame, longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Features of all ``texts(text)`` as ``bucket, features``."""

    def within_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for line, occurrences in zip(batch["line"], batch["occurrences"]):
                found = run_buckets(words(line), longest_run, buckets)
                np.add.at(total, found, occurrences)
        yield counted(total)

    def across_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(total, crossing_buckets(text.split(b"\n"), longest_run, buckets), 1)
        yield counted(total)

    def counted(total: np.ndarray) -> pd.DataFrame:
        found = np.flatnonzero(total)
        return pd.DataFrame({"bucket": found, "features": total[found]})

    schema = "bucket long, features long"
    lines = (texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
             .groupBy("line").agg(F.count("*").alias("occurrences")))
    counts = lines.select(F.col("line").cast("binary"), "occurrences").mapInPandas(within_lines, schema)
    if longest_run > 1:
        broken = texts.where(F.contains("text", F.lit("\n"))).select(F.col("text").cast("binary"))
        counts = counts.unionByName(broken.mapInPandas(across_lines, schema))
    return counts.groupBy("bucket").agg(F.sum("features").alias("features"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Every bucket's gain in thousandths, from the ``feature_counts`` of both sides."""
    both = (corpus.select("bucket", F.col("features").alias("s"), F.lit(0).alias("t"))
            .union(target.select("bucket", F.lit(0), "features")).groupBy("bucket").agg(F.sum("s"), F.sum("t")))
    s, t = np.zeros(buckets), np.zeros(buckets)
    for bucket, in_corpus, in_target in both.collect():  # one row a bucket at most
        s[bucket], t[bucket] = in_corpus, in_target
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(text: Column, gains: np.ndarray, longest_run: int = 1) -> Column:
    """A text's ``n_words``, ``n_features`` and ``weight``, the mean gain of its features rounded down."""

    @F.pandas_udf("n_words long, n_features long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            tokens = words(text or b"")
            found = run_buckets(tokens, longest_run, len(gains))
            rows.append((len(tokens), len(found), int(gains[found].sum()) // max(1, len(found))))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight"])

    return weigh(text.cast("binary"))


def with_ranks(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scored(doc_id, score, ...)`` with ``rank``: 1, 2, 3... for the best ``percent`` of the eligible rows by
    score, then id; NULL for all others.

    Scores are whole numbers in a narrow range, so rows are counted by score first.  That gives the place of each
    score's first row, and only rows of equal score are sorted, each score on its own."""
    by_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("rows")).collect()
    places = scored.sparkSession.createDataFrame(_places([tuple(row) for row in by_score], percent),
                                                 "score long, ahead long, quota long")
    placed = scored.withColumn("__eligible", eligible).join(
        places.withColumn("__eligible", F.lit(True)), ["score", "__eligible"], "left")
    drawn = placed.where("ahead < quota")
    order = Window.partitionBy("score").orderBy(F.asc_nulls_last("doc_id"))
    rank = F.col("ahead") + F.row_number().over(order)
    return (drawn.withColumn("rank", F.when(rank <= F.col("quota"), rank))
            .unionByName(placed.where("ahead is null or ahead >= quota").withColumn("rank", F.lit(None).cast("long")))
            .drop("__eligible", "ahead", "quota"))


def _places(rows_by_score: list[tuple[int, int]], percent: int) -> list[tuple[int, int, int]]:
    """``(score, rows with a higher score, rows to draw in all)`` for every score."""
    quota = percent * sum(rows for _, rows in rows_by_score) // 100
    places, ahead = [], 0
    for score, rows in sorted(rows_by_score, reverse=True):
        places.append((score, ahead, quota))
        ahead += rows
    return places


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, seed: str = "2024",
             longest_run: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, after the likeness of their words to those
    of ``target(text)``.

    One row per row of ``documents(doc_id, text)``: ``doc_id``, ``n_features``, ``weight`` and ``score`` in
    thousandths, and ``rank`` in the draw, NULL for documents that were not drawn."""
    ensure_checkpoint_dir(documents.sparkSession)
    gains = bucket_gains(feature_counts(documents, longest_run, buckets), feature_counts(target, longest_run, buckets),
                         buckets)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(2 ** 32)
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = (documents.select("doc_id", weighed(F.col("text"), gains, longest_run).alias("w"))
              .select("doc_id", "w.n_words", "w.n_features", "w.weight", (F.col("w.weight") + noise).alias("score"))
              .checkpoint())
    return (with_ranks(scored, F.col("n_words") >= min_words, percent)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by the likeness of their words to the benchmark's texts."""
    return resample(spark.read.parquet(table_path(root, "documents")),
                    spark.read.parquet(table_path(root, "benchmark")).select("text"))
