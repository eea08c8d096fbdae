"""Near-duplicate documents by SimHash.

A document's 64-bit fingerprint takes each bit from the majority of its word
shingles' hashes, so texts that share most shingles differ in few bits.  Pairs
of fingerprints within ``max_bits`` are found without comparing all pairs:

* cut the 64 bits into so few segments that close fingerprints differ by at
  most one bit in at least one segment (two segments for three bits);
* index every fingerprint under each segment with each one of its bits
  deleted; two fingerprints that differ there by that bit only, or not at all,
  meet under the same signature in an equality join;
* verify the distance over all 64 bits.

Equal fingerprints are collapsed before the join, so a group of copies costs
one row however large it is.  All joins are merge joins: every table here grows
with the documents, and a broadcast would gather it in the driver's memory.

Empty and NULL texts have the fingerprint 0 and group with each other.
Repeated rows stay separate rows of the same group.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from permitflow.operators.graph import connected_components
from permitflow.session import ensure_checkpoint_dir
from permitflow.sources.tables import table_path

HASH_SEED = 42
BITS = 64
# The bits of each byte value, and the offset of each of a hash's 8 bytes in one joint histogram.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_LANES = 256 * np.arange(8)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer: A-Z lower-cased,
    words split at ASCII white space, repeated shingles counted each time."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    count = len(words) - size + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    lanes = hashes.astype(">u8").view(np.uint8).reshape(-1, 8) + _LANES
    ones = np.bincount(lanes.ravel(), minlength=8 * 256).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > count).tobytes(), "big", signed=True)


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of a text column."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _mask(low: int, high: int) -> int:
    """Bits ``low`` up to ``high`` as a signed 64-bit integer."""
    return int(np.array((1 << high) - (1 << low), np.uint64).astype(np.int64))


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, each once, of distinct values of ``prints(fingerprint)``
    that differ in at most ``max_bits`` bits."""
    count = max_bits // 2 + 1
    segments = [(BITS * i // count, BITS * (i + 1) // count) for i in range(count)]
    masks = [_mask(low, high) for low, high in segments]
    deletions = [F.struct(F.lit(i).alias("segment"), F.lit(masks[i]).alias("mask"),
                          F.lit(_mask(bit, bit + 1)).alias("deleted"), F.lit(bit == low).alias("is_first"))
                 for i, (low, high) in enumerate(segments) for bit in range(low, high)]
    indexed = (prints.select("fingerprint", F.explode(F.array(*deletions)).alias("v"))
               .select("fingerprint", "v.segment", "v.deleted", "v.mask", "v.is_first",
                       F.col("fingerprint").bitwiseAND(F.col("v.mask"))
                       .bitwiseAND(F.bitwise_not("v.deleted")).alias("rest")))
    left = indexed.withColumnRenamed("fingerprint", "a")
    right = indexed.select(F.col("fingerprint").alias("b"), "deleted", "rest")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    here = differing.bitwiseAND(F.col("mask"))
    # A pair can meet under many signatures; it counts under the first segment
    # that brings it together, at the differing bit (or the first, if none differs).
    once = (here == F.col("deleted")) | ((here == 0) & F.col("is_first"))
    earlier = [(F.col("segment") <= i) | (F.bit_count(differing.bitwiseAND(F.lit(masks[i]))) > 1)
               for i in range(count - 1)]
    # The planner sizes a side by its fingerprints, not by their many signatures,
    # and would send all of them to every executor by way of the driver.
    return (left.join(right.hint("merge"), ["deleted", "rest"])
            .where((F.col("a") < F.col("b")) & (F.bit_count(differing) <= max_bits)
                   & reduce(Column.__and__, earlier, once))
            .select("a", "b"))


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: ``doc_id``, ``text_key``
    (a hash of the text), ``fingerprint``, ``group`` (a fingerprint of the
    group) and ``component_id``, the smallest ``doc_id`` that can be reached
    over links of at most ``max_bits`` differing bits."""
    ensure_checkpoint_dir(documents.sparkSession)
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_key"),
                              simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    prints = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = close_pairs(prints.select("fingerprint"), max_bits).checkpoint()
    edges = pairs.select(F.explode(F.array("a", "b")).alias("node"), F.col("a").alias("link"))
    labels = connected_components(edges.select("node"), edges)
    grouped = (prints.join(labels.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
               .checkpoint())
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    members = grouped.select("fingerprint", "group").join(smallest.hint("merge"), "group")
    return (hashed.join(members.hint("merge"), "fingerprint")
            .select("doc_id", "text_key", "fingerprint", "group", "component_id"))


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one row left of each near-duplicate group: the one
    with the smallest ``doc_id`` (rows without an id come last), then text hash."""
    groups = near_duplicate_groups(documents, shingle_words, max_bits)
    kept = (groups.groupBy("group")
            .agg(F.min_by(F.struct("doc_id", "text_key"),
                          F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("kept"))
            .select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_key").alias("__key")))
    keyed = documents.withColumn("__text_key", F.xxhash64("text"))
    same_row = keyed["doc_id"].eqNullSafe(kept["__id"]) & (keyed["__text_key"] == kept["__key"])
    return (keyed.join(kept.hint("merge"), same_row, "left_semi")
            .dropDuplicates(["doc_id", "__text_key"]).drop("__text_key"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicate_groups(spark.read.parquet(table_path(root, "documents")))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
