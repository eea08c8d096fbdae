"""Near-duplicate documents by the share of word shingles they have in common.

Texts become sets of word shingles; two are linked if their sets' intersection is
at least ``percent`` of their union.  Comparing all pairs is avoided with MinHash
signatures made by circulant permutations: one permutation scatters the shingles
over a ring of places, and a second one, read from a start that moves on by one
place for each coordinate, gives the values whose minimum is that coordinate.  So
two permutations serve for all of them, and a shingle's values are neighbours in
memory.  Coordinates are put into bands, and texts that share a band are
candidates.  With 48 bands of 6, a pair at the limit of 80 % is missed once in two
million times, and closer ones more rarely.

Every link is confirmed on the full shingle sets, read from the texts again.  A
group of copies isn't compared pair by pair:

1. texts with equal sets are one candidate, however many there are;
2. each candidate is compared with the smallest one that it shares a band with;
3. candidates are compared with the smallest one of each band they are in, unless
   both already belong to the same group;
4. where a band still holds several groups, their members are compared with each
   other.

After that, no two candidates of different groups are left uncompared.

Texts are read only for pairs that can be similar by their sets' sizes and parities.
The parities tell, for each of 1024 parts of all possible shingles, whether the set
holds an odd number of them.  Where two sets' parities differ, so do the sets, which
proves most pairs below the limit to be so, and never one above it.

Texts without words have an empty set and are linked with nothing.  Rows without an
id join the group of their text; they are kept only if no row with an id is in it.
Rows that share an id each follow their own text, but texts first seen under the
same id count as linked.
"""

from __future__ import annotations

from functools import lru_cache, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from permitflow.operators.graph import connected_components
from permitflow.session import saved
from permitflow.sources.tables import table_path

PLACES = 2 ** 20
BANDS = 48
BAND_ROWS = 6
SHINGLE_WORDS = 4
PARITIES = 1024
SEED = 42
# Shingles whose values are looked up together.
_PART = 512


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> set[bytes]:
    """Distinct shingles of a UTF-8 text: A-Z lower-cased, words split at ASCII white space.  A text with fewer words
    than ``size`` has one shingle of all its words."""
    words = (text or b"").lower().split()
    if len(words) <= size:
        return {b" ".join(words)} if words else set()
    return set(map(b" ".join, zip(*(words[i:] for i in range(size)))))


@lru_cache(maxsize=1)
def _permutations(coordinates: int) -> tuple[np.ndarray, np.ndarray]:
    """The scattering permutation, and for every place the ``coordinates`` values that follow it on the ring."""
    random = np.random.default_rng(SEED)
    scatter = random.permutation(PLACES).astype(np.int32)
    values = random.permutation(PLACES).astype(np.int32)
    ring = np.concatenate([values, values[:coordinates - 1]])
    return scatter, np.lib.stride_tricks.sliding_window_view(ring, coordinates)


def signature(hashes: np.ndarray, coordinates: int = BANDS * BAND_ROWS) -> np.ndarray:
    """MinHash coordinates of a set of shingle hashes, which must not be empty."""
    scatter, following = _permutations(coordinates)
    places = scatter[hashes % np.uint64(PLACES)]
    return np.min([following[places[i:i + _PART]].min(axis=0) for i in range(0, len(places), _PART)], axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature (row)."""
    parts = signatures.reshape(len(signatures), BANDS, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for row in range(BAND_ROWS):
        keys = (keys ^ parts[:, :, row]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def parities(hashes: np.ndarray) -> np.ndarray:
    """Whether the number of hashes in each part is odd, as the bits of 64-bit integers."""
    counts = np.bincount((hashes >> np.uint64(54)).astype(np.int64), minlength=PARITIES)
    return np.packbits(counts & 1).view(np.int64)


def may_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets' ``size`` and ``parities`` leave it open that they are similar enough."""
    differing = reduce(Column.__add__, [F.bit_count(F.col(f"{a}.parities")[i].bitwiseXOR(F.col(f"{b}.parities")[i]))
                                        for i in range(PARITIES // 64)])
    sizes = F.col(f"{a}.size"), F.col(f"{b}.size")
    return ((100 * F.least(*sizes) >= percent * F.greatest(*sizes))
            & ((100 + percent) * differing <= (100 - percent) * (sizes[0] + sizes[1])))


def set_prints(text: Column) -> Column:
    """A text's ``n_shingles``, ``set_key`` (a 128-bit hash of its set), ``parities`` and ``bands``; all but the first
    are NULL or empty for an empty set."""

    @F.pandas_udf("n_shingles long, set_key binary, parities array<long>, bands array<long>")
    def prints(texts: pd.Series) -> pd.DataFrame:
        sizes, set_keys, set_parities, signatures = [], [], [], []
        for text in texts:
            found = shingles(text)
            hashes = np.sort(np.fromiter(map(xxh3_64_intdigest, found), np.uint64, len(found)))
            sizes.append(len(found))
            set_keys.append(xxh3_128_digest(hashes.tobytes()) if found else None)
            set_parities.append(parities(hashes))
            if found:
                signatures.append(signature(hashes))
        keys = iter(band_keys(np.array(signatures).reshape(len(signatures), BANDS * BAND_ROWS)))
        return pd.DataFrame({"n_shingles": sizes, "set_key": set_keys, "parities": set_parities,
                             "bands": [next(keys) if size else np.empty(0, np.int64) for size in sizes]})

    return prints(text.cast("binary"))


def confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(node, other)`` whose texts share enough shingles."""

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        # Many texts are compared with the same one.
        shingles_of = lru_cache(maxsize=1)(shingles)
        result = []
        for text, other in zip(left, right):
            a, b = shingles(text), shingles_of(other)
            shared = len(a & b) if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) else 0
            result.append(100 * shared >= percent * (len(a) + len(b) - shared))
        return pd.Series(result, dtype=bool)

    first = texts.select(F.col("doc_id").alias("node"), F.col("text").alias("__text"))
    second = texts.select(F.col("doc_id").alias("other"), F.col("text").alias("__other_text"))
    return (pairs.join(first, "node").join(second, "other")
            .where(similar("__text", "__other_text")).select("node", "other").distinct())


def linked_groups(candidates: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for all candidates that are linked with another one.  ``candidates(node, bands, about)`` name
    one text each, to be found in ``texts(doc_id, text)`` as UTF-8; ``about`` holds its set's size and parities."""
    in_bands = candidates.select("node", F.explode("bands").alias("band"))
    shared = in_bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    members = saved(in_bands.join(saved(shared.select("band", "first"), "bands"), "band"), "band-members")
    in_texts = members.select(F.col("node").alias("doc_id")).distinct()
    texts = saved(texts.join(in_texts, "doc_id", "left_semi"), "candidate-texts")
    about = candidates.select("node", "about")
    about_other = candidates.select(F.col("node").alias("other"), F.col("about").alias("about_other"))
    similar = may_be_similar("about", "about_other", percent)

    def links_of(pairs: DataFrame) -> DataFrame:
        open_pairs = pairs.join(about, "node").join(about_other, "other").where(similar).select("node", "other")
        return saved(confirmed(open_pairs, texts, percent), "links")

    def grouped() -> DataFrame:
        """Members with their group and that of the first one of their band."""
        groups = _components(links)
        firsts = groups.select(F.col("node").alias("first"), F.col("component").alias("first_component"))
        return members.join(groups, "node", "left").join(firsts, "first", "left").select(
            "band", "node", "first", F.coalesce("component", "node").alias("component"),
            F.coalesce("first_component", "first").alias("first_component"))

    links = links_of(members.where("node > first").groupBy("node").agg(F.min("first").alias("other")))
    apart = grouped().where("component != first_component")
    links = links.union(links_of(apart.select("node", F.col("first").alias("other")).distinct()))

    in_groups = saved(grouped(), "grouped-members")
    apart = saved(in_groups.where("component != first_component").select("band", "node", "component")
                  .join(about, "node"), "apart")
    others = saved(in_groups.join(apart.select("band").distinct(), "band", "left_semi")
                   .select("band", F.col("node").alias("other"), F.col("component").alias("other_component"))
                   .join(about_other, "other"), "others")
    pairs = (apart.join(others, (apart["band"] == others["band"]) & (F.col("component") != F.col("other_component"))
                        & similar)
             .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct())
    return _components(links.union(saved(confirmed(pairs, texts, percent), "links")))


def _components(links: DataFrame) -> DataFrame:
    edges = links.select(F.explode(F.array("node", "other")).alias("node"), F.col("other").alias("link"))
    return connected_components(edges.select("node"), edges)


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of ``documents(doc_id, text)``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    that can be reached over links) and ``kept``, whether it is the row's own."""
    prints = saved(documents.select("doc_id", set_prints(F.col("text")).alias("p"))
                   .select("doc_id", "p.*"), "shingle-sets")
    candidates = saved(prints.where("doc_id is not null and n_shingles > 0").groupBy("set_key")
                       .agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"),
                            F.min_by(F.struct(F.col("n_shingles").alias("size"), "parities"), "doc_id").alias("about")),
                       "candidates")
    groups = linked_groups(candidates, documents.select("doc_id", F.col("text").cast("binary").alias("text")), percent)
    component = F.coalesce("component", "node")
    by_set = saved(candidates.select("set_key", "node").join(groups, "node", "left")
                   .select("set_key", component.alias("component_id")), "groups")
    found = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return (prints.select("doc_id", "n_shingles", "set_key").join(by_set, "set_key", "left")
            .select("doc_id", "n_shingles", found.alias("component_id"), F.col("doc_id").eqNullSafe(found).alias("kept")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, and whether the document is the one to keep."""
    return near_duplicates(spark.read.parquet(table_path(root, "documents")))
