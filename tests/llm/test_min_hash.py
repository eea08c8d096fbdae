"""MinHash near-duplicates against comparing all shingle sets."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from permitflow.llm import min_hash as mh
from permitflow.sources.tables import table_path


def shingle_set(text: str | None) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def expected(documents: list[tuple]) -> list[tuple]:
    """All links by an index of shingles, for distinct ids."""
    sets = {doc_id: shingle_set(text) for doc_id, text in documents}
    component = {doc_id: doc_id for doc_id in sets}

    def root(node):
        while component[node] != node:
            node = component[node]
        return node

    index = defaultdict(list)
    for doc_id in sorted(sets):
        for other, common in Counter(o for s in sets[doc_id] for o in index[s]).items():
            if 100 * common >= 80 * len(sets[doc_id] | sets[other]):
                a, b = sorted((root(doc_id), root(other)))
                component[b] = a
        for s in sets[doc_id]:
            index[s].append(doc_id)
    return sorted((i, len(s), root(i), root(i) == i) for i, s in sets.items())


def test_documents_match_comparing_all_pairs(spark, corpus):
    documents = spark.read.parquet(table_path(corpus, "documents"))
    found = sorted(map(tuple, mh.document_near_duplicates(spark, corpus).collect()))
    assert found == expected([(r.doc_id, r.text) for r in documents.collect()])
    assert any(not row[3] for row in found)


def test_chains_and_large_groups_of_near_copies(spark):
    # Made-up texts: each changes one more word of the last one, so that far ones are linked only over others.
    chance = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(150):
        rows.append((1000 - i, " ".join(words)))
        words[chance.randrange(60)] = f"v{i}"
    base = [f"x{i}" for i in range(40)]
    for i in range(150):
        copy = list(base)
        copy[chance.randrange(40)] = f"y{i}"
        rows.append((i, " ".join(copy)))
    found = mh.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_coordinates_agree_as_often_as_sets_overlap():
    random_sets = np.random.default_rng(1).integers(0, 2 ** 63, (200, 500)).astype(np.uint64)
    agreeing = [np.mean(mh.signature(s[:400]) == mh.signature(s[100:])) for s in random_sets]
    assert abs(np.mean(agreeing) - 300 / 500) < 0.02


def test_parities_rule_out_only_dissimilar_sets(spark):
    random_numbers = np.random.default_rng(2)
    rows = []
    for size in (3, 40, 300, 2000):
        for shift in range(0, size, max(1, size // 20)):
            hashes = random_numbers.integers(0, 2 ** 64, size + shift, np.uint64)
            a, b = hashes[:size], hashes[shift:]
            rows.append((*[(size, mh.parities(h).tolist()) for h in (a, b)], (size - shift) / (size + shift)))
    frame = spark.createDataFrame(rows, ", ".join(f"{n} struct<size: long, parities: array<long>>" for n in "ab")
                                  + ", similarity double")
    found = frame.select("similarity", mh.may_be_similar("a", "b", 80).alias("open")).collect()
    assert all(row.open for row in found if row.similarity >= 0.8)
    assert not any(row.open for row in found if row.similarity < 0.5)


def test_odd_documents(spark, odd_documents, no_documents):
    found = {(row.doc_id, row.n_shingles): row for row in mh.near_duplicates(odd_documents).collect()}
    assert mh.near_duplicates(odd_documents).count() == odd_documents.count()
    assert all(found[i, 0].component_id == i and found[i, 0].kept for i in (0, 1, 2))
    assert found[None, 1].component_id is None and found[None, 1].kept
    assert mh.near_duplicates(no_documents).count() == 0
