"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from permitflow.llm import near_duplicates as nd
from permitflow.sources.tables import table_path


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(ids: list[int], prints: list[int], max_bits: int = 3) -> dict[int, int]:
    parent = {p: p for p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    values = sorted(parent)
    array = np.array(values, np.uint64)
    for i, value in enumerate(values):
        for j in np.flatnonzero(np.bitwise_count(array[i + 1:] ^ np.uint64(value)) <= max_bits):
            parent[root(values[i + 1 + j])] = root(value)
    smallest: dict[int, int] = {}
    for doc, value in zip(ids, prints):
        smallest[root(value)] = min(doc, smallest.get(root(value), doc))
    return {value: smallest[root(value)] for value in values}


def test_documents_match_comparison_of_all_pairs(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(corpus, "documents")).collect()}
    prints = {doc: plain_fingerprint(text) for doc, text in texts.items()}
    expected = plain_components(list(prints), list(prints.values()))
    for row in nd.document_near_duplicates(spark, corpus).collect():
        assert int(row.fingerprint, 16) == prints[row.doc_id]
        assert row.component_id == expected[prints[row.doc_id]]


def test_pairs_are_complete_and_unique(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(8):
            flipped = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                flipped ^= 1 << bit
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for max_bits in (1, 2, 3, 5):
        found = [tuple(r) for r in nd.close_pairs(prints, max_bits).collect()]
        expected = {(a, b) for a in values for b in values
                    if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= max_bits}
        assert len(found) == len(set(found)) and set(found) == expected


def test_signatures_are_joined_by_shuffle_however_few_the_fingerprints(spark, capsys):
    nd.close_pairs(spark.range(1000).toDF("fingerprint")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark, odd_documents, no_documents):
    kept = nd.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    assert ids.count(3) == 2  # the repeated row once, the other text under its id too
    assert ids.count(None) == 1 and 0 in ids and 1 not in ids and 2 not in ids
    assert nd.drop_near_duplicates(no_documents).count() == 0
