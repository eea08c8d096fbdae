"""Licence notices in documents, by diagonal voting.

Every run of ``GRAM`` words of a document is hashed; so is every such run of the
licence wordings (the templates).  An equality join of both gives the places where
document and template agree.  A copy of a template puts its matches on one
diagonal (document position minus template position), so matches vote for their
diagonal.  A word added or missing moves the rest of a copy to a neighbouring
diagonal; neighbours are merged and their votes added.

Copies with enough votes are verified word by word: a word changed, added or
missing costs that word only.  A span counts if it shows enough of the template's
words, among them ``GRAM`` in a row, and all those that tell its licence from others.
Where copies of several
templates overlap, the one that shows most words stands: a notice of the Lesser
GPL holds most words of one of the GPL, but not the other way round.

Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased.
NULL and empty texts have no words; repeated rows give repeated results.
"""

from __future__ import annotations

from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from permitflow.session import saved
from permitflow.sources.tables import table_path

GRAM = 3
# A span must show this share of its template's words.
MIN_COVERAGE = 0.8
# Diagonals that differ by no more than this belong to one copy.
MAX_SHIFT = 4
# Matches no further apart than this lie in one passage, which has so many more words on both sides.
PASSAGE_GAP, PASSAGE_MARGIN = 40, 12

# Phrases that name a licence; they count only where all words stand in a row.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
# Wordings of common licences and of notices that name them.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction including without limitation "
            "the rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mit", "released under the mit license"),
    ("mit", "released under an mit license"),
    ("mit", "licensed under an mit license"),
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software "
              "and accompanying documentation covered by this license"),
    ("boost", "distributed under the boost software license version 1 0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted provided that the above copyright notice and this permission notice appear in all copies"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
                 "with the license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-2", "licensed under the mozilla public license 2 0"),
    ("mpl-2", "licensed under the mozilla public license version 2 0"),
]
# The GNU licences' names, and how their notices refer to them.
GNU = {"gpl": "gnu general public license", "lgpl": "gnu lesser general public license",
       "agpl": "gnu affero general public license"}
for _label, _name in GNU.items():
    NOTICES += [(_label, "is free software you can redistribute it and or modify it under the terms of the "
                         f"{_name} as published by the free software foundation"),
                (f"{_label}-3", f"licensed under the {_name} version 3"),
                (f"{_label}-2", f"licensed under the {_name} version 2"),
                (f"{_label}-3", f"licensed under the gnu {_label} version 3")]
# Creative Commons licences by what their names add to "attribution".
CREATIVE_COMMONS = {"sa": "sharealike", "nc": "noncommercial", "nd": "noderivatives", "nc-sa": "noncommercial sharealike",
                    "nc-nd": "noncommercial noderivatives"}
NOTICES += [(f"cc-by-{_label}", f"licensed under a creative commons attribution {_name}")
            for _label, _name in CREATIVE_COMMONS.items()]
# Identifiers of the software package data exchange format, by label.
IDENTIFIERS = {"mit": ["mit"], "apache-2": ["apache 2 0"], "bsd": ["bsd 2 clause", "bsd 3 clause"], "isc": ["isc"],
               "mpl-2": ["mpl 2 0"], "boost": ["bsl 1 0"]}
IDENTIFIERS |= {f"{_label}-{_version}": [f"{_label} {_version} {_minor}"] for _label, _version, _minor in (
    ("gpl", 2, 0), ("gpl", 3, 0), ("lgpl", 2, 1), ("lgpl", 3, 0), ("agpl", 3, 0))}
NOTICES += [(_label, f"spdx license identifier {_name}") for _label, _names in IDENTIFIERS.items() for _name in _names]

TELLING = set(("released mit boost apache gnu gpl lgpl agpl lesser affero 2 3 mozilla mpl bsd isc bsl identifier "
               + " ".join(CREATIVE_COMMONS.values())).encode().split())

_OTHER_BYTES = bytes(b for b in range(128) if not (chr(b).isdigit() or chr(b).isalpha()))
_TO_WORDS = bytes.maketrans(_OTHER_BYTES, b" " * len(_OTHER_BYTES))


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").lower().translate(_TO_WORDS).split()


def rolling_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each run of ``GRAM`` words."""
    codes = np.fromiter(map(crc32, words), np.uint64, len(words))
    hashes = np.zeros(max(0, len(words) - GRAM + 1), np.uint64)
    for i in range(GRAM):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + len(hashes)]
    return hashes.view(np.int64)


class Template(NamedTuple):
    label: str
    words: list[bytes]
    exact: bool

    def least_votes(self) -> int:
        """Fewest word runs that a copy can share with the template: each word that differs breaks up to ``GRAM``."""
        runs = len(self.words) - GRAM + 1
        return runs if self.exact else max(1, runs - GRAM * int((1 - MIN_COVERAGE) * len(self.words)))

    def copy_in(self, words: list[bytes], first: int, last: int) -> tuple[int, int, int] | None:
        """Words shown, start and end of the copy between two diagonals, if there is one."""
        size = len(self.words)
        if self.exact:
            same = first >= 0 and words[first:first + size] == self.words
            return (size, first, first + size) if same else None
        low = max(0, first - MAX_SHIFT)
        window = words[low:last + size + MAX_SHIFT]
        blocks = SequenceMatcher(None, self.words, window, autojunk=False).get_matching_blocks()[:-1]
        shown = [word for block in blocks for word in self.words[block.a:block.a + block.size]]
        if len(shown) < MIN_COVERAGE * size or set(self.words) & TELLING - set(shown):
            return None
        return len(shown), low + blocks[0].b, low + blocks[-1].b + blocks[-1].size


@lru_cache(maxsize=1)
def templates() -> list[Template]:
    return ([Template(label, text.encode().split(), True) for label, text in PHRASES.items()]
            + [Template(label, text.encode().split(), False) for label, text in NOTICES])


def template_runs() -> pd.DataFrame:
    """Every word run of every template, with its position there."""
    return pd.DataFrame([(int(code), number, place, template.exact, template.least_votes())
                         for number, template in enumerate(templates())
                         for place, code in enumerate(rolling_hashes(template.words))],
                        columns=["hash", "template", "place", "exact", "least_votes"])


def passages(words: list[bytes], known: np.ndarray) -> list[dict]:
    """The parts of a text that share word runs with the templates, whose hashes are ``known`` (in order)."""
    hashes = rolling_hashes(words)
    at = np.flatnonzero(known[np.searchsorted(known, hashes).clip(max=len(known) - 1)] == hashes)
    found = []
    for part in np.split(at, np.flatnonzero(np.diff(at) > PASSAGE_GAP) + 1):
        if len(part):
            start = max(0, int(part[0]) - PASSAGE_MARGIN)
            found.append({"start": start, "words": b" ".join(words[start:part[-1] + GRAM + PASSAGE_MARGIN]),
                          "hits": [{"position": int(i) - start, "hash": int(hashes[i])} for i in part]})
    return found


def standing(copies: list[dict]) -> list[dict]:
    """All exact phrases, and of other copies that overlap the one that shows most words."""
    chosen = [copy for copy in copies if copy["exact"]]
    taken: list[tuple[int, int]] = []
    for copy in sorted((copy for copy in copies if not copy["exact"]),
                       key=lambda c: (-c["shown"], -c["coverage"], c["start"], c["label"])):
        if all(copy["end"] <= start or copy["start"] >= end for start, end in taken):
            taken.append((copy["start"], copy["end"]))
            chosen.append(copy)
    return chosen


COPY = "struct<label:string,exact:boolean,start:int,end:int,coverage:double,shown:int>"


def license_spans(documents: DataFrame) -> DataFrame:
    """Verified copies of licence wording in ``documents(doc_id, text)``.

    ``row`` tells rows apart, ``start`` and ``end`` are word positions (end
    exclusive), ``coverage`` is the share of the template's words found,
    ``exact`` marks the phrases of ``PHRASES``.  A document without any copy
    has one row with NULL in these columns.
    """
    runs = template_runs()
    known = np.sort(runs["hash"].unique())

    @F.pandas_udf("n_words long, passages array<struct<start:int,words:binary,hits:array<struct<position:int,hash:long>>>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        split = [words_of(text) for text in texts]
        return pd.DataFrame({"n_words": [len(words) for words in split],
                             "passages": [passages(words, known) for words in split]})

    @F.pandas_udf(COPY)
    def verified(words: pd.Series, start: pd.Series, template: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for text, offset, number, low, high in zip(words, start, template, first, last):
            tested = templates()[number]
            copy = tested.copy_in(text.split(), low, high)
            rows.append((None,) * 6 if copy is None else (
                tested.label, tested.exact, offset + copy[1], offset + copy[2], copy[0] / len(tested.words), copy[0]))
        return pd.DataFrame(rows, columns=["label", "exact", "start", "end", "coverage", "shown"], dtype=object)

    @F.pandas_udf(f"array<{COPY}>")
    def chosen(copies: pd.Series) -> pd.Series:
        return pd.Series([standing(list(found)) for found in copies])

    rows = saved(documents.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                  scanned(F.col("text").cast("binary")).alias("found"))
                 .select("row", "doc_id", "found.*"), "licence-passages")
    parts = rows.select("row", F.posexplode("passages").alias("part", "passage"))
    matches = (parts.select("row", "part", F.explode("passage.hits").alias("hit"))
               .join(F.broadcast(documents.sparkSession.createDataFrame(runs)), F.col("hit.hash") == F.col("hash")))
    copy_of = ["row", "part", "template", "exact", "least_votes"]
    votes = (matches.groupBy(*copy_of, (F.col("hit.position") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes")))
    along = Window.partitionBy("row", "part", "template").orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(along)
    begins = F.col("exact") | shift.isNull() | (shift > MAX_SHIFT)
    candidates = (votes.withColumn("copy", F.sum(begins.cast("int")).over(along)).groupBy(*copy_of, "copy")
                  .agg(F.min("diagonal").alias("first"), F.max("diagonal").alias("last"), F.sum("votes").alias("votes"))
                  .where("votes >= least_votes"))
    copies = (candidates.join(parts.select("row", "part", "passage.start", "passage.words"), ["row", "part"])
              .select("row", verified("words", "start", "template", "first", "last").alias("copy"))
              .where("copy.label is not null").groupBy("row").agg(F.collect_set("copy").alias("copies")))
    return (rows.select("row", "doc_id", "n_words").join(copies, "row", "left")
            .select("row", "doc_id", "n_words", F.explode_outer(F.when(F.col("copies").isNotNull(), chosen(
                F.coalesce("copies", F.array().cast(f"array<{COPY}>"))))).alias("span"))
            .select("row", "doc_id", "n_words", "span.*").drop("shown"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels of every document, with the number of phrases that name
    one and the first and last word position where such a phrase starts."""
    spans = license_spans(spark.read.parquet(table_path(root, "documents")))

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return (spans.groupBy("row", "doc_id", "n_words")
            .agg(F.count_if("exact").alias("n_base"),
                 F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
                 labels(F.col("exact")).alias("base_labels"), labels(F.lit(True)).alias("labels"),
                 F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
            .drop("row"))
