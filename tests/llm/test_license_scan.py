"""Licence phrases against a search of the word list; notices with small changes."""

from __future__ import annotations

import re

from permitflow.llm import license_scan as ls
from permitflow.sources.tables import table_path


def plain_search(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    places = [(i, label) for label, phrase in ls.PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_match_plain_search(spark, corpus):
    texts = {r.doc_id: r.text for r in spark.read.parquet(table_path(corpus, "documents")).collect()}
    rows = ls.document_licenses(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_base for row in rows)
    for row in rows:
        assert tuple(row)[1:6] == plain_search(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_changed_notice_repeated_phrases_and_odd_rows(spark, odd_documents, no_documents):
    notice = next(text for label, text in ls.NOTICES if label == "bsd")
    rows = [(100, "Intro. " + notice.replace("are permitted", "are hereby permitted")),  # one word more
            (101, "Under the MIT License, under the MIT license; CC-BY-NC"), (102, "under the mit"),
            (103, " ".join(notice.split()[:10]))]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    spans = ls.license_spans(documents).where("label is not null").collect()
    assert sorted((r.doc_id, r.label, r.exact, r.start) for r in spans) == [
        (100, "bsd", False, 1), (101, "cc-by-nc", True, 8), (101, "mit", True, 0), (101, "mit", True, 4)]
    assert ls.license_spans(documents).select("row").distinct().count() == documents.count()
    assert ls.license_spans(no_documents).count() == 0


CASES = {
    "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 license": "cc-by-nc-sa",
    "Distributed under a Creative Commons Attribution-NonCommercial license": "cc-by-nc",
    "Licensed under GNU General Public License version 3": "gpl-3",
    "licensed under the GNU General Public License version 2": "gpl-2",
    "Released under an MIT license": "mit", "Licensed under an MIT license": "mit",
    "Released under the BSD license": "", "A word on the license of this film": "",
    "Licensed under the Mozilla Public License 2.0": "mpl-2",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "SPDX-License-Identifier: MIT": "mit",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license": "boost",
}


def plain_labels(text: str | None) -> str:
    """Tries every template at every place, without hashes, votes or passages."""
    words = ls.words_of((text or "").encode())
    found = []
    for template in ls.templates():
        if not set(template.words) & set(words):
            continue
        for at in range(-5, len(words)):
            copy = template.copy_in(words, at, at)
            if copy:
                found.append({"label": template.label, "exact": template.exact, "shown": copy[0], "start": copy[1],
                              "end": copy[2], "coverage": copy[0] / len(template.words)})
    return ",".join(sorted({copy["label"] for copy in ls.standing(found)}))


def test_notices_get_the_label_of_their_licence(spark):
    filler = "plain words about something else entirely " * 20
    rows = list(enumerate([*CASES, *(f"{filler}{text}. {filler}" for text in CASES)]))
    spans = ls.license_spans(spark.createDataFrame(rows, "doc_id long, text string")).where("not exact").collect()
    found = {i: ",".join(sorted({s.label for s in spans if s.doc_id == i})) for i, _ in rows}
    assert [found[i] for i, _ in rows] == [*CASES.values()] * 2


def test_labels_match_trying_every_template_at_every_place(spark, corpus):
    documents = spark.read.parquet(table_path(corpus, "documents")).where("length(text) < 1500").limit(150)
    texts = [r.text for r in documents.collect()] + [f"{text} {text}" for text in CASES]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = {i: set() for i in range(len(texts))}
    for span in ls.license_spans(frame).where("label is not null").collect():
        labels[span.doc_id].add(span.label)
    assert [",".join(sorted(labels[i])) for i in range(len(texts))] == list(map(plain_labels, texts))
