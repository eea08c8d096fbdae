"""Toxicity on held-out labels, and folding, exceptions and odd rows.  The insults are test material."""

from __future__ import annotations

import random
import time

from permitflow.llm import toxicity as tx
from permitflow.sources.tables import table_path


def test_held_out_accuracy(spark, corpus):
    labels = spark.read.parquet(table_path(corpus, "labels"))
    rows = tx.document_toxicity(spark, corpus).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and sum(r.toxic == r.predicted for r in rows) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_folding_exceptions_and_length():
    lexicon = tx.Lexicon({"idiot ": 5.0, "moro": 3.0, "clown ": 4.0}, cutoff=0.5)
    assert lexicon.rate("You IDIOT!") == 2.5
    assert lexicon.rate("y0u 1d10t") == lexicon.rate("you іdіоt") == 2.5  # digits; Cyrillic letters
    assert lexicon.rate("idiots") == 0 and lexicon.rate("morons") == 3
    assert lexicon.rate("a clown fish") == 0 and lexicon.rate("a clown fishes") > 0
    assert lexicon.score("moron " + "fine " * 99) < 0.5 < lexicon.score("moron")
    assert lexicon.score(None) == lexicon.score("") == tx.Lexicon({}).score("idiot") == 0


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 0), (5, None)], "doc_id long, toxic int")
    for documents in (odd_documents, no_documents):
        lexicon = tx.fit_lexicon(documents, labels)
        scored = documents.select(tx.toxicity(lexicon).alias("s"))
        assert scored.where("s = 0").count() == documents.count()


def test_rare_insults_count(spark):
    # 10 of 400 toxic documents hold the rarer word.
    insults = ["blockhead"] * 10 + ["numskull"] * 390
    texts = [f"you {i} {word} there" for i, word in enumerate(insults)] + ["you are there"] * 1600
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = tx.fit_lexicon(documents, documents.selectExpr("doc_id", "int(doc_id < 400) as toxic"))
    assert lexicon.score("what a blockhead") >= 0.5 and lexicon.score("what a numskull") >= 0.5
    assert lexicon.score("you are there") == 0


def test_copies_do_not_teach_harmless_words(spark):
    # 300 toxic documents in different words, and one more that was copied 40 times.
    toxic = [f"well {i} numskull {i} there" for i in range(300)] + ["quarterly gardening numskull bulletin"] * 40
    texts = toxic + [f"note {i} about nothing" for i in range(1500)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = tx.fit_lexicon(documents, documents.selectExpr("doc_id", f"int(doc_id < {len(toxic)}) as toxic"))
    assert lexicon.score("what a numskull") >= 0.5
    assert lexicon.score("the quarterly gardening bulletin") == 0


def test_exceptions_are_learned_from_clean_documents(spark):
    toxic = [f"well {i} donkey {i} there" for i in range(300)]
    clean = [f"the {i} donkey sanctuary" for i in range(20)] + [f"note {i} about nothing" for i in range(3000)]
    documents = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    lexicon = tx.fit_lexicon(documents, documents.selectExpr("doc_id", "int(doc_id < 300) as toxic"))
    assert "donkey sanctuary" in lexicon.exceptions
    assert lexicon.score("our donkey sanctuary opens") == 0 and lexicon.score("what a donkey") >= 0.5


def test_rates_match_looking_at_every_word():
    # A made-up lexicon: words end in a space, the others are beginnings.
    lexicon = tx.Lexicon({"clown ": 2.0, "trash": 3.0, "fish": 1.0, "trashy ": 5.0})
    words = ["clown", "fish", "trash", "can", "trashy", "pond", "scum", "bin"]
    chance = random.Random(4)
    for _ in range(300):
        text = [chance.choice(words) for _ in range(chance.randrange(1, 12))]
        excepted = {i + k for phrase in tx.EXCEPTIONS for i in range(len(text)) for k in range(len(phrase.split()))
                    if text[i:i + len(phrase.split())] == phrase.split()}
        expected = sum(max((w for entry, w in lexicon.weights.items() if f"{word} ".startswith(entry)), default=0)
                       for i, word in enumerate(text) if i not in excepted)
        assert lexicon.rate(" ".join(text)) == expected / len(text), text


def test_many_exceptions_take_linear_time():
    start = time.process_time()
    assert tx.Lexicon({"clown ": 2.0}).rate("clown fish " * 100_000) == 0
    assert time.process_time() - start < 5
