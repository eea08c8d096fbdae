"""Toxic documents by a weighted lexicon.

Texts are folded first: lower case, letters that look alike across scripts
become Latin, and digits or signs inside a word become the letters they stand
for.  One pass of an Aho-Corasick automaton finds every lexicon entry at the
start of a word; an entry inside an exception phrase does not count.  The sum
of the entries' weights is divided by the text's length in words.

The lexicon is learned: word beginnings and whole words that labelled toxic
documents hold far more often than others, weighted by log odds.  An entry needs
several different usages (the word with its two neighbours), so a toxic text that
was copied many times doesn't put its harmless words on the list.  Exception
phrases are learned as well: two words, one of them listed, that stand in clean
documents far more often than the listed word does.  Scores are scaled so that 0.5
is the rate that best parts the labelled documents.

NULL and empty texts score 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
import math
import re

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.sources.tables import table_path

# Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("аеорсухіјѕһԁԛԝкмтвнαοερτυχικν", "aeopcyxijshdqwkmtbhaoeptuxikv"))
# Signs written for letters inside words.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Harmless phrases that hold words a lexicon may list; more are learned.
EXCEPTIONS = ("clown fish", "trash can", "trash bin", "sore loser", "pond scum")

# Labelled documents used for fitting, at most.
FIT_DOCUMENTS = 20_000
SHORTEST, LONGEST = 4, 10
# An entry must occur in so many labelled toxic documents, and in so many different usages there.
MIN_DOCUMENTS = 5
MIN_LOG_ODDS = 3.0
# Bound on the chance that documents drawn at random are toxic as often as an entry's.
MAX_CHANCE = 1e-5

_LOOK_ALIKE = str.maketrans(HOMOGLYPHS)
# A sign next to a letter stands for a letter; $ and @ only before one.
_DISGUISED = re.compile(r"[013457@$](?=[a-z])|(?<=[a-z])[013457]")
_WORD = re.compile(r"[^\W_]+")


def folded_words(text: str | None) -> list[str]:
    """The words of a text after folding."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_LOOK_ALIKE)
    text = _DISGUISED.sub(lambda match: SUBSTITUTES[match[0]], text)
    return _WORD.findall(text)


@dataclass(frozen=True)
class Lexicon:
    """Entries are words (ending in a space) or word beginnings, with weights.
    ``cutoff`` is the weight per word that scores 0.5."""
    weights: dict[str, float]
    cutoff: float = 1.0
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase), None))
        if len(found):
            found.make_automaton()
        return found

    def rate(self, text: str | None) -> float:
        """Weight of the entries found, per word."""
        words = folded_words(text)
        if not words or not len(self.automaton):
            return 0.0
        best: dict[int, float] = {}  # where a word starts: its heaviest entry
        excepted: list[tuple[int, int]] = []
        for end, (length, weight) in self.automaton.iter(f" {' '.join(words)} "):
            if weight is None:
                excepted.append((end - length, end))
            else:
                start = end - length + 1
                best[start] = max(weight, best.get(start, 0.0))
        excepted.sort(reverse=True)
        total, covered = 0.0, 0  # exceptions that begin at or before a word reach up to ``covered``
        for start, weight in sorted(best.items()):
            while excepted and excepted[-1][0] <= start:
                covered = max(covered, excepted.pop()[1])
            if start >= covered:
                total += weight
        return total / len(words)

    def score(self, text: str | None) -> float:
        """0 to 1; 0.5 and more is toxic."""
        rate = self.rate(text)
        return rate / (rate + self.cutoff) if rate else 0.0


def entries_of(text: str | None) -> set[str]:
    """What a text offers the lexicon: its words and their beginnings."""
    found = set()
    for word in set(folded_words(text)):
        found.add(word + " ")
        found.update(word[:length] for length in range(SHORTEST, min(LONGEST, len(word)) + 1))
    return found


def choose_entries(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Weights of the entries worth keeping from ``counts(entry, toxic, clean)``,
    the numbers of documents that hold each.  Of a word and its beginnings the
    longest stays that nearly all toxic documents with a shorter one hold too."""
    odds = np.log((counts["toxic"] + 0.5) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))
    known = {row[0]: row[1:] for row in zip(counts["entry"], counts["toxic"], odds)}
    too_short = {entry[:length] for entry, (held, _) in known.items() for length in range(SHORTEST, len(entry))
                 if entry[:length] in known and held >= 0.9 * known[entry[:length]][0]}
    weights: dict[str, float] = {}
    for entry, (held, weight) in sorted(known.items()):
        shorter = max((weights.get(entry[:length], 0.0) for length in range(SHORTEST, len(entry))), default=0.0)
        if weight > max(MIN_LOG_ODDS, shorter) and entry not in too_short:
            weights[entry] = float(weight)
    return weights


def significant(part: Column, rest: Column, all_parts: Column, all_rest: Column) -> Column:
    """Whether ``part`` of ``part + rest`` is too much for chance (Chernoff's bound), given both numbers overall."""

    def surprise(held: Column, overall: Column) -> Column:
        expected = F.log(F.greatest(overall, F.lit(1)) / F.greatest(all_parts + all_rest, F.lit(1)))
        return F.when(held > 0, held * (F.log(held / (part + rest)) - expected)).otherwise(0.0)

    return surprise(part, all_parts) + surprise(rest, all_rest) > -math.log(MAX_CHANCE)


def usages(labelled: DataFrame, entries: set[str]) -> DataFrame:
    """The different usages of lexicon entries in ``labelled(text, toxic)``: ``entry``, ``before``, ``word`` and
    ``after`` (empty at the ends of a text), with 1 in ``toxic`` or ``clean`` if such a document has it.  Each
    document gives one usage of an entry, the first in alphabetical order, which copies have in common."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = set()
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = ["", *folded_words(text), ""]
                first: dict[str, tuple[str, str, str]] = {}
                for usage in zip(words, words[1:], words[2:]):
                    word = usage[1]
                    beginnings = (word[:length] for length in range(SHORTEST, min(LONGEST, len(word)) + 1))
                    for entry in (word + " ", *beginnings):
                        if entry in entries:
                            first[entry] = min(usage, first.get(entry, usage))
                found.update((entry, *usage, int(toxic > 0), int(toxic <= 0)) for entry, usage in first.items())
            yield pd.DataFrame(list(found), columns=["entry", "before", "word", "after", "toxic", "clean"])

    schema = "entry string, before string, word string, after string, toxic long, clean long"
    return (labelled.select("text", "toxic").mapInPandas(find, schema).groupBy("entry", "before", "word", "after")
            .agg(F.max("toxic").alias("toxic"), F.max("clean").alias("clean")))


def harmless_phrases(used: DataFrame) -> list[str]:
    """Phrases of a listed word and a neighbour that are clean far more often than the word is, from its ``usages``."""
    used = used.select("before", "word", "after", "toxic", "clean").distinct()
    overall = used.groupBy("word").agg(F.sum("toxic").alias("all_toxic"), F.sum("clean").alias("all_clean"))
    pairs = F.array(F.when(F.col("before") != "", F.concat_ws(" ", "before", "word")),
                    F.when(F.col("after") != "", F.concat_ws(" ", "word", "after")))
    phrases = (used.select("word", "toxic", "clean", F.explode(F.array_compact(pairs)).alias("phrase"))
               .groupBy("word", "phrase").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
               .where((F.col("clean") >= MIN_DOCUMENTS) & (F.col("clean") > F.col("toxic"))).join(overall, "word"))
    more_often = F.col("clean") * F.col("all_toxic") > F.col("toxic") * F.col("all_clean")
    chosen = phrases.where(more_often & significant(*map(F.col, ("clean", "toxic", "all_clean", "all_toxic"))))
    return sorted({row.phrase for row in chosen.select("phrase").collect()})


def best_cutoff(rates: np.ndarray, toxic: np.ndarray) -> float:
    """The rate that parts toxic documents from others with the fewest errors,
    in the middle (on a log scale) of the gap where it lies."""
    order = np.argsort(rates, kind="stable")
    rates, toxic = rates[order], toxic[order]
    errors = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum(~toxic[::-1])[::-1], [0]])
    possible = np.flatnonzero(np.concatenate([[False], (rates[1:] > rates[:-1]), [False]])) if len(rates) else []
    if not len(possible):
        return 1.0
    at = possible[np.argmin(errors[possible])]
    return float(np.sqrt(max(rates[at - 1], rates[at] / 100) * rates[at]))


def fit_lexicon(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> Lexicon:
    """Learn from at most ``fit_documents`` labelled documents, chosen by a hash
    of their id; ``labels(doc_id, toxic)`` has 1 for toxic documents."""
    sample = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    # The sample's size is bounded by fit_documents, so it may be broadcast.
    labelled = (documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
                .select("text", "toxic").persist())

    def holding(part: DataFrame, name: str) -> DataFrame:
        """Documents of ``part`` that hold each entry."""

        def count_entries(batches):
            for batch in batches:
                counts: Counter = Counter()
                for text in batch["text"]:
                    counts.update(entries_of(text))
                yield pd.DataFrame({"entry": pd.Series(list(counts), dtype=object), "n": list(counts.values())})

        return part.select("text").mapInPandas(count_entries, "entry string, n long").groupBy("entry").agg(
            F.sum("n").alias(name))

    toxic, clean = labelled.agg(F.count_if(F.col("toxic") > 0), F.count_if(F.col("toxic") <= 0)).first()
    candidates = holding(labelled.where("toxic > 0"), "toxic").where(F.col("toxic") >= MIN_DOCUMENTS)
    counted = (candidates.join(holding(labelled.where("toxic <= 0"), "clean"), "entry", "left")
               .fillna(0, "clean").where(significant(F.col("toxic"), F.col("clean"), F.lit(toxic), F.lit(clean)))
               .toPandas())
    weights = choose_entries(counted, toxic, clean)
    used = usages(labelled, set(weights)).persist()
    varied = used.groupBy("entry").agg(F.sum("toxic").alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("entry")
    weights = {entry: weights[entry] for entry in sorted(row.entry for row in varied.collect())}
    phrases = harmless_phrases(used.where(F.col("entry").isin(list(weights))))
    lexicon = Lexicon(weights, exceptions=tuple(dict.fromkeys([*EXCEPTIONS, *phrases])))
    rates = labelled.select("toxic", rate_column(lexicon).alias("rate")).toPandas()
    used.unpersist()
    labelled.unpersist()
    return replace(lexicon, cutoff=best_cutoff(rates["rate"].to_numpy(float), rates["toxic"].to_numpy() > 0))


def rate_column(lexicon: Lexicon, text: str = "text") -> Column:
    @F.pandas_udf("double")
    def rates(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.rate(text) for text in texts], dtype="float64")

    return rates(text)


def toxicity(lexicon: Lexicon, text: str = "text") -> Column:
    """The score of a text column."""
    rate = rate_column(lexicon, text)
    return F.coalesce(rate / (rate + lexicon.cutoff), F.lit(0.0))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their id; never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document by a lexicon learned from the labelled
    documents that are not held out."""
    documents, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    lexicon = fit_lexicon(documents, labels.where(~held_out()))
    return (documents.select("doc_id", held_out().alias("held_out"), toxicity(lexicon).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
