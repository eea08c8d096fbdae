"""Quality filter: a learned, readable decision list over text statistics.

Every document gets counts that need no model (words, symbols, repeated lines
and passages).  From a labelled sample, sequential covering learns rules that
recognise bad documents: grow a conjunction of thresholds on part of the
sample, prune it on the rest, keep it if it is precise enough there, take away
what it covers, and repeat.  The result is an ordered list of conditions that
becomes one Spark ``CASE`` expression.

NULL and empty texts have zero words and fail the base rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.sources.tables import table_path

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Labelled documents used for fitting, at most.
FIT_DOCUMENTS = 20_000

STATISTICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_lines long, n_capitals long, n_exclamations long, n_echoes long")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more."""
    places = len(words) - window + 1
    if places < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(places, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + places]
    order = np.argsort(rolled)
    ranked = rolled[order]
    same = ranked[1:] == ranked[:-1]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.unique(np.concatenate([order[1:][same], order[:-1][same]]))
    steps[found] += 1
    steps[found + window] -= 1
    return int((np.cumsum(steps) > 0).sum())


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` for one text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]

    def count(characters: bytes) -> int:
        return len(raw) - len(raw.translate(None, characters))

    return (len(words), len(text) - count(WHITE_SPACE), count(SYMBOLS), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), count(CAPITALS), raw.count(b"!"),
            sum(map(eq, words, words[1:])))


def with_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` with a struct column ``text_statistics``."""

    @F.pandas_udf(STATISTICS)
    def statistics(texts: pd.Series) -> pd.DataFrame:
        names = [field.split()[0] for field in STATISTICS.split(", ")]
        return pd.DataFrame([text_statistics(text) for text in texts], columns=names, dtype="int64")

    return documents.withColumn("text_statistics", statistics("text"))


def _stat(name: str) -> Column:
    return F.col(f"text_statistics.{name}")


def features() -> dict[str, Column]:
    """What rules may test: statistics relative to the text's length."""
    words, lines = F.greatest(_stat("n_words"), F.lit(1)), F.greatest(_stat("n_lines"), F.lit(1))
    return {
        "n_words": _stat("n_words").cast("double"),
        "word_length": _stat("word_chars") / words,
        "symbols_per_word": _stat("n_symbols") / words,
        "dup_line_share": _stat("n_dup_lines") / lines,
        "repeat_share": _stat("n_repeat_words") / words,
        "capitals_per_word": _stat("n_capitals") / words,
        "exclamations_per_word": _stat("n_exclamations") / words,
        "echo_share": _stat("n_echoes") / words,
    }


def base_failed() -> Column:
    """Too short, or more than the allowed share of repeated passages."""
    return ((_stat("n_words") < MIN_WORDS)
            | (100 * _stat("n_repeat_words") > MAX_REPEAT_PERCENT * _stat("n_words")))


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""
    feature: int
    above: bool
    threshold: float

    def holds(self, values: np.ndarray) -> np.ndarray:
        column = values[:, self.feature]
        return column > self.threshold if self.above else column <= self.threshold


Rule = list[Condition]


def covers(rule: Rule, values: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, (c.holds(values) for c in rule), np.ones(len(values), bool))


def _best_condition(values: np.ndarray, bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain (as in FOIL): bad rows
    still covered, times the rise of the log share of bad rows."""
    best, found = 0.0, None
    before = np.log2(bad.mean())
    for feature in range(values.shape[1]):
        order = np.argsort(values[:, feature], kind="stable")
        column, hits = values[order, feature], np.cumsum(bad[order])
        cuts = np.flatnonzero(column[1:] > column[:-1])  # between two different values
        if not len(cuts):
            continue
        for above in (False, True):
            covered = len(column) - 1 - cuts if above else cuts + 1
            positives = hits[-1] - hits[cuts] if above else hits[cuts]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = np.where(positives > 0, positives * (np.log2(positives / covered) - before), 0)
            at = int(np.argmax(gain))
            if gain[at] > best:
                threshold = float((column[cuts[at]] + column[cuts[at] + 1]) / 2)
                best, found = float(gain[at]), Condition(feature, above, threshold)
    return best, found


def _grow(values: np.ndarray, bad: np.ndarray, max_conditions: int) -> Rule:
    rule: Rule = []
    while len(rule) < max_conditions and bad.any() and not bad.all():
        _, condition = _best_condition(values, bad)
        if condition is None:
            break
        rule.append(condition)
        inside = condition.holds(values)
        values, bad = values[inside], bad[inside]
    return rule


def _prune(rule: Rule, values: np.ndarray, bad: np.ndarray) -> tuple[Rule, float]:
    """The shortest beginning of the rule with the best (bad - good) / covered
    on held-back rows, and its precision there."""
    best, kept, precision = -np.inf, rule, 0.0
    for length in range(1, len(rule) + 1):
        inside = covers(rule[:length], values)
        share = (bad[inside].sum() + 1) / (inside.sum() + 2)
        if share > best + 1e-9:
            best, kept = share, rule[:length]
            precision = float(bad[inside].mean()) if inside.any() else 0.0
    return kept, precision


def learn_decision_list(values: np.ndarray, bad: np.ndarray, min_precision: float = 0.9, min_covered: int = 5,
                        max_conditions: int = 5) -> list[Rule]:
    """Rules for bad rows, in the order they apply.  Every third row is held
    back for pruning.  Learning ends where the next rule would not be precise
    enough.  No rules come out if nothing is bad, or all is."""
    held = np.arange(len(values)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(values), bool)
    while True:
        grow, prune = left & ~held, left & held
        if bad[grow].sum() < min_covered:
            break
        rule = _grow(values[grow], bad[grow], max_conditions)
        if not rule:
            break
        rule, precision = _prune(rule, values[prune], bad[prune])
        inside = covers(rule, values) & left
        if precision < min_precision or bad[inside].sum() < min_covered:
            break
        rules.append(rule)
        left &= ~inside
    return rules


def as_column(rules: list[Rule]) -> Column:
    """The decision list as one Spark expression: true for documents to keep."""
    tests = list(features().values())

    def condition(c: Condition) -> Column:
        return tests[c.feature] > c.threshold if c.above else tests[c.feature] <= c.threshold

    verdict = F
    for rule in rules:
        verdict = verdict.when(reduce(Column.__and__, map(condition, rule)), F.lit(False))
    return verdict.otherwise(F.lit(True)) if rules else F.lit(True)


def fit_rules(documents: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> list[Rule]:
    """Learn from at most ``fit_documents`` labelled documents, chosen by a hash
    of their id; ``labels(doc_id, quality)`` has 0 for bad documents."""
    sample = (labels.where("doc_id is not null and quality is not null")
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_documents))
    # The sample's size is bounded by fit_documents, so it may be broadcast.
    labelled = with_statistics(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    rows = (labelled.where(~base_failed())
            .select("doc_id", "quality", *(column.alias(name) for name, column in features().items()))
            .toPandas().sort_values("doc_id"))
    return learn_decision_list(rows[list(features())].to_numpy(float), rows["quality"].to_numpy() == 0)


def judged(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``text_statistics``, ``base_failed`` and ``kept``."""
    verdict = as_column(fit_rules(documents, labels))
    return (with_statistics(documents).withColumn("base_failed", base_failed())
            .withColumn("kept", ~base_failed() & verdict))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` worth keeping, whatever their columns are called."""
    verdict = as_column(fit_rules(documents, labels))
    rows = with_statistics(documents.select("text", F.struct("*").alias("document")))
    return rows.where(~base_failed() & verdict).select("document.*")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    documents, labels = (spark.read.parquet(table_path(root, name)) for name in ("documents", "labels"))
    return judged(documents.select("doc_id", "text"), labels).select(
        "doc_id", *(_stat(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed", "kept")
