"""Secrets in versioned texts, with an incremental ledger of scanned contents.

Every version of every text is addressed by the SHA-256 of its content.  The
ledger is a Parquet table with one row per content and rule version; a scan
reads only contents that the current rules have not seen yet, each once
however many paths or versions hold it, appends them to the ledger, and joins
the findings back to all versions.  A run that stops before its append is
committed leaves the ledger as it was; the next run scans those contents.

NULL texts count as empty.  Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from permitflow.session import new_work_dir
from permitflow.sources.tables import path_exists, table_path

# Kind of secret, pattern, words of which one must occur in the lower-cased
# text (none: always search).  The order ranks findings that start together.
RULES = [
    ("assign", r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
     ("password", "passwd", "secret", "token", "api")),
    ("access", r"AKIA[A-Z0-9]+", ("akia",)),
    ("hex", r"[0-9a-f]{24,}", ()),
    # Up to the END line; without one, as far as PEM headers and key data go.
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
                    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
                    r"|(?:\s*(?:Proc-Type|DEK-Info):[^\n]*)*[A-Za-z0-9+/=\s]*)", ("private key",)),
    ("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*", ("eyj",)),
    ("url_login", r"[a-z][a-z0-9+.-]{1,20}://[^\s/:@]+:[^\s/:@]+@", ("://",)),
]
BASE_KINDS = ("assign", "access", "hex")
MIN_LENGTH = {"assign": 6, "access": 20}

FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def rule_version() -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr((RULES, MIN_LENGTH)).encode()).hexdigest()[:16]


def find_secrets(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, rank, end, kind)`` of all secrets, by start, then rank."""
    lowered = text.lower()
    found = []
    for rank, (kind, pattern, words) in enumerate(RULES):
        if words and not any(word in lowered for word in words):
            continue
        for match in re.finditer(pattern, text):
            value = match["value"] if kind == "assign" else match[0]
            if len(value) >= MIN_LENGTH.get(kind, 0):
                found.append((match.start(), rank, match.end(), kind))
    return sorted(found)


def content_address(text: str | Column = "text") -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_contents(versions: DataFrame, ledger: str) -> DataFrame:
    """Scan the texts of ``versions`` that the ledger lacks under the current
    rules, add them to it, and return ``(blob, findings)`` of all contents with
    a secret."""
    spark, rules = versions.sparkSession, rule_version()

    @F.pandas_udf(FINDINGS)
    def scanned(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "rank", "end", "kind"), found)) for found in find_secrets(text)]
                          for text in texts])

    unseen = (versions.select(content_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
              .dropDuplicates(["blob"]))
    if path_exists(spark, ledger):
        seen = spark.read.parquet(ledger).where(F.col("rules") == rules).select("blob")
        unseen = unseen.join(seen, "blob", "left_anti")
    (unseen.select("blob", F.lit(rules).alias("rules"), scanned("text").alias("findings"))
     .write.mode("append").parquet(ledger))
    return (spark.read.parquet(ledger).where((F.col("rules") == rules) & (F.size("findings") > 0))
            .select("blob", "findings").dropDuplicates(["blob"]))


def scan_versions(versions: DataFrame, ledger: str) -> DataFrame:
    """Every row of ``versions`` without its ``text``, with ``blob`` (the content
    address) and ``findings``, which is empty where there are none.  Columns of
    these two names are replaced."""
    findings = scan_new_contents(versions, ledger)
    return (versions.withColumn("blob", content_address()).drop("text", "findings").join(findings, "blob", "left")
            .withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS))))


def without_secrets(text: str, findings) -> str:
    """The text with each secret replaced by its kind in brackets; of secrets
    that overlap, the first stands for all."""
    parts, done = [], 0
    for finding in findings:
        if finding["start"] >= done:
            parts += [text[done:finding["start"]], f"[{finding['kind']}]"]
        done = max(done, finding["end"])
    return "".join(parts) + text[done:]


def redact(documents: DataFrame, ledger: str) -> DataFrame:
    """``documents`` without the secrets in ``text``; where that changes a text,
    ``n_chars`` (if there is one) is counted anew."""
    dirty = scan_new_contents(documents.select("text"), ledger).toDF("__blob", "__findings")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, findings: pd.Series) -> pd.Series:
        return pd.Series([text if found is None or text is None else without_secrets(text, found)
                          for text, found in zip(texts, findings)], dtype=object)

    changed = F.col("__findings").isNotNull()
    result = (documents.withColumn("__blob", content_address()).join(dirty, "__blob", "left")
              .withColumn("text", cleaned("text", "__findings")))
    if "n_chars" in documents.columns:
        result = result.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return result.select(documents.columns)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of
    their spans, and all spans as ``kind:start:end``."""
    documents = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    scanned = scan_versions(documents, new_work_dir(spark, "secret-ledger"))

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    return scanned.select("doc_id", *map(count, BASE_KINDS), F.sha2(spans(base), 256).alias("base_sha256"),
                          spans(F.col("findings")).alias("spans"))
