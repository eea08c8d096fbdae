"""Write web pages to WARC files and read WARC files back.

Every record is a gzip member of its own.  Pages with the same payload are
stored once: the others become revisit records that name the stored one and
repeat its digest and length.  The reader goes through an archive once, front
to back: it inflates a member in small steps, takes the headers, then exactly
as many bytes as they announce, and checks the payload against its digest.

Archives are written and read by the tasks themselves through pyarrow's file
systems, so their folder must be one that pyarrow can open.  Each attempt of a
task writes a file of its own, and only files of finished tasks are listed in
the table ``archives`` beside them, which the reader goes by.

NULL html is an empty payload; a NULL url leaves out the target URI.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Shorter payloads are stored each time.
MIN_SHARED_BYTES = 1000
STEP = 1 << 18
# How a gzip member begins.
MEMBER_START = b"\x1f\x8b\x08"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"

RECORDS = ("record_type string, record_id string, target_uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary, digest_matches boolean, error string")


def open_folder(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def encode_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member.  ``digest`` is the payload's SHA-1 in base 32."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%:/?#[]@!$&'()*+,;="),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "WARC-Refers-To": f"<{PAGE}{refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    member = zlib.compressobj(wbits=31)
    return member.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Store ``pages(page_id, url, html)`` as WARC files under ``folder``.  Of
    equal payloads, the one with the largest ``page_id`` is kept."""
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")) \
        .withColumn("digest", F.unhex(F.sha1("payload")))
    kept = (payloads.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("copies")).where("copies > 1"))
    decided = payloads.join(kept.select("digest", "kept"), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("kept") != F.col("page_id"), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        store, path = open_folder(folder)
        store.create_dir(path, recursive=True)
        name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"
        records = 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as archive:
            for batch in batches:
                ids, kept_ids = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
                for page_id, url, payload, digest, refers_to in zip(ids, batch["url"], batch["payload"], batch["digest"],
                                                                    kept_ids):
                    archive.write(encode_record("" if page_id is pd.NA else page_id, url, payload,
                                                base64.b32encode(digest).decode(),
                                                None if refers_to is pd.NA else refers_to, date))
                    records += 1
        yield pd.DataFrame({"name": [name], "records": [records]})

    decided.mapInPandas(write, "name string, records long").write.parquet(f"{folder}/archives")


class Member:
    """The bytes of one gzip member, inflated as they are asked for."""

    def __init__(self, stream, first: bytes):
        self.stream, self.inflate = stream, zlib.decompressobj(wbits=31)
        self.waiting, self.ready = first, b""

    def _more(self) -> None:
        if self.inflate.eof:
            raise ValueError("record ends before its announced length")
        self.waiting = data = self.waiting or (self.stream.read(STEP) if self.stream else b"")
        if not data:
            raise ValueError("the archive ends within a record")
        self.ready += self.inflate.decompress(data, STEP)
        self.waiting = self.inflate.unconsumed_tail

    def head(self) -> tuple[str, dict[str, str]]:
        """First line and headers up to the empty line; names in lower case."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            self._more()
        first, *lines = self.ready[:end].decode("utf-8", "replace").split("\r\n")
        self.ready = self.ready[end + 4:]
        pairs = (line.partition(":") for line in lines)
        return first, {name.strip().lower(): value.strip() for name, _, value in pairs}

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in steps."""
        while length:
            if not self.ready:
                self._more()
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part

    def finish(self) -> bytes:
        """Skip what is left of the member; the bytes read beyond its end."""
        while not self.inflate.eof:
            self.ready = b""
            self._more()
        return self.inflate.unused_data


def read_record(member: Member) -> tuple:
    """One record in the order of ``RECORDS``."""
    version, warc = member.head()
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    length = int(warc["content-length"])
    http: dict[str, str] = {}
    if warc.get("content-type", "").startswith("application/http"):
        before = Member(None, b"")
        before.ready = b"".join(member.take(length))
        _, http = before.head()
        body: Iterator[bytes] = iter([before.ready])
    else:
        body = member.take(length)
    digest, parts = hashlib.sha1(), []
    for part in body:
        digest.update(part)
        parts.append(part)
    payload = b"".join(parts)
    algorithm, _, declared = warc.get("warc-payload-digest", "").partition(":")
    expected = base64.b32decode(declared).hex() if algorithm.lower() == "sha1" else None  # others stay unchecked
    revisit = warc["warc-type"] == "revisit"
    return (warc["warc-type"], warc["warc-record-id"].strip("<>"), warc.get("warc-target-uri"),
            warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None, expected,
            int(http.get("content-length", len(payload))), None if revisit else payload,
            None if revisit or not expected else digest.hexdigest() == expected, None)


def read_records(stream) -> Iterator[tuple]:
    """All records of an open archive.  One that can't be read gives a row that
    only has an ``error``; reading goes on with the next gzip member."""
    waiting = stream.read(STEP)
    while waiting:
        member = Member(stream, waiting)
        try:
            record = read_record(member)
            waiting = member.finish() or stream.read(STEP)
        except (ValueError, KeyError, zlib.error) as error:
            record = (None,) * 8 + (f"{type(error).__name__}: {error}",)
            waiting = after_damage(member)
        yield record


def after_damage(member: Member) -> bytes:
    """The bytes from the next record on, after one that could not be read."""
    try:
        return member.finish() or member.stream.read(STEP)
    except (ValueError, zlib.error):
        data = member.waiting
    while data:
        start = data.find(MEMBER_START, 1)
        if start < 0:
            more = member.stream.read(STEP)
            data = data[-len(MEMBER_START):] + more if more else b""
            continue
        data = data[start:] + member.stream.read(STEP)
        try:
            if zlib.decompressobj(wbits=31).decompress(data, 5) == b"WARC/":
                return data
        except zlib.error:
            pass  # these bytes only look like the start of a member
    return b""


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives that ``write_archives`` finished in ``folder``."""
    archives = spark.read.parquet(f"{folder}/archives").where("records > 0").select("name")
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def table(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=names, dtype=object).astype({"payload_bytes": "Int64"})

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        for batch in batches:
            for name in batch["name"]:
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream):
                        rows.append(record)
                        held += len(record[6] or b"")
                        if held >= 16 * STEP or len(rows) >= 10_000:
                            yield table(rows)
                            rows, held = [], 0
                    yield table(rows)

    # One task per archive.
    return archives.repartitionByRange(max(1, archives.count()), "name").mapInPandas(read, RECORDS)
