"""Pages through WARC files and back; damaged archives.  The damage is made for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io

from permitflow.llm import web_archive as wa


def test_pages_round_trip(spark, scratch):
    shared, small = "<p>é</p>" * 200, "tiny"
    pages = [(1, "http://a/ b?c=1\r\nX: y", shared), (2, None, shared), (3, "http://c", shared), (4, "http://d", small),
             (5, "http://e", small), (6, "http://f", None), (7, "http://g", "x\r\n\r\n" * 100_000), (7, "http://g", "other"),
             (None, "http://h", "no id")]
    wa.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/w")
    rows = wa.read_archives(spark, f"{scratch}/w").collect()
    found = {(r.record_id, r.payload_digest): r for r in rows}
    assert len(rows) == len(found) == len(pages) and not any(r.error for r in rows)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        row = found[f"{wa.PAGE}{'' if page_id is None else page_id}", hashlib.sha1(payload).hexdigest()]
        revisit = html == shared and page_id != 3
        assert row.payload_bytes == len(payload) and row.record_type == ("revisit" if revisit else "response")
        assert row.refers_to == (f"{wa.PAGE}3" if revisit else None)
        assert revisit or (bytes(row.payload) == payload and row.digest_matches)


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    wa.write_archives(pages, f"{scratch}/w")
    assert wa.read_archives(spark, f"{scratch}/w").count() == 0


def test_damaged_records_give_an_error():
    record = wa.encode_record(1, "u", b"abc" * 100_000, "A" * 32, None, "2024-01-01T00:00:00Z")
    good, bad = list(wa.read_records(io.BytesIO(record + record[:-20])))
    assert good[-1] is None and good[-2] is False  # the digest was wrong
    assert "ends within" in bad[-1] and bad[0] is None
    assert "Error" in list(wa.read_records(io.BytesIO(b"no gzip")))[0][-1]
    short = gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\nContent-Length: 9\r\n\r\nabc")
    assert "announced" in list(wa.read_records(io.BytesIO(short)))[0][-1]


def test_reading_goes_on_after_a_damaged_record():
    def resource(headers: bytes, block: bytes) -> bytes:
        return gzip.compress(b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <x>\r\n" + headers
                             + b"Content-Length: %d\r\n\r\n" % len(block) + block + b"\r\n\r\n")

    good = resource(b"WARC-Payload-Digest: md5:00\r\n", b"good")
    no_empty_line = resource(b"Content-Type: application/http\r\n", b"HTTP/1.1 200 OK\r\nX: y")
    noise = bytearray(resource(b"", hashlib.shake_128(b"made up").digest(300_000)))
    noise[1000:150_000] = b"\x1f\x8b\x08" * 49_666 + b"??"  # looks like members, but holds none
    rows = list(wa.read_records(io.BytesIO(good + no_empty_line + good + bytes(noise) + good + gzip.compress(b"x") + good)))
    assert [row[6] for row in rows] == [b"good", None, b"good", None, b"good", None, b"good"]
    assert [row[-1] is None for row in rows] == [True, False] * 3 + [True]
    assert rows[0][7] is None  # no SHA-1 to check
