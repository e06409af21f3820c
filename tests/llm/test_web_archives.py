"""Web archives: what is written comes back, and records of one capture find each other."""

import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F

from tillroll.llm import web_archives
from tillroll.llm.token_files import shared_folder

CAPTURES = "page_id long, url string, payload binary, date string, request binary, type string"
# Made-up pages.
LONG, SHORT = "<p>né\r\n\r\n</p>".encode() * 20, b"WARC/1.1\r\n\r\n"
ROWS = [
    (3, "https://a.example/x", LONG, "2024-05-01T12:00:00Z", b"GET /x HTTP/1.1\r\n\r\n", "clash"),
    (2, "https://a.example/y z\r\nWARC-Type: request", LONG, "2024-05-01T12:00:01Z", None, None),
    (9, None, LONG, None, b"", None),
    (4, "https://a.example/short", SHORT, None, b"GET", None),
    (5, "https://b.example/short", SHORT, None, None, None),
    (6, "https://b.example/none", None, None, None, None),
    (7, "https://b.example/long", b"x" * 3_000_000, None, None, None),
    (None, "https://b.example/no-id", LONG, None, None, None),
]


@pytest.fixture()
def captures(spark):
    return spark.createDataFrame(ROWS, CAPTURES).repartition(3)


def test_digests_come_back_and_copies_refer_to_the_first_page(spark, captures):
    found = {r.page_id: tuple(r)[1:] for r in web_archives.archive_digests(captures, shared_folder(spark)).collect()}
    for page_id, _, payload, *_ in ROWS:
        payload = payload or b""
        first = 2 if page_id in (3, 9) else None
        kind = "revisit" if first else "response"
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), kind, first)


def test_captures_are_put_together_from_their_records(spark, captures):
    folder = shared_folder(spark)
    files = web_archives.write_archives(captures, folder)
    rows = web_archives.read_captures(files, folder).collect()
    assert len(rows) == len(ROWS)
    by_url = {r.answer.url: r for r in rows}
    first = by_url["https://a.example/x"]
    assert first.request.http_head == "GET /x HTTP/1.1" and first.answer.date == "2024-05-01T12:00:00Z"
    assert first.answer.type == "revisit" and first.answer.payload is None
    kept = by_url["https://a.example/y%20z%0D%0AWARC-Type:%20request"]
    assert kept.answer.payload == LONG and kept.request is None and kept.metadata.fields == [("page-id", "2")]
    assert by_url["https://b.example/long"].answer.payload == b"x" * 3_000_000


def test_files_are_plain_gzip_with_records_in_order(spark, captures):
    folder = shared_folder(spark)
    files = web_archives.write_archives(captures.coalesce(1), folder).collect()
    store, _ = web_archives.open_folder(folder)
    n_records = 0
    for file in files:
        packed = store.open_input_file(file.path).read()
        assert len(packed) == file.n_bytes
        text = gzip.decompress(packed)
        assert text.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
        records = web_archives.read_records(io.BufferedReader(io.BytesIO(text)), ["response", "revisit", "request", "metadata"])
        n_records += len(list(records))
    assert n_records == sum(f.n_records for f in files) == len(ROWS) + 3 + len(ROWS)


def test_foreign_headers(spark):
    record = b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: 5\r\nX-Long: one\r\n two\r\nWARC-Payload-Digest: sha1:ABC\r\n\r\nhello\r\n\r\n"
    rows = list(web_archives.read_records(io.BufferedReader(io.BytesIO(record * 2)), ["response"]))
    assert [r["payload"] for r in rows] == [b"hello"] * 2 and rows[0]["payload_digest"] is None
    for damaged in (record[:-8], b"junk" + record):
        with pytest.raises(ValueError):
            list(web_archives.read_records(io.BufferedReader(io.BytesIO(damaged)), ["response"]))


def test_no_pages_and_repeated_pages(spark, captures):
    assert web_archives.archive_digests(captures.limit(0), shared_folder(spark)).collect() == []
    twice = captures.where(F.col("page_id") == 2).unionByName(captures.where("page_id = 2"))
    rows = web_archives.archive_digests(twice, shared_folder(spark)).collect()
    assert [(r.page_id, r.record_type) for r in rows] == [(2, "response")] * 2
