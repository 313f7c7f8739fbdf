"""WARC archives: exact round trips of made-up pages, and damaged archives."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rollcall.llm import archives

FAKE = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
LONG = "ä€😀 \r\n" * 20_000
SAME = "same words " * 100
PAGES = [
    (1, "http://a.example/x y\r\n", SAME, "extra"), (2, None, SAME, "extra"), (9, "http://a.example/", SAME, None),
    (3, "u", None, None), (4, "u", "", None), (5, "u", "short", None), (6, "u", "short", None),
    (7, "u", LONG, None), (8, "u", "x" * 5000 + FAKE + "\r\n" + FAKE, None), (10, "u", FAKE[4:] + "\r\n\r\n", None),
    (11, "u", LONG + "!", None), (11, "u", LONG + "!", None), (None, "u", SAME, None), (12, "u", "WARC/1.0" + LONG, None),
]


@settings(max_examples=200, deadline=None)
@example(payload=b"\r\nWARC/1.\r\n\r\nWARC/1.", size=3)
@given(payload=st.lists(st.sampled_from([b"\r\n", b"WARC/1.", b"0", b"x", b"\xff"])).map(b"".join), size=st.integers(1, 20))
def test_chunks_give_the_payload_back_and_hold_no_record(payload, size):
    body = archives.chunked(payload, size)
    assert archives.unchunked(body) == (payload, True)
    assert b"\r\n\r\nWARC/1." not in b"\r\n\r\n" + body
    assert not archives.unchunked(body[:-5])[1]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "pages")
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string, digest string")
    archives.write(pages.repartition(3), folder)
    return folder


def test_pages_come_back_whole(spark, written):
    found = archives.read(spark, written).collect()
    assert len(found) == len(PAGES) and all(row.complete for row in found)
    by_key = {row.key: row for row in found}
    for key, _, html, _ in PAGES:
        payload, row = (html or "").encode(), by_key[None if key is None else str(key)]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = html == SAME and key != 9
        assert (row.type, row.refers_to) == (("revisit", "9") if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)
    assert sum(row.key == "11" for row in found) == 2


def test_archives_are_valid_text(written):
    for name in os.listdir(written):
        if name.startswith("part-"):
            with open(os.path.join(written, name), "rb") as file:
                data = file.read()
            while data:
                head, _, rest = data.partition(b"\r\n\r\n")
                size = int(head.rpartition(b"Content-Length: ")[2])
                assert head.startswith(b"WARC/1.1\r\nWARC-Type: ") and rest[size:size + 4] == b"\r\n\r\n"
                data = rest[size + 4:]


def test_damaged_and_foreign_archives(spark, tmp_path):
    record = b"".join(archives.page_records(1, "u", b"x" * 90, None, False, "2027-01-01T00:00:00Z", 1 << 20, 10))
    long = list(archives.page_records(2, "u", b"y" * 90, None, False, "2027-01-01T00:00:00Z", 100, 10))
    http = b"HTTP/1.0 200 OK\r\n\r\nplain" + FAKE.encode()
    foreign = b"WARC/1.0\r\nwarc-type: response\r\nContent-Length: %d\r\n\r\n" % len(http) + http
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 1\r\n\r\n?"
    files = {"lost-segment": long[:1] + long[2:], "lost-end": [record[:-20]], "foreign": [info, foreign, record]}
    for name, records in files.items():
        (tmp_path / name).write_bytes(b"".join(r + b"\r\n\r\n" for r in records)[:None if name != "lost-end" else -4])
    found = {name: archives.read(spark, str(tmp_path / name)).collect() for name in files}
    assert [(r.key, r.complete) for r in found["lost-segment"]] == [("2", False)]
    assert [(r.key, r.complete) for r in found["lost-end"]] == [("1", False)]
    assert [(r.key, r.complete, bytes(r.payload)) for r in found["foreign"]] == [
        (None, True, b"plain" + FAKE.encode()), ("1", True, b"x" * 90)]


def test_no_pages_give_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    archives.write(pages, str(tmp_path / "none"))
    assert archives.read(spark, str(tmp_path / "none")).count() == 0
