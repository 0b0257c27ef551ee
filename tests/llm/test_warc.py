"""Archived pages: exact round trips, copies stored once, and reads of selected records only."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os

import pytest

from txnscore.llm import warc

# Pages made up for the test: copies, empty and null texts, odd addresses, repeated rows and a row without an id.
PAGES = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/ü?q=1 2\r\nX: y", "<p>one</p>"), (5, None, "<p>one</p>"),
         (3, "http://c.example/", ""), (4, "http://d.example/", None), (6, "u", "ünï\r\n\r\ncödé" * 5000), (7, "u", "last"), (7, "u", "last"), (None, "u", "one more"), (8, "u", "one more")]
SCHEMA = "page_id long, url string, html string"


def digest(text: str | None) -> str:
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*row, "x", 1) for row in PAGES], f"{SCHEMA}, sha1 string, refers_to int").repartition(3)


def test_records_come_back_as_written(pages, tmp_path):
    found = warc.read_records(warc.write_archives(pages, str(tmp_path))).collect()
    want = []
    for page_id, url, html in PAGES:
        largest = max((i for i, _, other in PAGES if i is not None and (other or "") == (html or "")), default=None)
        refers_to = largest if page_id is not None and page_id != largest else None
        text = None if refers_to else html or ""
        want.append((page_id, url, len((html or "").encode()), digest(html), "revisit" if refers_to else "response", refers_to, text))
    assert sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_archives_are_plain_warc_files(pages, tmp_path):
    index = warc.write_archives(pages, str(tmp_path)).collect()
    files = os.listdir(tmp_path / "archives")
    members = {name: gzip.decompress((tmp_path / "archives" / name).read_bytes()) for name in files if name.endswith(".gz")}
    assert sum(data.count(b"WARC/1.1\r\n") for data in members.values()) == len(index) == len(PAGES)
    assert all(b"\r\nX: y" not in data for data in members.values())


def test_small_payloads_and_no_pages(spark, pages, tmp_path):
    kinds = warc.read_records(warc.write_archives(pages, str(tmp_path / "a"), min_bytes=9), payloads=False)
    assert {row.page_id for row in kinds.where("record_type = 'revisit'").collect()} == {1, 2}
    assert warc.archive_report(spark.createDataFrame([], SCHEMA), str(tmp_path / "b")).count() == 0


def test_selected_records_are_read_in_few_ranges():
    places = [("a", 0, 10), ("a", 10, 10), ("a", warc.GAP_BYTES + 21, 5), ("b", warc.GAP_BYTES + 26, 5), ("b", warc.GAP_BYTES + 31, warc.READ_BYTES)]
    assert list(warc._reads(places)) == [(0, 2), (2, 3), (3, 4), (4, 5)]


def test_a_damaged_record_is_an_error():
    record, _ = warc._record(1, "u", "text", None, "2026-01-01T00:00:00Z")
    assert warc.parse_record(gzip.compress(record))[4] == b"text"
    with pytest.raises(ValueError, match="damaged"):
        warc.parse_record(gzip.compress(record.replace(b"text\r\n", b"test\r\n")))
