"""Archives read back as written; only the ranges asked for are read."""

import gzip
import hashlib
import os

import pytest

from civicstat.llm import warc
from civicstat.session import new_work_dir

LONG = "é<p>same page</p>\r\n\r\n" * 100


@pytest.fixture()
def pages(spark):
    rows = [(1, "http://a/1", LONG, 0), (7, "http://a/7?q=ü b\r\nX: 1", LONG, 0), (3, None, LONG, 0),
            (None, "http://a/n", LONG, 0), (4, "http://a/4", "short", 0), (5, "http://a/5", "short", 0),
            (6, "http://a/6", None, 0), (8, "http://a/8", "", 0), (9, "http://a/9", "x" * 2_000_000, 0),
            (10, "http://a/10", "y" * 1000, 0), (10, "http://a/10", "y" * 1000, 0)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload int")


def test_round_trip_with_revisits(spark, pages):
    folder = new_work_dir(spark, "archive-test")
    index = warc.write_archives(pages, folder)
    assert index.columns == ["file", "offset", "length", "url", "digest"]
    got = warc.read_records(index, folder).collect()
    want = {(r.page_id, hashlib.sha1((r.html or "").encode()).hexdigest(), len((r.html or "").encode()))
            for r in pages.collect()}
    assert {(r.id, r.digest, r.payload_length) for r in got} == want and len(got) == 11
    assert sorted(((r.id or 0), r.refers_to) for r in got if r.type == "revisit") == [(0, 7), (1, 7), (3, 7)]
    for r in got:
        assert (r.payload is None) == (r.type == "revisit")
        assert r.payload is None or hashlib.sha1(r.payload).hexdigest() == r.digest
    assert {r.url for r in got if r.id == 7} == {"http://a/7?q=%C3%BC%20b%0D%0AX:%201"}


def test_only_the_chosen_records_are_read(spark, pages):
    folder = new_work_dir(spark, "archive-test")
    index = warc.write_archives(pages.coalesce(1), folder)
    chosen = index.where("url in ('http://a/4', 'http://a/9')")
    assert sorted(r.id for r in warc.read_records(chosen, folder).collect()) == [4, 9]
    assert warc.read_records(index.limit(0), folder).collect() == []
    assert warc.write_archives(pages.limit(0), new_work_dir(spark, "archive-test")).collect() == []


def test_near_ranges_are_joined():
    row = lambda file, offset, length: {"file": file, "offset": offset, "length": length}
    far = 10 + warc.GAP_BYTES
    rows = [row("a", 0, 10), row("a", 10, 10), row("a", far, 5), row("a", 3 * far, 5), row("b", 3 * far, 5)]
    got = [(f, a, b, len(r)) for f, a, b, r in warc.joined_ranges(rows)]
    assert got == [("a", 0, far + 5, 3), ("a", 3 * far, 3 * far + 5, 1), ("b", 3 * far, 3 * far + 5, 1)]


def test_archives_are_plain_warc_files(spark, pages):
    folder = new_work_dir(spark, "archive-test")
    warc.write_archives(pages.where("page_id in (4, 9)").coalesce(1), folder)
    place = folder.removeprefix("file:")
    (name,) = [n for n in os.listdir(place) if n.endswith(".warc.gz")]
    text = gzip.open(f"{place}/{name}").read()
    for _ in range(2):  # each record: its header, as many bytes as that states, two line ends
        head, text = text.split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:record:")
        size = int(head.split(b"msgtype=response\r\nContent-Length: ")[1].split(b"\r\n")[0])
        assert text[size:size + 4] == b"\r\n\r\n"
        text = text[size + 4:]
    assert text == b""
