"""Exact round trip of pages through WARC archives."""

import gzip
import hashlib
from pathlib import Path

from geoloom.llm.warc import ranges, read_records, write_archives

LONG = "<p>the same page</p>" * 100


def test_pages_come_back_and_equal_payloads_are_stored_once(spark, tmp_path):
    rows = [(1, "http://a/", LONG), (5, "http://b/", LONG), (3, None, LONG), (2, "http://c/ü\r\nX: y", "short"), (4, "", "short"),
            (6, "http://d/", None), (7, "http://e/", ""), (8, "http://f/", "é\r\n\r\n" * 500_000)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")
    index = write_archives(df, str(tmp_path / "run"))
    got = {r.page_id: r for r in read_records(index, str(tmp_path / "run")).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        payload = (html or "").encode()
        revisit = page in (1, 3)
        assert (got[page].record_type, got[page].refers_to) == (("revisit", 5) if revisit else ("response", None))
        assert got[page].payload_digest == hashlib.sha1(payload).hexdigest()
        assert got[page].payload_bytes == len(payload)
        assert got[page].payload == (None if revisit else payload)
    # Any gzip reader can open the archives.
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(tmp_path).rglob("*.warc.gz"))
    assert data.count(b"WARC/1.1\r\n") == len(rows)


def test_selected_records_alone_are_read(spark, tmp_path):
    df = spark.createDataFrame([(i, f"http://{i}/", f"page {i}") for i in range(50)], "page_id long, url string, html string")
    index = write_archives(df, str(tmp_path / "run"))
    assert sorted(r.page_id for r in read_records(index.where("page_id % 10 = 3"), str(tmp_path / "run")).collect()) == [3, 13, 23, 33, 43]


def test_no_pages_make_no_records(spark, tmp_path):
    df = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(df, str(tmp_path / "run")), str(tmp_path / "run")).count() == 0


def test_neighbours_are_read_at_once():
    row = lambda archive, offset: {"archive": archive, "offset": offset, "length": 100}
    groups = ranges([row("a", 0), row("a", 100), row("a", 10_000_000), row("b", 0)])
    assert [[r["offset"] for r in g] for g in groups] == [[0, 100], [10_000_000], [0]]
