"""Pages survive the way through archives; all pages are made up for the test."""

import gzip
import hashlib

from greenledger.llm.warc import normalize_archives, read_archives, write_archives


def test_round_trip(spark, scratch):
    big, other = "é<p>\r\n\r\nWARC/1.1\r\n" * 100, "x" * 999
    rows = [(1, "http://a/\r\nb", big), (5, "http://b", big), (3, None, big), (2, "u", other), (4, "u", other), (6, "u", None), (7, "u", ""),
            (8, "u", "y" * 3_000_000), (None, "u", "z")]
    archives = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2), f"{scratch}/in")
    done = normalize_archives(archives, f"{scratch}/out")
    got = {r.page_id: r for r in read_archives(done).collect()}
    assert len(got) == len(rows)
    for page_id, _, html in rows:
        payload, r = (html or "").encode(), got[page_id]
        refers_to = 5 if page_id in (1, 3) else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), refers_to)
        assert (r.record_type, r.html) == (("revisit", None) if refers_to else ("response", html or ""))
    for path in (r.path for r in done.collect()):
        data = open(path, "rb").read()
        for line in open(f"{path}.idx"):
            offset, length, name = line.split()
            assert name.encode() in gzip.decompress(data[int(offset) : int(offset) + int(length)])


def test_empty_table(spark, scratch):
    empty = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), scratch)
    assert read_archives(normalize_archives(empty, scratch)).count() == 0
