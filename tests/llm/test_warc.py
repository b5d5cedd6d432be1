"""Archives are read back as written, and repeated payloads are stored once."""

from __future__ import annotations

import gzip
import hashlib
import re

from marketframe.llm.warc import read_archives, write_archives

LONG, LONGER = "<p>" + "é" * 600, "line\r\n\r\nWARC/1.1\r\n" * 100


def test_round_trip_with_revisits(spark, tmp_path):
    texts = {1: LONG, 2: LONG, 7: LONG, 3: LONGER, 4: LONGER, 5: "short", 6: "short", 8: None, 9: "", 10: "x" * 999, 11: "x" * 999, 12: "y" * 1000, 13: "y" * 1000, 14: "z" * 3_000_000}
    pages = spark.createDataFrame([(i, f"http://a.example/ü {i}", t, "clash") for i, t in texts.items()], "page_id long, url string, html string, digest string")
    write_archives(pages.repartition(3), str(tmp_path / "warc"))
    got = {r.page_id: r for r in read_archives(spark, str(tmp_path / "warc")).collect()}
    assert set(got) == set(texts)
    refers = {1: 7, 2: 7, 3: 4, 12: 13}
    for i, text in texts.items():
        payload = (text or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == ("revisit" if i in refers else "response", refers.get(i))
        assert got[i].payload == (None if i in refers else payload)


def test_rows_without_an_id_or_url_and_repeated_rows(spark, tmp_path):
    rows = [(None, None, LONG), (None, None, LONG), (5, None, LONG), (5, None, LONG), (4, "u", LONG), (-3, "v", LONG)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "warc"))
    got = read_archives(spark, str(tmp_path / "warc"), payloads=False).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to) for r in got) == [
        (-3, "revisit", 5), (0, "response", None), (0, "response", None), (4, "revisit", 5), (5, "response", None), (5, "response", None)]


def test_headers_are_fresh_and_lengths_right(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "u", LONG), (2, "u", LONG)], "page_id long, url string, html string").coalesce(1), str(tmp_path / "warc"))
    (data,) = [gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("*.warc.gz")]
    heads = re.findall(rb"WARC/1\.1\r\n(.*?)\r\n\r\n", data, re.S)
    assert len(heads) == 2 and sum(b"WARC-Type: revisit" in h and b"WARC-Refers-To: " in h for h in heads) == 1
    at = 0
    for _ in heads:
        end = data.index(b"\r\n\r\n", at) + 4
        at = end + int(re.search(rb"Content-Length: (\d+)", data[at:end])[1]) + 4
    assert at == len(data)


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "warc"))
    assert read_archives(spark, str(tmp_path / "warc")).count() == 0
