"""Archives read back equal what was written."""

import base64
import datetime
import gzip
import hashlib
import http.client
import io

from pyspark.sql import functions as F

from cinesift.llm.warc import joined_ranges, read_warc, write_warc

PAGES = [(1, "http://a/", "<p>same</p>"), (5, None, "<p>same</p>"), (3, "http://b/\r\nX: y", "<p>same</p>"), (7, "u", None),
         (8, "u", ""), (9, "u", "é\r\n\r\n" * 5000), (9, "u", "é\r\n\r\n" * 5000), (-4, "u", "WARC/1.1\r\n\r\n")]
SCHEMA = "page_id long, url string, html string"


def test_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, SCHEMA).withColumn("length", F.lit("clash"))
    index = write_warc(pages.repartition(3), f"file://{tmp_path}/w")
    rows = read_warc(index, f"file://{tmp_path}/w").collect()
    assert sorted(r["page_id"] for r in rows) == sorted(p[0] for p in PAGES)
    texts = {i: (html or "").encode() for i, _, html in PAGES}
    for row in rows:
        text = texts[row["page_id"]]
        response = max(i for i, t in texts.items() if t == text)
        assert row["payload_bytes"] == len(text)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(text).digest()).decode()
        assert row["refers_to"] == (None if response == row["page_id"] else response)
        assert row["record_type"] == ("response" if response == row["page_id"] else "revisit")
        assert row["payload"] == (text if response == row["page_id"] else None)
    chosen = read_warc(index.where("page_id = 9"), f"file://{tmp_path}/w").collect()
    assert [r["page_id"] for r in chosen] == [9, 9]


def test_other_readers_understand_the_archives(spark, tmp_path):
    index = write_warc(spark.createDataFrame(PAGES, SCHEMA).repartition(2), f"file://{tmp_path}/w")
    found, ids = [], set()
    for path in (tmp_path / "w").iterdir():
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                head = http.client.parse_headers(archive)
                block = archive.read(int(head["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                assert datetime.datetime.strptime(head["WARC-Date"], "%Y-%m-%dT%H:%M:%SZ") and head["WARC-Target-URI"]
                ids.add(head["WARC-Record-ID"])
                if head["WARC-Type"] == "response":
                    page = io.BytesIO(block)
                    assert page.readline() == b"HTTP/1.1 200 OK\r\n"
                    length = int(http.client.parse_headers(page)["Content-Length"])
                    found.append(page.read())
                    assert len(found[-1]) == length
    assert len(ids) == index.count() == len(PAGES)
    texts = {(html or "").encode() for _, _, html in PAGES}
    assert set(found) == texts and len(found) == len(texts) + 1  # page 9 is there twice


def test_missing_and_very_large_ids(spark, tmp_path):
    pages = [(None, "u", "a"), (None, None, "b"), (2**62 + 1, "u", "a"), (2**62 + 3, None, "a")]
    folder = f"file://{tmp_path}/w"
    rows = read_warc(write_warc(spark.createDataFrame(pages, SCHEMA), folder), folder).collect()
    got = {(r["page_id"], r["url"], r["record_type"], r["refers_to"]) for r in rows}
    assert got == {
        (None, "u", "response", None),
        (None, None, "response", None),
        (2**62 + 1, "u", "revisit", 2**62 + 3),
        (2**62 + 3, None, "response", None),
    }


def test_small_payloads_are_always_responses(spark, tmp_path):
    index = write_warc(spark.createDataFrame(PAGES, SCHEMA), f"file://{tmp_path}/w", revisit_from_bytes=1000)
    assert index.where("record_type = 'revisit'").count() == 0


def test_empty_table(spark, tmp_path):
    assert read_warc(write_warc(spark.createDataFrame([], SCHEMA), f"file://{tmp_path}/w"), f"file://{tmp_path}/w").collect() == []


def test_near_ranges_are_read_together():
    groups = list(joined_ranges([0, 10, 100, 5000], [10, 20, 50, 10], gap_bytes=100, read_bytes=120))
    assert groups == [[(0, 10), (10, 20)], [(100, 50)], [(5000, 10)]]
