from collections import Counter

import pytest

from revcycle.llm import warc
from revcycle.llm.warc import read_captures, url_key, write_archives
from revcycle.session import run_folder

PAGES = [(k, f"http://h{k % 3}.example.org/p?q={k}", f"<p>{k}</p>") for k in range(40)] + [
    (100, "http://x.org/%41 b\r\nc", "same é"), (101, None, "same é"), (99, "", "same é"), (77, "http://x.org/", None),
    (None, "http://x.org/", ""), (100, "http://x.org/%41 b\r\nc", "same é"), (500, "http://y.org/", "long " * 100_000)]


@pytest.mark.parametrize("least", [0, 7])
def test_every_page_comes_back(spark, least):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id int, url string, html string, digest string")
    folder = run_folder(spark, "archives")
    directory = write_archives(pages, folder, least, entries_per_block=3)
    rows = read_captures(directory, folder).collect()
    assert Counter((r.page_id, r.url, r.payload_bytes) for r in rows) == Counter(
        (i, u, len((h or "").encode())) for i, u, h in PAGES)
    stored = {r.payload_digest: r for r in rows if r.record_type == "response"}
    by_id = {i: (h or "").encode() for i, _, h in PAGES}
    assert all(bytes(r.payload) == by_id[r.page_id] for r in stored.values())
    revisits = sorted((r.page_id or -1, r.refers_to) for r in rows if r.record_type == "revisit")
    assert revisits == ([(-1, 77)] if least == 0 else []) + [(99, 101), (100, 101), (100, 101)]
    bare = read_captures(directory, folder, with_payload=False)
    assert "payload" not in bare.columns
    assert Counter(bare.collect()) == Counter(r for r in spark.createDataFrame(rows).drop("payload").collect())
    key = spark.createDataFrame([("http://x.org/",)], "u string").select(url_key("u")).first()[0]
    assert {r.page_id for r in read_captures(directory, folder, key).collect()} == {77, None}


def test_reading_is_spread_over_tasks_and_batches(spark, monkeypatch):
    pages = spark.range(300).selectExpr("id AS page_id", "concat('http://x.org/', id) AS url", "repeat(sha1(string(id)), 50) AS html")
    folder = run_folder(spark, "archives")
    directory = write_archives(pages, folder, entries_per_block=10)
    monkeypatch.setattr(warc, "READ_BYTES", 1500)
    monkeypatch.setattr(warc, "BATCH_BYTES", 5000)
    captures = read_captures(directory, folder)
    assert captures.rdd.getNumPartitions() >= 20
    assert {(r.page_id, bytes(r.payload).decode()) for r in captures.collect()} == {(r.page_id, r.html) for r in pages.collect()}


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    folder = run_folder(spark, "archives")
    assert read_captures(write_archives(pages, folder), folder).count() == 0
