"""Web archives: exact round trips of made-up pages, and the order of the merged index."""

import gzip
import hashlib
import random

import pytest

from folio.llm import web_archive

SCHEMA = "page_id long, url string, html string, date string, length int"


def made_up_pages():
    rng = random.Random(4)
    copied = "<p>the same page</p>" * 20
    texts = [copied] * 12 + [None, "", "short", "short", "é" * 50, "é" * 50, "WARC/1.1\r\n\r\nContent-Length: 3\r\n\r\n" * 9, "x" * 200_000]
    texts += [" ".join(rng.choice("a page of some text\n".split(" ")) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    urls = ["https://www.Example.com:443/b?q=1#top", "http://example.com/a", None, "not a url", "http://[broken", "http://b.example.com:8080/ü\n x"]
    rng.shuffle(texts)
    return [(i, rng.choice(urls), text, rng.choice(["2024-01-02T00:00:00Z", "2023-05-06T07:08:09Z", None]), i) for i, text in enumerate(texts, 5)]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    rows = made_up_pages()
    folder = str(tmp_path_factory.mktemp("web") / "archive")
    before, web_archive.VOLUME = web_archive.VOLUME, 2_000  # several files for each task
    web_archive.write_archive(spark.createDataFrame(rows, SCHEMA).repartition(4), folder, "date")
    web_archive.VOLUME = before
    return rows, folder


def test_round_trip(spark, archive):
    rows, folder = archive
    index = web_archive.read_archive(spark, folder).cache()
    raw = {i: (html or "").encode() for i, _, html, _, _ in rows}
    first = {}
    for i in sorted(raw):
        first.setdefault(raw[i], i)
    expected = {str(i): (len(p), hashlib.sha256(p).hexdigest(), *(("revisit", str(first[p])) if len(p) >= 100 and first[p] != i else ("response", None))) for i, p in raw.items()}
    assert {r["page_id"]: (r["payload_bytes"], r["digest"], r["type"], r["refers_to"]) for r in index.collect()} == expected
    stored = {int(r["page_id"]): bytes(r["payload"]) for r in web_archive.payloads(spark, folder, index).collect()}
    assert stored == {i: p for i, p in raw.items() if expected[str(i)][2] == "response"}


def test_merged_index_is_in_order(spark, archive):
    _, folder = archive
    runs = web_archive.index_runs(spark, folder)
    whole = sorted(tuple(e[:5]) for r in runs.collect() for e in r["entries"])
    assert runs.count() > 4
    for in_range, sampled in ((100_000, 1_000), (6, 1)):
        index = web_archive.merge_runs(runs, in_range, sampled).orderBy("range", "place").collect()
        assert [tuple(r[c] for c in web_archive.SORTED_BY) for r in index] == whole
    assert len({r["range"] for r in index}) > 5


def test_damaged_records_and_no_pages(spark, tmp_path):
    damaged = web_archive.record("1", None, "2024-01-01T00:00:00Z", hashlib.sha256(b"page").hexdigest(), None, b"pagf")
    with pytest.raises(ValueError, match="damaged"):
        list(web_archive.captures("file", web_archive.packed(damaged)))
    web_archive.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    assert web_archive.read_archive(spark, str(tmp_path / "none")).count() == 0


def test_members_end_with_a_zero_byte():
    for data in (b"a record", bytes(17 << 20)):
        both = web_archive.packed(data) + web_archive.packed(b"next")
        assert both.endswith(b"\0") and [m for *_, m in web_archive.unpacked(memoryview(both)) if m] == [data, b"next"]
        assert gzip.decompress(both) == data + b"next"


def test_merge_of_sorted_lists():
    rng = random.Random(1)
    for size in range(9):
        runs = [sorted((rng.randrange(9), i, j) for j in range(rng.randrange(7))) for i in range(size)]
        assert list(web_archive.merged(runs)) == sorted(x for run in runs for x in run)


def test_url_keys_put_hosts_together():
    assert web_archive.url_key("https://www.Shop.Example.com:443/Ab?x=1#y") == "com,example,shop)/ab?x=1"
    assert web_archive.url_key("http://example.com:8080") == "com,example:8080)/"
    assert web_archive.url_key(None) == ""
