import gzip
import hashlib

import pytest

from surveyspark.llm.warc import coalesce_ranges, read_records, write_archives

PAGES = [
    (1, "http://a.example/é 1", "<p>" + "same " * 50), (2, "http://a.example/2", "<p>" + "same " * 50),
    (3, None, "<p>" + "same " * 50), (4, "http://b.example/", "tiny"), (5, "http://c.example/", "tiny"),
    (6, "x", None), (7, "x", ""), (8, "y", "\r\n\r\nWARC/1.1 日本\r\n\r\n" * 30_000), (None, "z", "no id"),
]


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    index = write_archives(pages.repartition(3), str(tmp_path))
    assert {(r.page_id, r.record_type) for r in index.collect()} == {
        (i, "revisit" if i in (2, 3) else "response") for i, _, _ in PAGES}
    got = {r.record_id: r for r in read_records(index).collect()}
    assert len(got) == len(PAGES)
    for page_id, _, html in PAGES:
        data, r = (html or "").encode(), got[f"<urn:page:{page_id}>"]
        assert r.payload_digest == "sha256:" + hashlib.sha256(data).hexdigest()
        assert r.refers_to == ("<urn:page:1>" if page_id in (2, 3) else None)
        assert r.payload is None if page_id in (2, 3) else bytes(r.payload) == data
    some = read_records(index.filter("page_id IN (4, 8)")).collect()
    assert {r.record_id for r in some} == {"<urn:page:4>", "<urn:page:8>"}
    for path in {r.path for r in index.collect()}:  # any reader of the format can unpack them
        with gzip.open(path.removeprefix("file:")) as file:
            assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_records(write_archives(pages, str(tmp_path))).count() == 0


@pytest.mark.parametrize(("ranges", "want"), [
    ([], []), ([(0, 5), (5, 5), (90_000, 1)], [[(0, 5), (5, 5)], [(90_000, 1)]]),
    ([(0, 9 << 20), (9 << 20, 1)], [[(0, 9 << 20)], [(9 << 20, 1)]])])
def test_neighbouring_ranges_share_a_read(ranges, want):
    assert list(coalesce_ranges(ranges)) == want


def test_different_pages_under_one_id_keep_their_payloads(spark, tmp_path):
    same, own = "<p>" + "same " * 50, "<p>" + "own " * 50
    pages = spark.createDataFrame([(1, "a", same), (2, "b", same), (2, "c", own)],
                                  "page_id long, url string, html string")
    got = {(r.url, r.record_type, r.payload and bytes(r.payload).decode())
           for r in read_records(write_archives(pages, str(tmp_path))).collect()}
    assert got == {("a", "response", same), ("b", "revisit", None), ("c", "response", own)}
