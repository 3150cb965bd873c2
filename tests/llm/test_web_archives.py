import hashlib
import time

from pyspark.sql import functions as F

from quarry.llm.web_archives import archived_pages, http_message, http_payload, read_records, reassemble, write_archives
from quarry.tables import read_table

# Pages made up for the tests.
PAGES = [(1, "http://a/", "<p>" + "x" * 200), (0, "http://b/", "<p>" + "x" * 200), (2, None, None), (3, "u\r\nv", ""),
         (4, "http://c/", "short"), (5, "http://d/", "short"), (6, "http://e/ü", "é\r\n0\r\n\r\n" * 9000),
         (7, "http://f/", "<p>" + "x" * 200), (8, "http://g/", "y" * 100), (8, "http://g/", "y" * 100)]


def test_chunked_framing():
    for payload in (b"", b"a", b"0\r\n\r\n", bytes(range(256)) * 100):
        message = http_message(payload)
        assert http_payload(message) == payload
        assert http_payload(message[:-6]) is None or not payload
    assert http_payload(b"HTTP/1.1 200 OK\r\n\r\nplain") == b"plain"
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert http_payload(b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\nzz\r\nabc") is None


def test_round_trip_with_segments_and_revisits(spark, scratch):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3, "page_id")
    records = read_records(write_archives(pages, f"{scratch}/warc", segment_bytes=500), f"{scratch}/warc")
    assert records.where("type = 'continuation'").count() > 50
    found = reassemble(records).collect()
    assert len(found) == len(PAGES) and all(r.complete for r in found)
    html = {i: (h or "").encode() for i, _, h in PAGES}
    written = {r.record_id: r for r in found if r.type == "response"}
    assert all(bytes(r.payload) == html[int(r.page_id)] for r in written.values())
    revisits = sorted((int(r.page_id), int(written[r.refers_to].page_id)) for r in found if r.type == "revisit")
    assert revisits == [(1, 0), (7, 0), (8, 8)]
    assert all(r.digest == hashlib.sha256(html[int(r.page_id)]).hexdigest() for r in found)


def test_revisits_name_written_pages_where_every_scan_has_another_order(spark, scratch):
    pages = spark.createDataFrame([(i, "u", f"{i % 20}" * 200) for i in range(200)], "page_id long, url string, html string").coalesce(1)
    shuffled = pages.mapInPandas(lambda batches: (b.sample(frac=1, random_state=time.time_ns() % 2**32) for b in batches), pages.schema)
    found = reassemble(read_records(write_archives(shuffled, f"{scratch}/warc"), f"{scratch}/warc")).collect()
    written = {r.record_id: int(r.page_id) for r in found if r.type == "response"}
    assert sorted(written.values()) == list(range(20))
    assert all(written[r.refers_to] == int(r.page_id) % 20 for r in found if r.type == "revisit")


def test_damaged_and_repeated_segments(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a" * 3000), (2, "u", "b" * 3000)], "page_id long, url string, html string")
    records = read_records(write_archives(pages, f"{scratch}/warc", 500), f"{scratch}/warc")
    repeated = reassemble(records.union(records.where("segment > 2"))).collect()
    assert all(r.complete for r in repeated)
    for lost in ("segment = 3", "total is not null"):
        origin = records.where("page_id = '1'").first().record_id
        damaged = records.where(~F.coalesce((F.col("origin") == origin) & F.expr(lost), F.lit(False)))
        found = {r.page_id: r for r in reassemble(damaged).collect()}
        assert not found["1"].complete and found["1"].payload is None and found["2"].complete


def test_no_pages(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert reassemble(read_records(write_archives(pages, f"{scratch}/warc"), f"{scratch}/warc")).count() == 0


def test_query_equals_a_plain_grouping(spark, sf0001):
    pages = [(r.page_id, (r.html or "").encode()) for r in read_table(spark, sf0001, "pages").collect()]
    first = {}
    for i, h in sorted(pages):
        first.setdefault(h, i)
    expected = sorted((i, len(h), hashlib.sha256(h).hexdigest(), "response" if len(h) < 100 or first[h] == i else "revisit",
                       None if len(h) < 100 or first[h] == i else first[h]) for i, h in pages)
    found = archived_pages(spark, sf0001).collect()
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found) == expected
