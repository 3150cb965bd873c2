import bz2
import gzip
import io
import os
import zipfile

from quarry.plans import corpus as corpus_jobs
from quarry.sources import corpus, fetch
from quarry.sources.fetch import fetch_urls


def _files(spark, items):
    return spark.createDataFrame([(p, bytearray(c)) for p, c in items], "path string, content binary")


def test_decompress_names_lines_and_reports_bad_files(spark):
    # Made up for the test: small files, one truncated on purpose, one with an unknown suffix.
    good = bz2.compress(b"first\r\nsecond\n")
    files = _files(spark, [("/in/a.txt.bz2", good), ("/in/b.txt.gz", gzip.compress(b"x\ny")),
                           ("/in/broken.txt.bz2", good[:20]), ("/in/odd.txt.lz9", b"zz"),
                           ("/in/empty.txt.bz2", bz2.compress(b"")), ("/in/c.zip", b"ignored")])
    rows = corpus.expand_compressed(files).collect()
    lines = sorted((r.file_name, r.line_no, r.text) for r in rows if r.error is None)
    assert lines == [("a.txt", 1, "first"), ("a.txt", 2, "second"), ("b.txt", 1, "x"), ("b.txt", 2, "y")]
    errors = sorted(r.path for r in rows if r.error is not None)
    assert errors == ["/in/broken.txt.bz2", "/in/odd.txt.lz9"]


def test_concatenated_streams_are_read_whole(spark):
    files = _files(spark, [("/in/m.txt.bz2", bz2.compress(b"a\n") + bz2.compress(b"b\n"))])
    assert [r.text for r in corpus.expand_compressed(files).orderBy("line_no").collect()] == ["a", "b"]


def test_zip_members_are_data_not_paths(spark, scratch):
    # Made up for the test: an archive with a folder entry and a "../" member, and a corrupt one.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("d/", "")
        zf.writestr("d/a.txt", "one\ntwo\n")
        zf.writestr("../b.txt", "three")
    files = _files(spark, [("/in/x.zip", buf.getvalue()), ("/in/bad.zip", b"PK\x03\x04junk")])
    before = set(os.listdir(scratch))
    rows = corpus.expand_archives(files).collect()
    lines = sorted((r.member, r.line_no, r.text) for r in rows if r.error is None)
    assert lines == [("../b.txt", 1, "three"), ("d/a.txt", 1, "one"), ("d/a.txt", 2, "two")]
    assert [r.path for r in rows if r.error is not None] == ["/in/bad.zip"]
    assert set(os.listdir(scratch)) == before


def test_text_source_reads_bzip2_in_place(spark, scratch):
    path = os.path.join(scratch, "book.txt.bz2")
    with open(path, "wb") as out:
        out.write(bz2.compress(b"alpha\nbeta\n"))
    got = [tuple(r) for r in corpus.decompress_text(spark, path).collect()]
    assert got == [("book.txt", "alpha"), ("book.txt", "beta")]
    assert os.path.exists(path)


def test_fetch_copies_and_reports_failures(spark, scratch):
    src = os.path.join(scratch, "src.txt")
    with open(src, "w") as out:
        out.write("hello")
    manifest = spark.createDataFrame([("file://" + src,), ("file://" + src + ".missing",)], "url string")
    dest = os.path.join(scratch, "dest")
    rows = {r.url: r for r in fetch_urls(manifest, dest, partitions=2).collect()}
    ok = rows["file://" + src]
    assert ok.bytes == 5 and open(ok.path).read() == "hello"
    assert rows["file://" + src + ".missing"].error is not None
    assert [name for _, _, names in os.walk(dest) for name in names] == ["src.txt"]


def test_fetch_keeps_urls_with_the_same_file_name_apart(spark, scratch):
    urls = []
    for folder in ("a", "b"):
        os.makedirs(os.path.join(scratch, folder))
        with open(os.path.join(scratch, folder, "same.txt"), "w") as out:
            out.write(folder)
        urls.append(("file://" + os.path.join(scratch, folder, "same.txt"),))
    spark.createDataFrame(urls, "url string").write.parquet(os.path.join(scratch, "url_manifest.parquet"))
    rows = corpus_jobs.copy_urls(spark, scratch, os.path.join(scratch, "out")).collect()
    assert sorted(open(r.path).read() for r in rows) == ["a", "b"]


def test_a_download_that_ends_early_is_an_error(monkeypatch, scratch):
    # Made up for the test: a response that announces ten bytes and sends five.
    class Response(io.BytesIO):
        headers = {"Content-Length": "10"}

    monkeypatch.setattr(fetch.urllib.request, "urlopen", lambda url, timeout: Response(b"hello"))
    row = fetch._fetch_one("http://example.test/x.txt", scratch, 1.0)
    assert "5 of 10 bytes" in row["error"] and row["path"] is None
    assert [name for _, _, names in os.walk(scratch) for name in names] == []


def test_files_are_checked_before_any_line_is_emitted():
    # Made up for the test: a generated text, then the same file cut short on purpose.
    text = "".join(f"line {i}\n" for i in range(500)).encode()
    rows = list(corpus._expand_compressed("/in/big.txt.gz", gzip.compress(text)))
    assert [r["line_no"] for r in rows] == list(range(1, 501))
    assert rows[-1]["text"] == "line 499"
    bad = list(corpus._expand_compressed("/in/big.txt.gz", gzip.compress(text)[:-30]))
    assert len(bad) == 1 and bad[0]["error"]


def test_extract_zip_reads_archives_from_storage(spark, scratch):
    path = os.path.join(scratch, "a.zip")
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("x/y.txt", "one\ntwo")
    rows = [tuple(r)[1:] for r in corpus.extract_zip(spark, path).orderBy("line_no").collect()]
    assert rows == [("x/y.txt", 1, "one"), ("x/y.txt", 2, "two")]


def test_fetch_into_a_storage_uri(spark, scratch):
    src = os.path.join(scratch, "u.txt")
    with open(src, "w") as out:
        out.write("abc")
    dest = "file://" + os.path.join(scratch, "uri_dest")
    rows = fetch_urls(spark.createDataFrame([("file://" + src,)], "url string"), dest).collect()
    assert rows[0].bytes == 3 and rows[0].error is None
    assert rows[0].path.startswith(os.path.join(scratch, "uri_dest")) and open(rows[0].path).read() == "abc"
