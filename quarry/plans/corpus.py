"""Landing-folder jobs over ``corpus_files`` (path, content of each file)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as text_ops
from quarry.session import new_run_dir
from quarry.sources import corpus
from quarry.sources.fetch import fetch_urls
from quarry.tables import read_table


def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "corpus_files")


def _store(spark, expanded: DataFrame, out: str) -> DataFrame:
    expanded.write.mode("errorifexists").parquet(f"{out}/expanded")
    stored = spark.read.parquet(f"{out}/expanded")
    corpus.expansion_errors(stored).write.mode("errorifexists").parquet(f"{out}/errors")
    return stored


def decompress_corpus_files(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Decompress every bzip2/gzip file into lines named after the file.

    Writes ``lines/file_name=<name>/`` text folders and an ``errors`` table
    (path, reason) for bad or unknown files; inputs are never changed.
    Returns ``file_name, line_no, text``.
    """
    out = new_run_dir(spark, "decompress_corpus_files", output_dir)
    stored = _store(spark, corpus.expand_compressed(_files(spark, tables_dir)), out)
    lines = corpus.compressed_lines(stored)
    corpus.write_lines_per_file(lines, f"{out}/lines")
    return lines


def extract_zip_members(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Expand every zip archive into ``archive, member, line_no, text``;
    unreadable archives go to the ``errors`` table."""
    out = new_run_dir(spark, "extract_zip_members", output_dir)
    stored = _store(spark, corpus.expand_archives(_files(spark, tables_dir)), out)
    return corpus.archive_lines(stored)


def corpus_file_word_count(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Alphanumeric word frequencies over all compressed and archived files."""
    out = new_run_dir(spark, "corpus_file_word_count", output_dir)
    files = _files(spark, tables_dir)
    expanded = corpus.expand_compressed(files).unionByName(corpus.expand_archives(files))
    stored = _store(spark, expanded, out)
    lines = stored.filter(F.col("error").isNull()).select("text")
    return text_ops.word_counts(lines, "alnum")


def copy_urls(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Copy every URL of the table ``url_manifest`` (column ``url``) to shared storage.

    Returns ``url, path, bytes, error``; each URL is fetched once.
    """
    out = new_run_dir(spark, "copy_urls", output_dir)
    return fetch_urls(read_table(spark, tables_dir, "url_manifest"), f"{out}/files").checkpoint(eager=True)
