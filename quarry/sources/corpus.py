"""Compressed and archived corpus files.

Files arrive as rows ``(path, content)`` - the shape of Spark's
``binaryFile`` source or of a landing table.  A compressed file or archive
cannot be split, so each file is expanded by one task; tasks run in
parallel across files and emit lines in bounded batches through
``mapInPandas``.  Expansion is pure (nothing is deleted, renamed or written
by the decoder), so a retried task gives the same rows.

A file's lines are emitted only after the whole file has been read once
without a decompression or decoding error, so a damaged file yields one
error row and no lines.  Files are read twice, first to check and then to emit, so
no lines are held in memory.
"""

from __future__ import annotations

import bz2
import gzip
import io
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import file_name, plain_path
from quarry.session import ship_by_value

# Codec suffixes expanded by ``expand_corpus``; ``.zip`` archives are expanded
# member by member.
CODECS = {".bz2": bz2.open, ".gz": gzip.open}
ARCHIVE_SUFFIX = ".zip"

EXPANDED_SCHEMA = (
    "path string, file_name string, member string, line_no bigint, text string, error string"
)
BATCH_LINES = 10_000


def binary_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Files as ``path, modification_time, length, content`` rows."""
    df = spark.read.format("binaryFile").load(paths)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of the files, directories or globs: ``path, text``.

    Spark's text source splits large plain and bzip2 files across tasks and
    decodes ``.gz`` and ``.bz2`` by suffix.
    """
    return (spark.read.text(paths)
            .select(plain_path("_metadata.file_path").alias("path"), F.col("value").alias("text")))


def decompress_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of compressed files read in place: ``file_name, text``, the file
    name without its codec suffix."""
    return read_lines(spark, paths).select(
        file_name("path", tuple(CODECS)).alias("file_name"), "text")


def extract_zip(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the file members of zip archives on storage:
    ``archive, member, line_no, text`` (unreadable archives give no lines;
    use ``expand_archives`` to see their error rows)."""
    return archive_lines(expand_archives(binary_files(spark, paths)))


def _lines(stream) -> Iterator[str]:
    text = io.TextIOWrapper(stream, encoding="utf-8", errors="strict", newline="\n")
    for raw in text:
        line = raw[:-1] if raw.endswith("\n") else raw
        yield line[:-1] if line.endswith("\r") else line


def _sound_lines(openers) -> Iterator[tuple[int, int, str]]:
    """``(stream index, line number, line)`` of every stream, produced only
    after all streams were read to their end without error (the first
    ``next`` raises otherwise).  The first pass checks and the second emits,
    so no lines are held, however many there are."""
    for opener in openers:
        for _ in _lines(opener()):
            pass
    for k, opener in enumerate(openers):
        for i, line in enumerate(_lines(opener()), start=1):
            yield k, i, line


def _checked(openers) -> tuple[Iterator | None, str | None]:
    """Start ``_sound_lines``; returns (lines, None) or (None, error)."""
    lines = _sound_lines(openers)
    try:
        first = next(lines)
    except StopIteration:
        return iter(()), None
    except Exception as exc:
        return None, f"{type(exc).__name__}: {exc}"

    def chained():
        yield first
        yield from lines
    return chained(), None


def _error_row(path, name, error):
    return {"path": path, "file_name": name, "member": None, "line_no": None, "text": None,
            "error": error}


def _batched(rows: Iterator[dict]) -> Iterator[pd.DataFrame]:
    buf = []
    for row in rows:
        buf.append(row)
        if len(buf) >= BATCH_LINES:
            yield pd.DataFrame(buf, columns=EXPANDED_SCHEMA_COLUMNS)
            buf = []
    if buf:
        yield pd.DataFrame(buf, columns=EXPANDED_SCHEMA_COLUMNS)


EXPANDED_SCHEMA_COLUMNS = [c.split()[0] for c in EXPANDED_SCHEMA.split(", ")]


def _expand_compressed(path: str, content: bytes) -> Iterator[dict]:
    name = path.rsplit("/", 1)[-1]
    suffix = next((s for s in CODECS if name.endswith(s)), None)
    if suffix is None:
        yield _error_row(path, name, "unknown suffix")
        return
    stripped = name[: -len(suffix)]
    opener = CODECS[suffix]
    lines, error = _checked([lambda: opener(io.BytesIO(content), "rb")])
    if error:
        yield _error_row(path, stripped, error)
        return
    for _, i, line in lines:
        yield {"path": path, "file_name": stripped, "member": None, "line_no": i, "text": line,
               "error": None}


def _expand_archive(path: str, content: bytes) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [m for m in archive.infolist() if not m.filename.endswith("/")]
    except Exception as exc:
        yield _error_row(path, None, f"{type(exc).__name__}: {exc}")
        return
    lines, error = _checked([lambda m=m: archive.open(m, "r") for m in members])
    if error:
        yield _error_row(path, None, error)
        return
    for k, i, line in lines:
        yield {"path": path, "file_name": None, "member": members[k].filename, "line_no": i,
               "text": line, "error": None}


def _expand_batches(batches: Iterator[pd.DataFrame], archives: bool) -> Iterator[pd.DataFrame]:
    expand = _expand_archive if archives else _expand_compressed
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            yield from _batched(expand(path, bytes(content) if content is not None else b""))


def expand_compressed(files: DataFrame) -> DataFrame:
    """Lines of every compressed file that is not a ``.zip`` archive.

    Output: ``path, file_name, member, line_no, text, error``.  Line rows
    have ``error`` NULL and ``file_name`` the path's last segment without
    its codec suffix; a file that fails to decompress or decode, or has an
    unknown suffix, gives one row with ``error`` set and no lines.  Lines
    are split at ``\\n`` with a trailing ``\\r`` removed; an empty file
    gives no rows.
    """
    picked = files.filter(~F.col("path").endswith(ARCHIVE_SUFFIX)).select("path", "content")
    return picked.mapInPandas(lambda it: _expand_batches(it, archives=False), EXPANDED_SCHEMA)


def expand_archives(files: DataFrame) -> DataFrame:
    """Lines of the file members of every ``.zip`` archive.

    Member names are data: they are reported exactly as stored (``..``
    and nested folders included) and never used as paths.  Folder entries
    are skipped; an unreadable archive gives one error row and no lines.
    """
    picked = files.filter(F.col("path").endswith(ARCHIVE_SUFFIX)).select("path", "content")
    return picked.mapInPandas(lambda it: _expand_batches(it, archives=True), EXPANDED_SCHEMA)


def compressed_lines(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("error").isNull()).select("file_name", "line_no", "text")


def archive_lines(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("error").isNull()).select(
        F.col("path").alias("archive"), "member", "line_no", "text")


def expansion_errors(expanded: DataFrame) -> DataFrame:
    return expanded.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


def write_lines_per_file(lines: DataFrame, path: str) -> str:
    """Write decompressed lines as text to a new folder, one sub-folder per
    ``file_name``, lines in order.  Each file's lines go to one task, so a
    file is always written whole by one writer."""
    (lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "text")
     .write.mode("errorifexists").partitionBy("file_name").text(path))
    return path


# Functions of this module run inside mapInPandas on executors.
ship_by_value(sys.modules[__name__])
