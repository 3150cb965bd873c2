"""Copying a manifest of URLs into a shared folder, on the executors."""

from __future__ import annotations

import hashlib
import os
import sys
import urllib.parse
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from quarry.session import ship_by_value

FETCH_SCHEMA = "url string, path string, bytes long, error string"


def _target_name(url: str) -> str:
    name = urllib.parse.urlparse(url).path.rsplit("/", 1)[-1]
    return name or "index"


def filesystem_of(dest_dir: str):
    """``(filesystem, folder)`` for a local folder or a storage URI
    (``file://``, ``hdfs://``, ``s3://``, ``gs://``, as pyarrow supports)."""
    from pyarrow import fs

    if "://" in dest_dir:
        return fs.FileSystem.from_uri(dest_dir)
    return fs.LocalFileSystem(), os.path.abspath(dest_dir)


def _fetch_one(url: str, dest_dir: str, timeout: float) -> dict:
    filesystem, folder = filesystem_of(dest_dir)
    name = _target_name(url)
    folder = f"{folder}/{hashlib.sha256(url.encode()).hexdigest()[:32]}"
    target = f"{folder}/{name}"
    tmp = f"{folder}/.{name}.{uuid.uuid4().hex}.part"
    try:
        filesystem.create_dir(folder, recursive=True)
        size = 0
        with urllib.request.urlopen(url, timeout=timeout) as src, filesystem.open_output_stream(tmp) as out:
            while chunk := src.read(1 << 20):
                out.write(chunk)
                size += len(chunk)
            announced = src.headers.get("Content-Length")
        if announced is not None and int(announced) != size:
            raise OSError(f"{size} of {announced} bytes received")
        filesystem.move(tmp, target)
        return {"url": url, "path": target, "bytes": size, "error": None}
    except Exception as exc:
        if filesystem.get_file_info(tmp).type.name != "NotFound":
            filesystem.delete_file(tmp)
        return {"url": url, "path": None, "bytes": None, "error": f"{type(exc).__name__}: {exc}"}


def fetch_urls(manifest: DataFrame, dest_dir: str, url_col: str = "url",
               partitions: int | None = None, timeout: float = 60.0) -> DataFrame:
    """Copy each URL to ``dest_dir/<hash of the URL>/<last path segment>``, so
    that equal file names stay apart; one row per URL with the stored path and
    bytes copied, or the error.  A download shorter than announced is an error.

    URLs are spread over ``partitions`` tasks (by default as many as can run at
    once) so executors fetch in parallel; one failure does not stop the rest.  Each copy goes to a unique temporary name first
    and is renamed into place, so a retried or speculative task never
    leaves a half-written file under the final name.  ``dest_dir`` is a
    folder every executor can reach: a mounted path or a storage URI.
    """
    tasks = partitions or manifest.sparkSession.sparkContext.defaultParallelism
    urls = manifest.select(manifest[url_col].alias("url")).repartition(tasks)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_fetch_one(u, dest_dir, timeout) for u in pdf["url"]]
            yield pd.DataFrame(rows, columns=["url", "path", "bytes", "error"])

    return urls.mapInPandas(run, FETCH_SCHEMA)


# Functions of this module run inside mapInPandas on executors.
ship_by_value(sys.modules[__name__])
