"""Helpers shared by the corpus operators: folds, text clean-up in SQL
expressions, and tables kept in the shared work folder."""

from __future__ import annotations

import string
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import new_work_dir

#: Seconds-long tasks: rows are cut into Arrow batches of at most this many.
BATCH_ROWS = 1000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document, from the CRC-32 of its id as text; a missing id
    counts as the empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


#: Capitals other than A-Z, and characters newer than Java's tables, which might be.
OTHER_CAPITALS = r"[\p{Lu}\p{Lt}\p{IsUppercase}\p{Cn}&&[^A-Z]]"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and only those, in lower case; null becomes empty.

    ``translate`` looks up each character by itself, so ``lower`` takes the
    texts without other capitals, where both give the same."""
    text = F.coalesce(text, F.lit(""))
    same = (F.octet_length(text) == F.length(text)) | ~text.rlike(OTHER_CAPITALS)
    return F.when(same, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def shared_filesystem(uri: str):
    """The pyarrow filesystem of a folder in shared storage, and the folder's
    path there.  Plain paths are local or mounted folders."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if urlsplit(uri).scheme == "file":
        return fs.LocalFileSystem(), urlsplit(uri).path
    return fs.FileSystem.from_uri(uri)


def _order() -> Column:
    return F.xxhash64(F.col("doc_id").cast("string"))


def thinned(rows: DataFrame, label: str, per_label: int) -> DataFrame:
    """About twice ``per_label`` rows of each label, or all: those with the
    lowest hashes of their ``doc_id``.  Rows without a label go."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share = F.coalesce(*[F.when(F.col(label) == v, F.lit(min(1.0, (2 * per_label + 100) / n)))
                         for v, n in counts.items()], F.lit(-1.0))
    return rows.where(F.pmod(_order(), F.lit(1_000_000)) <= share * 1_000_000)


def labelled_sample(docs: DataFrame, label: str, per_label: int, max_chars: int) -> DataFrame:
    """A bounded sample for fitting a model on the driver: of each label the
    ``per_label`` rows that come first by a hash of their id, without texts of
    over ``max_chars`` characters.  ``docs`` has ``doc_id``, ``text`` and the label.
    """
    near = thinned(docs.where(F.length("text") <= max_chars), label, per_label)
    window = Window.partitionBy(label).orderBy(F.pmod(_order(), F.lit(1_000_000)), "doc_id", "text")
    return near.select("doc_id", "text", label, F.row_number().over(window).alias("place")).where(
        F.col("place") <= per_label).orderBy(label, "place").select("text", label)


def for_blocks(df: DataFrame, purpose: str, compression: str = "snappy") -> str:
    """Write what each ``block`` needs to a folder of its own."""
    path = new_work_dir(df.sparkSession, purpose)
    df.repartition("block").write.option("compression", compression).partitionBy("block").parquet(path)
    return path


def of_block(path: str, block: int, columns: list[str]):
    """The ``columns`` that ``for_blocks`` wrote for a block, as a pandas frame."""
    import pandas as pd
    import pyarrow.parquet as pq
    from pyarrow import fs as arrow_fs

    fs, folder = shared_filesystem(path)
    found = fs.get_file_info(arrow_fs.FileSelector(f"{folder}/block={block}", allow_not_found=True))
    parts = [pq.read_table(f.path, filesystem=fs, columns=columns, partitioning=None) for f in found if f.path.endswith(".parquet")]
    return pd.concat([p.to_pandas() for p in parts]) if parts else pd.DataFrame({c: [] for c in columns})
