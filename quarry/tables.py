"""Reading the input tables of a folder: one Parquet, CSV or text file or folder per table."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.fields import file_name
from quarry.sources.caret import read_caret_lines
from quarry.sources.corpus import read_lines
from quarry.sources.csv import read_csv


def table_path(tables_dir: str, name: str, kind: str = "parquet") -> str:
    if "://" in tables_dir:
        return f"{tables_dir.rstrip('/')}/{name}.{kind}"
    return os.path.join(tables_dir, f"{name}.{kind}")


def _read_text(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Lines of books as ``book`` (the file's name) and ``text``, others as ``line_id`` and ``line``."""
    if name == "book_lines":
        return read_lines(spark, path).select(file_name("path").alias("book"), "text")
    return read_caret_lines(spark, path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``: ``name.parquet`` or, where there
    is none, ``name.csv`` with a header (types are inferred) or the lines of
    ``name.txt``.  Column pruning and filters written later in the plan reach
    the scan."""
    readers = {"parquet": spark.read.parquet, "csv": lambda path: read_csv(spark, path),
               "txt": lambda path: _read_text(spark, path, name)}
    missing = None
    for kind, read in readers.items():
        try:
            return read(table_path(tables_dir, name, kind))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            missing = missing or error
    raise missing
