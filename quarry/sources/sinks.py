"""Text sinks: results written as delimited text part files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def key_value_lines(df: DataFrame, cols: Sequence[str], sep: str = "\t") -> DataFrame:
    """One ``line`` per row: the columns as text joined by ``sep``; a missing
    value is an empty field, so that later columns keep their place."""
    return df.select(F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]).alias("line"))


def write_key_value(df: DataFrame, path: str, cols: Sequence[str], sep: str = "\t") -> str:
    """Write rows as ``sep``-separated text part files to a new folder.

    Fails when ``path`` already exists, so a finished export is never
    overwritten or mixed with another run.  Row order of ``df`` is kept
    across part files (part numbers follow a sorted input's ranges).
    """
    key_value_lines(df, cols, sep).write.mode("errorifexists").text(path)
    return path


def read_lines_back(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text export, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
