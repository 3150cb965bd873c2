"""Tables read as streams of appended files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.tables import table_path


def file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``path`` in arrival order.

    A folder streams every file that lands in it; a single file streams its
    parent folder filtered to that file name.  The schema is taken from the
    files present at start, as streaming sources need a fixed schema.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, table_path(tables_dir, name), max_files_per_trigger)
