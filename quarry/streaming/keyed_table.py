"""A keyed table maintained by upserts from micro-batches.

Each micro-batch appends the rows it changed under ``batch_id=<n>/``.  A
batch replayed after a failure recomputes the same rows from the same
offsets and state, so at worst a key appears twice with identical values
in one batch; the current table is the latest version of every key, which
such repeats cannot change.  ``compact`` writes one row per key as a snapshot
beside the table, and reads go on from the newest snapshot, not from the first batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.fetch import filesystem_of


def create_table(spark: SparkSession, path: str, schema) -> None:
    """Make the table readable before any batch lands (an empty slice
    carrying the schema under ``batch_id=-1``)."""
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/batch_id=-1")


def upsert_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")


def _snapshots(path: str) -> str:
    return f"{path}-snapshots"


def _newest_snapshot(path: str) -> tuple[int, str] | None:
    """The last batch that a complete snapshot covers, and the snapshot's folder."""
    from pyarrow import fs

    filesystem, folder = filesystem_of(_snapshots(path))
    found = filesystem.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    done = [(int(f.base_name.split("-")[1]), f"{_snapshots(path)}/{f.base_name}") for f in found
            if f.base_name.startswith("through-") and filesystem.get_file_info(f"{f.path}/_SUCCESS").is_file]
    return max(done, default=None)


def read_current(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key: from the newest snapshot and the batches after it.

    Each value column is taken with its own ``max_by(value, batch_id)``:
    rows of one key and batch are identical (a replay repeats them), so all
    columns come from the same latest version, and numeric values keep the
    aggregation hash-based with a map-side combine.
    """
    log = spark.read.parquet(path)
    newest = _newest_snapshot(path)
    if newest:
        through, folder = newest
        snapshot = spark.read.parquet(folder).withColumn("batch_id", F.lit(through))
        log = log.where(F.col("batch_id") > through).unionByName(snapshot)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in values])


def compact(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Write the current table, one row per key, as a snapshot that later reads
    start from, and return it.  Without new batches the last snapshot stands.  No
    stream may write to the table meanwhile."""
    last = spark.read.parquet(path).agg(F.max("batch_id")).first()[0]
    if last is None:  # no batch has rows
        return read_current(spark, path, keys)
    newest = _newest_snapshot(path)
    if newest and newest[0] >= last:
        return spark.read.parquet(newest[1])
    folder = f"{_snapshots(path)}/through-{last}-{uuid.uuid4().hex}"
    read_current(spark, path, keys).write.parquet(folder)
    return spark.read.parquet(folder)
