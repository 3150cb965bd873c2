"""Session helpers: a tuned session builder and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(master: str | None = None, app_name: str = "quarry",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create (or get) a session with the settings these jobs assume.

    Without ``master`` and ``shuffle_partitions``, those of ``spark-submit``,
    the configuration files or Spark itself hold.

    Adaptive execution coalesces small shuffles and splits skewed join
    partitions at run time; timestamps are read and bucketed in UTC.
    Streaming state lives in RocksDB on local disk (checkpointed through
    changelogs to the checkpoint folder) rather than in executor memory, so
    de-duplication and running totals can hold far more keys than memory.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
        .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage, keep streaming progress or export files put their
    output below this folder, so every executor can reach it and it survives
    the loss of any one machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "checkpoints, streaming progress and exports")
    return configured


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder below the checkpoint folder."""
    base = checkpoint_dir(spark)
    return _join(base, "quarry", f"{purpose}-{uuid.uuid4().hex}")


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and
    read back.  Its lineage ends there, so a lost executor costs no more than
    a re-read, and later steps do not compute it again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_run_dir(spark: SparkSession, purpose: str, output_dir: str | None = None) -> str:
    """A fresh folder for one run of a job: ``<output_dir>/run-<time>-<id>``
    when an output folder is given, else a new folder below the checkpoint
    folder.  Jobs only ever create such folders and never delete or replace
    earlier output; a run that was stopped leaves an incomplete folder, and the
    rerun writes its own complete one.  ``latest_run`` finds the newest of these.
    """
    if output_dir is None:
        return new_work_dir(spark, purpose)
    import datetime

    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return _join(output_dir, f"run-{stamp}-{uuid.uuid4().hex[:8]}")


def latest_run(output_dir: str, table: str) -> str:
    """The folder of ``table`` in the newest run below ``output_dir`` that wrote
    it completely; runs that were stopped are passed over."""
    from pyarrow import fs

    filesystem, folder = (fs.FileSystem.from_uri(output_dir) if "://" in output_dir
                          else (fs.LocalFileSystem(), os.path.abspath(output_dir)))
    for run in sorted((f.base_name for f in filesystem.get_file_info(fs.FileSelector(folder))), reverse=True):
        if run.startswith("run-") and filesystem.get_file_info(f"{folder}/{run}/{table}/_SUCCESS").is_file:
            return _join(output_dir, run, table)
    raise FileNotFoundError(f"no complete run with {table} below {output_dir}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)



def ship_by_value(module) -> None:
    """Serialize ``module``'s functions by value when Spark sends them to
    executors, so Python workers run them without this package installed.

    Only for modules whose executor-side functions use nothing from this
    package outside the module itself (the standard library and pandas are
    imported on the workers as usual).
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
