"""Token counts of documents in flat token files.

A token file is nothing but 16-bit token ids, one document after the other,
each followed by a separator; there is no index.  Files are read in blocks by
many tasks at once.  A task finds the separators of its block in one vectorised
comparison.  Which document a block begins in, and where that document began,
follows from the blocks before it by a prefix scan over one row per block.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import shared_filesystem
from quarry.llm.tokens import TokenEncoder, vocabulary_path
from quarry.session import new_work_dir
from quarry.session import stored
from quarry.tables import read_table

#: The id after each document; ordinary text never contains it.
SEPARATOR = 50256
BLOCK_BYTES = 8 << 20


def write_token_files(docs: DataFrame, folder: str, encoder: TokenEncoder, separator: int = SEPARATOR,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the tokens of ``docs`` to flat files below ``folder`` in shared
    storage, one per task.  The result says which document is where: ``file``,
    ``ordinal`` and ``doc_id``; and how many ``bytes`` the file has, on its last
    row.  A task that is run again writes a new file, and only the files of the
    result count.  Missing texts are empty documents."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = shared_filesystem(folder)
        fs.create_dir(path, recursive=True)
        name, ordinal, size = f"tokens-{uuid.uuid4().hex}.bin", 0, 0
        with fs.open_output_stream(f"{path}/{name}") as file:
            for batch in batches:
                for text in batch["text"]:
                    data = shared.value.encode(text, separator, "<u2").tobytes()
                    file.write(data)
                    size += len(data)
                yield pd.DataFrame({"file": name, "ordinal": range(ordinal, ordinal + len(batch)),
                                    "doc_id": batch["doc_id"].array, "bytes": None})
                ordinal += len(batch)
        yield pd.DataFrame({"file": [name], "ordinal": [-1], "doc_id": [None], "bytes": [size]})

    kind = dict(rows.dtypes)["doc_id"]
    return stored(rows.mapInPandas(write, f"file string, ordinal long, doc_id {kind}, bytes long"), "token-manifest")


def count_tokens(files: DataFrame, folder: str, separator: int = SEPARATOR, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents in the token files of ``files`` (columns ``file`` and
    ``bytes``) below ``folder``: ``file``, ``ordinal``, ``n_tokens`` without the
    separator, and ``complete``, which is false for tokens after the last one.
    Two separators in a row hold a document of no tokens; an empty file has none."""
    block_bytes -= block_bytes % 2
    blocks = files.where("bytes > 0").select(
        "file", "bytes", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(bytes - 1) div {block_bytes}"))).alias("block"))

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, path = shared_filesystem(folder)
        for batch in batches:
            for name, size, block in zip(batch["file"], batch["bytes"], batch["block"]):
                begin = block * block_bytes
                with fs.open_input_file(f"{path}/{name}") as file:
                    ids = np.frombuffer(file.read_at(min(block_bytes, size - begin), begin), dtype="<u2")
                ends = np.flatnonzero(ids == separator) + begin // 2
                yield pd.DataFrame({"file": [name], "block": [block], "ends": [ends], "stop": [begin // 2 + len(ids)]})

    # A given number of partitions spreads the blocks; adaptive execution would merge these tiny rows.
    found = stored(blocks.repartition(min(10_000, max(1, blocks.count()))).mapInPandas(
        scan, "file string, block long, ends array<long>, stop long"), "separators")
    order = Window.partitionBy("file").orderBy("block")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        found.select("file", "block", "stop", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
        .select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ordinal"),
                F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"),
                (F.lead("block").over(order).isNull()).alias("final"))
    )
    every = found.join(carried, ["file", "block"])
    # The end of the file closes a document that has no separator.
    tail = F.col("final") & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("previous")) < F.col("stop") - 1)
    ends = F.when(tail, F.concat("ends", F.array("stop"))).otherwise(F.col("ends"))
    starts = F.concat(F.array("previous"), "ends")
    return every.select("file", "ordinal", "stop", F.posexplode(F.arrays_zip(ends.alias("end"), F.slice(starts, 1, F.size(ends)).alias("start")))).select(
        "file", (F.col("ordinal") + F.col("pos")).alias("ordinal"),
        (F.col("col.end") - F.col("col.start") - 1).alias("n_tokens"), (F.col("col.end") < F.col("stop")).alias("complete"))


def document_token_counts(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The number of tokens of every document, counted in token files that are
    written first."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    folder = new_work_dir(spark, "token-files")
    manifest = write_token_files(docs, folder, TokenEncoder(vocabulary or vocabulary_path()))
    counts = count_tokens(manifest.where("bytes is not null"), folder)
    return manifest.where("ordinal >= 0").join(counts, ["file", "ordinal"]).select("doc_id", "n_tokens", "complete")
