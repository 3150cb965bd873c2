"""Packing of documents into training sequences with a controlled mixture.

The documents of each source queue up in input order.  Queues are served by
deficit round-robin: a source earns tokens in proportion to its target share,
and once it has earned a slice (256 tokens) it puts one into the next free slot.
Every sequence has eight slots, so each is as close to the targets as whole
slices allow, and what a source is owed is carried to the next sequence - also
where the next sequence is made by another task.

Nothing runs through the queues one by one.  Slice ``u`` of a source is earned
at time ``(u + 1) / share``, whatever the others do, so the order of service is
a sort by that time, and slots are numbered by a prefix sum over time buckets.
When a source runs dry, the others go on in their proportions.  Only the last
slice of a source can be short; these come last.  All other sequences are full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.tokens import TokenEncoder, vocabulary_path
from quarry.operators.common import bounded_broadcast
from quarry.session import stored
from quarry.tables import read_table

SEQUENCE = 2048
SLOTS = 8


def tokenized(docs: DataFrame, encoder: TokenEncoder, end: int, source_col: str | None = "source",
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``ids`` (little-endian, 32 bits each) and number
    of tokens ``n``; ``part`` is the task that encoded the document and
    ``before`` the number of tokens of the same source ahead of it there."""
    shared = docs.sparkSession.sparkContext.broadcast(encoder)
    source = F.coalesce(F.col(source_col).cast("string"), F.lit("")) if source_col else F.lit("")
    rows = docs.select(F.col(id_col).alias("doc_id"), source.alias("source"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        queued: dict[str, int] = defaultdict(int)
        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at:at + 500]
                ids = [shared.value.encode(t, end) for t in some["text"]]
                before = []
                for name, tokens in zip(some["source"], ids):
                    before.append(queued[name])
                    queued[name] += len(tokens)
                yield pd.DataFrame({"doc_id": some["doc_id"].array, "source": some["source"].array, "part": part,
                                    "before": before, "n": [*map(len, ids)], "ids": [i.tobytes() for i in ids]})

    kind = dict(rows.dtypes)["doc_id"]
    return rows.mapInPandas(encode, f"doc_id {kind}, source string, part int, before long, n long, ids binary")


def pack(docs: DataFrame, encoder: TokenEncoder, end: int = 1, targets: dict[str, float] | None = None,
         sequence: int = SEQUENCE, slots: int = SLOTS, source_col: str | None = "source",
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents in sequences of at most ``sequence`` tokens.

    A piece has ``doc_id``, ``source``, ``start`` (tokens of its document before
    it), ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.
    Every document ends with the id ``end``; a missing or empty text is just
    that.  ``targets`` are shares by source, in any unit; a source without one
    counts as many tokens as it has, and all do by default, which spreads each
    evenly.  Documents without a source are one queue.  Repeated rows are packed
    as often as they come, an empty table gives no piece, and other columns are
    ignored.
    """
    if sequence % slots:
        raise ValueError("sequence must be a multiple of slots")
    size = sequence // slots
    tokens = stored(tokenized(docs, encoder, end, source_col, id_col, text_col), "tokens", compression="zstd")
    parts = tokens.groupBy("source", "part").agg(F.sum("n").alias("tokens"))
    queue = Window.partitionBy("source")
    share = F.col("total").cast("double")
    for name, weight in (targets or {}).items():
        if weight <= 0:
            raise ValueError("targets must be over 0")
        share = F.when(F.col("source") == name, F.lit(float(weight))).otherwise(share)
    parts = stored(
        parts.withColumns({"ahead": F.sum("tokens").over(queue.orderBy("part")) - F.col("tokens"),
                           "total": F.sum("tokens").over(queue)}).withColumn("share", share), "queues")
    found = parts.agg(F.sum("tokens"), F.max(F.col("total") / F.col("share"))).first()
    buckets = min(100_000, 1 + (found[0] or 0) // 4_000_000)

    placed = tokens.join(bounded_broadcast(parts.drop("tokens")), ["source", "part"]).withColumn(
        "from", F.col("ahead") + F.col("before"))
    slices = F.sequence(F.expr(f"`from` div {size}"), F.expr(f"(`from` + n - 1) div {size}"))
    pieces = (
        placed.select("*", F.explode(slices).alias("slice"))
        .withColumn("begin", F.greatest("from", F.col("slice") * size))
        .withColumn("length", F.least(F.col("from") + F.col("n"), (F.col("slice") + 1) * size) - F.col("begin"))
        .withColumn("start", F.col("begin") - F.col("from"))
        .withColumn("full", (F.col("slice") + 1) * size <= F.col("total"))
        .withColumn("time", F.when(F.col("full"), (F.col("slice") + 1) * size / F.col("share")))
        .withColumn("bucket", F.when(F.col("full"), F.floor(F.col("time") / (found[1] or 1.0) * buckets)).otherwise(buckets + 1))
        .withColumn("opens", (F.col("begin") % size == 0).cast("long"))
        .withColumn("ids", F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))"))
        .withColumn("ids_crc32", F.crc32("ids"))
    )
    counts = pieces.groupBy("bucket").agg(F.sum("opens").alias("slots"))
    ahead = counts.select("bucket", (F.sum("slots").over(Window.orderBy("bucket")) - F.col("slots")).alias("slots_ahead"))
    served = Window.partitionBy("bucket").orderBy("time", "source", "begin")
    slot = F.col("slots_ahead") + F.sum("opens").over(served) - 1
    filled = Window.partitionBy("sequence_id").orderBy("slot", "begin")
    return (
        pieces.select("doc_id", "source", "start", "length", "ids", "ids_crc32", F.col("n").alias("doc_tokens"),
                      "bucket", "time", "begin", "opens")
        .join(F.broadcast(ahead), "bucket").withColumn("slot", slot)
        .withColumn("sequence_id", F.expr(f"slot div {slots}"))
        .withColumn("offset", F.sum("length").over(filled) - F.col("length"))
        .select("doc_id", "source", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset")
    )


def token_ids(ids: bytes) -> np.ndarray:
    """The ids in a binary column."""
    return np.frombuffer(ids, dtype="<u4")


def packed_documents(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    return pack(docs, TokenEncoder(vocabulary or vocabulary_path(), special_tokens=True)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
