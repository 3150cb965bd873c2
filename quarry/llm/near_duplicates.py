"""Near duplicates by SimHash fingerprints.

A document's fingerprint has 64 bits; documents are linked when theirs differ
in at most three.  To find such pairs without comparing all, a fingerprint is
cut into three segments.  Three wrong bits cannot spoil two segments by more
than one bit each, so for two of the three segments both words lie within one
bit, and share a key under the Golay code (see ``quarry.llm.golay``).  One
fingerprint gives its nearby codewords for the first segment and its own for
the second, the other the reverse: about 32 keys a fingerprint in all.  Pairs
that share a key are verified on the whole fingerprint inside the join.

Equal fingerprints are one node from the start, so copies are never paired.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import golay
from quarry.llm.components import connected_components
from quarry.session import stored
from quarry.tables import read_table

#: First bit and number of bits of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_BITS = 3
#: Shingles whose hashes are counted at a time, so that a very long text needs little memory.
BLOCK = 1 << 16


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The fingerprint of a text, as a signed 64-bit integer.

    A-Z are lower-cased; words are runs of bytes other than ASCII white space.
    Every shingle of ``shingle`` words, repeats included, is hashed with XXH64
    (seed 42); a bit is set if it is set in over half of the hashes.  Fewer
    words are one shingle; no word gives 0.
    """
    import xxhash

    words = (text or b"").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(shingle)))) if len(words) >= shingle \
        else iter([b" ".join(words)])
    hashes = (xxhash.xxh64_intdigest(s, 42) for s in shingles)
    ones = np.zeros(64, dtype=np.int64)
    while len(block := np.fromiter(islice(hashes, BLOCK), dtype=">u8")):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count).view(">i8")[0])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each fingerprint, for the two sides of the join."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        words = [(prints.view(np.uint64) >> np.uint64(at)).astype(np.uint32) & np.uint32((1 << width) - 1)
                 for at, width in SEGMENTS]
        own = [golay.nearest(w) for w in words]
        near = [golay.nearby(w, width) for w, (_, width) in zip(words, SEGMENTS)]
        for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
            at, index = near[i]
            left = index << 12 | own[j][at]
            back, index = near[j]
            right = own[i][back] << 12 | index
            key = np.concatenate([left, right]).astype(np.int32) | np.int32(pair << 24)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key), pa.array(np.concatenate([prints[at], prints[back]])),
                 pa.array(np.arange(len(key)) < len(left))], names=["key", "print", "probe"])


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct fingerprints in the one column of
    ``prints`` that differ in 1 to ``max_bits`` bits; ``max_bits`` is 3 at most.
    A pair may come more than once."""
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits is between 0 and {MAX_BITS}")
    keys = prints.mapInArrow(_keys, "key int, print long, probe boolean")
    probes = keys.where("probe").select("key", F.col("print").alias("a"))
    index = keys.where("not probe").select("key", F.col("print").alias("b"))
    return probes.join(index, "key").where(
        (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def mark_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = MAX_BITS,
                         carry: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc`` of the columns in ``carry``
    (all, unless given), with its ``fingerprint`` (16 hex digits),
    ``component_id`` (the smallest id that can be reached over links) and
    ``kept``, which is true for one row of each component.

    A missing text counts as empty; all texts without a word have fingerprint
    zero and are linked like any others.  Rows may repeat: the first of those
    with the smallest id is kept.  A missing id is a component's id only if the
    component has no other.  An empty table gives an empty result; other
    columns may have any name.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in carry or docs.columns]).alias("doc"),
        F.struct(F.col(id_col).isNull().alias("none"), F.col(id_col).alias("id"),
                 F.monotonically_increasing_id().alias("row")).alias("rank"),
        fingerprint(F.col(text_col).cast("binary")).alias("print")), "fingerprints")
    groups = stored(rows.groupBy("print").agg(F.min("rank").alias("first")), "fingerprint-groups")
    roots = connected_components(close_fingerprints(groups.select("print"), max_bits))
    linked = groups.join(roots, groups.print == roots.node).select("print", "root", "first")
    lowest = linked.groupBy("root").agg(F.min("first").alias("lowest"))
    linked = linked.join(lowest, "root").select("print", "lowest")
    first = groups.join(linked, "print", "left").select("print", F.coalesce("lowest", "first").alias("first"))
    return rows.join(first, "print").select(
        "doc", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("first.id").alias("component_id"), (F.col("rank.row") == F.col("first.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; see ``mark_near_duplicates``."""
    return mark_near_duplicates(docs, id_col, text_col, shingle, max_bits).where("kept").select("doc.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: its fingerprint and the group of near copies it is in."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_near_duplicates(docs, carry=["doc_id"]).select(
        "doc.doc_id", "fingerprint", "component_id", "kept")
