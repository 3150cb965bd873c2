"""Exact duplicates: documents whose whole texts are byte for byte the same.

Texts are grouped by a 128-bit content hash.  Only hashes that occur more than
once are looked at again: their texts are compared byte for byte by grouping on
the text itself, so two different texts that share a hash stay apart.  Each
task sends one row per distinct text, so a group that holds a third of all
documents is as cheap as any other, and texts that occur once never move.

Rows are numbered to tell copies apart, and stored with their numbers: a second
scan of the input may number them differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.common import bounded_broadcast
from quarry.session import stored
from quarry.tables import read_table


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with the group it belongs to:
    ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``.

    ``keep`` names the row that stays: the one with the ``smallest`` or the
    ``largest`` id.  A missing text counts as empty, and all empty texts are
    one group.  Among rows that repeat id and text, exactly one stays.  A
    missing id ranks below every other.  An empty table gives an empty result;
    other columns may have any name.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep is 'smallest' or 'largest', not {keep!r}")
    text = F.coalesce(F.col(text_col), F.lit(""))
    pick = F.max if keep == "largest" else F.min
    rows = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("rank"),
        F.unhex(F.md5(text.cast("binary"))).alias("hash"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("sha"),
    ), "numbered-documents", compression="zstd")
    repeated = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    groups = (
        rows.select("hash", "sha", F.coalesce(F.col(f"doc.{text_col}"), F.lit("")).alias("content"), "rank")
        .join(bounded_broadcast(repeated), "hash", "left_semi")
        .groupBy("hash", "sha", "content")
        .agg(pick("rank").alias("first"), F.count(F.lit(1)).alias("size"))
        .select("hash", "sha", "first", "size")
    )
    return (
        rows.select("doc", "rank", "hash", "sha").join(groups, ["hash", "sha"], "left")
        .select(
            "doc",
            F.when(F.col("size").isNull(), F.col("rank.id")).otherwise(F.col("first.id")).alias("keep_id"),
            F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            F.coalesce(F.col("rank.row") == F.col("first.row"), F.lit(True)).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with their columns; see ``mark_duplicates``."""
    return mark_duplicates(docs, id_col, text_col, keep).where("kept").select("doc.*")


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: which document of its group of equal texts stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return mark_duplicates(docs, keep="largest").select(
        "doc.doc_id", "keep_id", "group_size", "kept", "text_sha256")


EXACT_DUPLICATE_GROUPS_SQL = """
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY coalesce(text, '')) AS keep_id,
       count(*) OVER (PARTITION BY coalesce(text, '')) AS group_size,
       row_number() OVER (PARTITION BY coalesce(text, '') ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
"""
