"""Small shared operators: top-k and size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows by ``order``.  Spark plans ``orderBy`` + ``limit``
    as a per-partition bounded heap merged once (TakeOrderedAndProject), so
    no global sort or shuffle of all rows happens."""
    return df.orderBy(*order).limit(k)


def bounded_broadcast(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking its size.

    Counting at most ``max_rows + 1`` rows proves the bound; a larger side is
    returned unmarked and the join falls back to a shuffle join chosen by
    adaptive execution.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def rows_of_keys(rows: DataFrame, keys: DataFrame, column: str, max_keys: int = 1_000_000) -> DataFrame:
    """``rows`` without those whose ``column`` is not in ``keys``, if the keys
    are few enough to broadcast; otherwise all of them.  For use before a
    shuffle that ends in an inner join with ``keys``, which it makes smaller."""
    keys = keys.select(column).distinct()
    if keys.limit(max_keys + 1).count() > max_keys:
        return rows
    return rows.join(F.broadcast(keys), column, "left_semi")


def row_numbers(df: DataFrame, column: str, *order: Column) -> DataFrame:
    """``df`` with its rows numbered from 0 in ``column``, by ``order`` if there is one.

    Each task numbers its own rows; only the number of rows per task is summed up in one place."""
    if order:
        df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row = F.monotonically_increasing_id()
    rows = stored(df.select("*", F.shiftright(row, 33).alias("_part"), row.bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")), column)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_part").withColumn(column, F.col("_start") + F.col("_row")).drop("_part", "_row", "_start")


def pairs_within(sets: DataFrame, column: str, piece: int = 1000) -> DataFrame:
    """All unordered pairs ``a`` < ``b`` within each row's array ``column``, which is sorted and holds nothing twice.

    An array of more than ``piece`` elements is cut into pieces; each two
    pieces become a row of their own, and these are dealt to all tasks."""
    items = F.col(column)
    pieces = F.ceil(F.size(items) / piece).cast("int")
    both = F.expr("flatten(transform(sequence(0, _n - 1), i -> transform(sequence(i, _n - 1), j -> struct(i, j))))")
    large = (sets.where(F.size(items) > piece).select(items.alias("_all"), pieces.alias("_n"))
             .select("_all", F.explode(both).alias("_at"))
             .select(*[F.slice("_all", F.col(f"_at.{c}") * piece + 1, piece).alias(s) for c, s in (("i", "_a"), ("j", "_b"))])
             .repartition(F.col("_a")[0], F.col("_b")[0]))
    rows = sets.where(F.size(items) <= piece).select(items.alias("_a"), items.alias("_b")).unionByName(large)
    return rows.select(F.explode("_a").alias("a"), "_b").select("a", F.explode("_b").alias("b")).where("a < b")
