"""Flight route summary: profiling, ranking and per-country balance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.common import top_k


def preview(df: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` rows; the schema is ``df.schema``."""
    return df.limit(n)


def sort_descending(df: DataFrame, column: str = "count") -> DataFrame:
    """All rows by ``column`` descending, NULLs last (a range-partitioned sort)."""
    return df.orderBy(F.desc_nulls_last(column))


def describe_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, as text.

    String columns are included: mean and stddev use only values that are
    entirely a number, min and max compare strings in binary order.
    """
    return df.describe(*(cols or df.columns))


def column_max(df: DataFrame, column: str = "count") -> DataFrame:
    """Ungrouped maximum of ``column``."""
    return df.agg(F.max(column).alias("max_value"))


def top_destinations(flights: DataFrame, k: int = 5) -> DataFrame:
    """Destinations with the most incoming flights, summing all origins."""
    sums = flights.groupBy("dest_country_name").agg(F.sum("count").cast("long").alias("flights"))
    return top_k(sums, k, F.desc_nulls_last("flights"), F.asc("dest_country_name"))


def traffic_balance(flights: DataFrame) -> DataFrame:
    """Flights in, out and their difference per country.

    Each route row is emitted once per role (destination, origin) and summed
    in a single aggregation, so one shuffle serves both directions.
    """
    roles = flights.select(
        F.explode(F.array(
            F.struct(F.col("dest_country_name").alias("country"),
                     F.col("count").alias("inbound"), F.lit(0).alias("outbound")),
            F.struct(F.col("origin_country_name").alias("country"),
                     F.lit(0).alias("inbound"), F.col("count").alias("outbound")),
        )).alias("r"))
    sums = roles.groupBy(F.col("r.country").alias("country")).agg(
        F.coalesce(F.sum("r.inbound"), F.lit(0)).cast("long").alias("inbound"),
        F.coalesce(F.sum("r.outbound"), F.lit(0)).cast("long").alias("outbound"),
    )
    return sums.withColumn("balance", F.col("inbound") - F.col("outbound"))
