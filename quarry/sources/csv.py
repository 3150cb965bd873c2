"""Delimited files with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def read_csv(spark: SparkSession, path: str, schema=None, sep: str = ",") -> DataFrame:
    """CSV with a header.  Pass ``schema`` in production: inference reads
    the whole input once more before the job starts."""
    reader = spark.read.option("header", True).option("sep", sep)
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV part files with a header to a new folder."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return path


#: Quotes are doubled, white space stays, the empty string is quoted and null is not.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: What an unquoted empty field reads as; no text holds it.
_MISSING = "\x00missing\x00"


def write_exact_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` so that ``read_typed_csv`` gives back every value: line
    feeds, quotes, surrounding spaces and empty strings in texts, and timestamps to the microsecond."""
    df.write.mode("errorifexists").options(**EXACT, nullValue="", emptyValue='""').csv(path)
    return path


def read_typed_csv(spark: SparkSession, path: str, schema: StructType | str) -> tuple[DataFrame, DataFrame]:
    """CSV files with a header as rows of ``schema``, and the records that do
    not fit it: ``reason`` and ``record``, the values as text by column.

    A record does not fit if a value does not parse, with the names of its
    columns as the reason, or if it has too many or too few values.  Quoted
    texts may hold line feeds, so each file is read by one task: keep files to a few hundred megabytes."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    bad = "_bad_record"
    text = StructType([StructField(f.name, StringType()) for f in schema] + [StructField(bad, StringType())])
    rows = (spark.read.schema(text).options(**EXACT, multiLine=True, enforceSchema=False, nullValue=_MISSING, emptyValue="",
                                            columnNameOfCorruptRecord=bad).csv(path))
    typed = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema]
    misfits = F.array_compact(F.array(*[
        F.when(F.col(f"`{f.name}`").isNotNull() & F.col(f"`{f.name}`").try_cast(f.dataType).isNull(), F.lit(f.name)) for f in schema]))
    reason = F.when(F.col(bad).isNotNull(), F.lit("number of values")).when(
        F.size(misfits) > 0, F.concat(F.lit("not of its type: "), F.array_join(misfits, ", ")))
    return rows.where(reason.isNull()).select(typed), rows.where(reason.isNotNull()).select(
        reason.alias("reason"), F.to_json(F.struct(*[f"`{f.name}`" for f in schema])).alias("record"))
