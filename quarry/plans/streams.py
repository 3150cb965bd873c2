"""Streaming jobs run to completion over the tables present now.

Each job keeps its progress and state under ``<work_dir>/checkpoint`` and
its keyed result under ``<work_dir>/table``, with a snapshot of one row per key
in ``<work_dir>/table-snapshots`` after each run.  Calling a job again with the
same ``work_dir`` resumes: files already processed are skipped, new files
are added, and nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as text_ops
from quarry.session import new_work_dir
from quarry.streaming import jobs
from quarry.streaming.keyed_table import compact
from quarry.streaming.sources import file_stream
from quarry.tables import read_table, table_path


def _source(tables_dir, name, source_path):
    return source_path or table_path(tables_dir, name)


def word_count_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running alphanumeric word counts over book lines arriving as files."""
    work = work_dir or new_work_dir(spark, "word_count_stream")
    lines = file_stream(spark, _source(tables_dir, "book_lines", source_path), max_files_per_trigger)
    q = jobs.run_upserts(jobs.word_counts(lines), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return compact(spark, f"{work}/table", ["word"]).select("word", "n")


def sentiment_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running positive and negative totals; always both rows, zero allowed."""
    work = work_dir or new_work_dir(spark, "sentiment_stream")
    lexicon = text_ops.sentiment_lexicon(read_table(spark, tables_dir, "opinion_words"))
    lines = file_stream(spark, _source(tables_dir, "book_lines", source_path), max_files_per_trigger)
    q = jobs.run_upserts(jobs.sentiment_counts(lines, lexicon), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    current = compact(spark, f"{work}/table", ["polarity"])
    sums = current.agg(
        F.coalesce(F.sum(F.when(F.col("polarity") == "pos", F.col("n"))), F.lit(0)).cast("long").alias("pos"),
        F.coalesce(F.sum(F.when(F.col("polarity") == "neg", F.col("n"))), F.lit(0)).cast("long").alias("neg"))
    return sums.select(F.explode(F.array(
        F.struct(F.lit("pos").alias("polarity"), F.col("pos").alias("n")),
        F.struct(F.lit("neg").alias("polarity"), F.col("neg").alias("n")))).alias("r")).select("r.*")


def business_rating_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                           source_path: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Running review count and mean rating per business; rejected lines are
    appended to ``<work_dir>/quarantine`` by a second query on the same
    source."""
    work = work_dir or new_work_dir(spark, "business_rating_stream")
    lines = file_stream(spark, _source(tables_dir, "review_lines", source_path), max_files_per_trigger)
    classified = jobs.classified_reviews(lines)
    rejected = classified.filter(F.col("reason").isNotNull()).select("line_id", "line", "n_fields", "reason")
    queries = [
        jobs.run_upserts(jobs.business_ratings(classified), f"{work}/table", f"{work}/checkpoint"),
        jobs.run_append(rejected, f"{work}/quarantine", f"{work}/quarantine_checkpoint"),
    ]
    jobs.await_all(queries)
    current = compact(spark, f"{work}/table", ["business_id"])
    return current.select("business_id", "n_reviews",
                          (F.col("sum_stars") / F.col("n_reviews")).alias("avg_stars"))


def daily_orders_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                        source_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct orders per order day over orders arriving as files; late rows
    count toward their own day."""
    work = work_dir or new_work_dir(spark, "daily_orders_stream")
    orders = file_stream(spark, _source(tables_dir, "shop_orders", source_path), max_files_per_trigger)
    q = jobs.run_upserts(jobs.daily_orders(orders), f"{work}/table", f"{work}/checkpoint")
    q.awaitTermination()
    return compact(spark, f"{work}/table", ["day"]).select("day", "n_orders")
