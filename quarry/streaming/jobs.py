"""Streaming aggregations and the runner that keeps them in a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.functions.dates import utc_date
from quarry.operators import text as text_ops
from quarry.operators.common import bounded_broadcast
from quarry.sources import caret
from quarry.streaming.keyed_table import create_table, upsert_batch


def word_counts(lines: DataFrame) -> DataFrame:
    """Running occurrences per lower-cased alphanumeric word."""
    return (text_ops.token_rows(lines, "alnum")
            .groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("n")))


def sentiment_counts(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Running matches per polarity; the lexicon is a static broadcast side."""
    tokens = text_ops.token_rows(lines, "boundary").withColumn("token", F.lower("token"))
    lex = bounded_broadcast(lexicon.select("word", "polarity"), text_ops.LEXICON_MAX_ROWS)
    return (tokens.join(lex, tokens["token"] == lex["word"])
            .groupBy("polarity").agg(F.count(F.lit(1)).alias("n")))


def classified_reviews(review_lines: DataFrame) -> DataFrame:
    return caret.classify_reviews(review_lines)


def business_ratings(classified: DataFrame) -> DataFrame:
    """Running review count and star sum per business over accepted lines."""
    good = classified.filter(F.col("reason").isNull())
    return good.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.sum("stars").alias("sum_stars"))


def daily_orders(orders: DataFrame) -> DataFrame:
    """Distinct orders per UTC order day.

    Repeated orders are dropped by ``order_id`` across all batches.  No
    watermark bounds the de-duplication state: late rows always count toward
    their own day, and the state holds every order id seen (sharded over the
    state store's partitions).
    """
    deduped = orders.dropDuplicates(["order_id"])
    return (deduped.groupBy(utc_date("order_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_orders")))


def run_upserts(aggregated: DataFrame, table: str, checkpoint: str,
                available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start ``aggregated`` in update mode, upserting every batch into ``table``.

    With ``available_now`` the query processes what has arrived, in as many
    batches as the source limits allow, and stops; otherwise it runs on a
    processing-time trigger until stopped.  Progress and state live in
    ``checkpoint``, so a restart resumes after the last committed batch.
    """
    create_table(aggregated.sparkSession, table, aggregated.schema)
    writer = (aggregated.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: upsert_batch(batch, batch_id, table)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rows to a Parquet folder; the file sink's log makes it exactly-once."""
    writer = rows.writeStream.format("parquet").outputMode("append") \
        .option("checkpointLocation", checkpoint).option("path", path)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
