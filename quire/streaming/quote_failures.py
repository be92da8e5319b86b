"""Hourly quote and failure counts per shop, kept while price quotes stream in.

A quote counts for the hour of its ``quoted_at`` if it is received within
``MAX_DELAY`` of it.  Later ones go to a table of their own.  That depends on a
quote's own two times only, so the cuts between micro-batches don't matter.

Counts are kept in Spark's state store by hour received as well as hour quoted.
The watermark follows ``received_at``: once it has passed an hour received,
nothing can change that hour's counts, and their state is dropped.  Each micro-batch
writes the counts that it changed, and readers take the last ones written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.session import new_run_dir, use_utc
from quire.sources.tables import read_table, table_path
from quire.streaming.common import batch_path, complete_attempt, file_stream, read_committed, run_stream, write_batch

MAX_DELAY = "24 hours"
#: How far files may bring quotes out of the order in which they were received.
DISORDER = "1 hour"
COUNTS = "country string, received timestamp, hour timestamp, quotes bigint, failed bigint"


def is_late(max_delay: str = MAX_DELAY):
    """Whether a quote was received more than ``max_delay`` after it was made."""
    return F.col("received_at") > F.col("quoted_at") + F.expr(f"INTERVAL {max_delay}")


def _each_once(quotes: DataFrame, disorder: str) -> DataFrame:
    """A stream's quotes without redelivered copies, which have the same ``received_at``."""
    return quotes.withWatermark("received_at", disorder).dropDuplicates(["quote_id", "received_at"])


def hourly_counts(quotes: DataFrame, disorder: str = DISORDER) -> DataFrame:
    """Running counts of a stream's quotes per shop, hour received and hour quoted."""
    received = F.window("received_at", "1 hour")
    return (_each_once(quotes, disorder)
            .groupBy("country", received.alias("received"), F.date_trunc("hour", "quoted_at").alias("hour"))
            .agg(F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("status") != "OK").alias("failed"))
            .select("country", F.col("received.start").alias("received"), "hour", "quotes", "failed"))


def start_quote_failures(spark: SparkSession, source: str, out_dir: str, checkpoint_dir: str, schema,
                         available_now: bool = True, poll_seconds: int | None = None,
                         max_files_per_trigger: int | None = None, max_delay: str = MAX_DELAY,
                         disorder: str = DISORDER) -> list:
    """Start counting the quotes that arrive at ``source``, and setting late ones aside.

    Writes the tables ``counts`` and ``late`` under ``out_dir``.  A file may bring
    quotes received up to ``disorder`` before the last ones; older ones are taken for redelivered copies.
    """
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if complete_attempt(spark, batch_path(f"{out_dir}/counts", batch_id)):
            # Replayed after its output was written: the state store must still take the batch.
            batch.write.format("noop").mode("overwrite").save()
        write_batch(batch, f"{out_dir}/counts", batch_id)

    quotes = file_stream(spark, source, schema, max_files_per_trigger)
    counts = (hourly_counts(quotes.filter(~is_late(max_delay)), disorder).writeStream.outputMode("update")
              .foreachBatch(handle).option("checkpointLocation", f"{checkpoint_dir}/counts"))
    late = (_each_once(quotes.filter(is_late(max_delay)), disorder).writeStream.format("parquet")
            .option("path", f"{out_dir}/late").option("checkpointLocation", f"{checkpoint_dir}/late"))
    return [run_stream(writer, available_now, poll_seconds) for writer in (counts, late)]


def current_failures(spark: SparkSession, out_dir: str) -> DataFrame:
    """Quotes and failed quotes per shop and hour so far."""
    written = read_committed(spark, f"{out_dir}/counts", spark.createDataFrame([], COUNTS).schema)
    if written is None:
        written = spark.createDataFrame([], f"{COUNTS}, batch_id int")
    last = written.groupBy("country", "received", "hour").agg(
        F.max_by(F.struct("quotes", "failed"), "batch_id").alias("n"))
    return last.groupBy("country", "hour").agg(F.sum("n.quotes").alias("quotes"), F.sum("n.failed").alias("failed"))


def quote_failures_by_hour(spark, base_dir, out_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Run the counting stream once over the stored quotes; return the counts per shop and hour."""
    run = new_run_dir(spark, "quote_failures")
    out_dir = out_dir or f"{run}/tables"
    schema = read_table(spark, base_dir, "price_quotes").schema
    start_quote_failures(spark, table_path(base_dir, "price_quotes"), out_dir, checkpoint_dir or f"{run}/checkpoint", schema)
    return current_failures(spark, out_dir)
