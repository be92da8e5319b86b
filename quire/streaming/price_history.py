"""The changes between the daily snapshots of the price table, from a stream of quotes.

The stored prices are the first snapshot; another follows each UTC day on which
quotes were received.  A snapshot holds, for each ISBN-10, the quote with the
latest ``quoted_at`` (ties to the larger ``quote_id``) received so far.

Each micro-batch writes only its winning quote per ISBN-10 and day received.  The
history combines those with ``max``, so redelivered quotes, replayed batches
and the cuts between batches don't change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quire.session import new_run_dir, use_utc
from quire.sources.tables import read_table, table_path
from quire.streaming.common import compact, file_stream, read_committed, run_stream, write_batch

DAY = ("isbn10", "snapshot_date")


def _winners(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(*DAY).agg(F.max("quote").alias("quote"))


def daily_winners(quotes: DataFrame) -> DataFrame:
    """The winning quote of each ISBN-10 among those received on each UTC day."""
    return _winners(quotes.select("isbn10", F.to_date("received_at").alias("snapshot_date"),
                                  F.struct("quoted_at", "quote_id", "price", "country").alias("quote")))


def price_changes(prices: DataFrame, winners: DataFrame) -> DataFrame:
    """Each change of an ISBN-10's price text from one snapshot to the next, numbered from 1.

    The windows hold one row per day of an ISBN-10, however often it is quoted.
    """
    in_time = Window.partitionBy("isbn10").orderBy(F.asc_nulls_first("snapshot_date"))
    states = (prices.select("isbn10", F.col("price").alias("stored"))
              .unionByName(_winners(winners), allowMissingColumns=True)
              .withColumn("quote", F.max("quote").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("new_price", F.when(F.col("quote").isNull(), F.col("stored")).otherwise(F.col("quote.price")))
              .withColumn("old_price", F.lag("new_price").over(in_time)))
    changed = states.filter(F.col("snapshot_date").isNotNull() & ~F.col("new_price").eqNullSafe(F.col("old_price")))
    return changed.select("isbn10", F.row_number().over(in_time).cast("bigint").alias("change_no"), "snapshot_date",
                          "old_price", "new_price", "quote.country",
                          F.date_format("quote.quoted_at", "yyyy-MM-dd").alias("last_update"))


def start_price_history(spark: SparkSession, source: str, winners_dir: str, checkpoint_dir: str, schema,
                        available_now: bool = True, poll_seconds: int | None = None,
                        max_files_per_trigger: int | None = None):
    """Start collecting the daily winning quotes from ``source`` under ``winners_dir``."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_winners(batch), winners_dir, batch_id)

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    return run_stream(writer, available_now, poll_seconds)


def current_history(spark: SparkSession, winners_dir: str, prices: DataFrame) -> DataFrame:
    """The price changes up to the last committed batch."""
    winners = read_committed(spark, winners_dir)
    if winners is None:
        winners = spark.createDataFrame([], "isbn10 string, snapshot_date date, quote struct<quoted_at: timestamp, "
                                            "quote_id: bigint, price: string, country: string>")
    return price_changes(prices, winners)


def compact_history(spark: SparkSession, winners_dir: str) -> None:
    """Fold the winning quotes of all committed batches into one snapshot."""
    compact(spark, winners_dir, fold=_winners)


def price_snapshot_history(spark, base_dir, winners_dir: str | None = None,
                           checkpoint_dir: str | None = None) -> DataFrame:
    """Run the stream once over the stored quotes; return each ISBN-10's price changes."""
    run = new_run_dir(spark, "price_history")
    winners_dir = winners_dir or f"{run}/winners"
    quotes = read_table(spark, base_dir, "price_quotes")
    start_price_history(spark, table_path(base_dir, "price_quotes"), winners_dir,
                        checkpoint_dir or f"{run}/checkpoint", quotes.schema)
    return current_history(spark, winners_dir, read_table(spark, base_dir, "prices"))
