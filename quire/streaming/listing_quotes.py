"""Price quotes that come in soon after a book appears on a list, from two streams.

Lists and quotes wait for each other in Spark's state store, so either stream may be
ahead.  Both sides are dealt by book and week.  A bestseller's quotes are thus
spread over many tasks, and each is compared with the appearances of two weeks only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from quire.functions.dates import parse_day
from quire.session import new_run_dir, use_utc
from quire.sources.tables import read_table, table_path
from quire.streaming.common import file_stream, run_stream

DAYS = 7
COLUMNS = ("list_id int, published_date date, isbn10 string, quote_id bigint, country string, price string, "
           "status string, received_at timestamp")


def quotes_within(book_lists: DataFrame, quotes: DataFrame, days: int = DAYS,
                  lists_delay: str | None = None, quotes_delay: str | None = None) -> DataFrame:
    """Quotes received less than ``days`` days after 00:00 UTC of a date on which a list has the book.

    Both inputs may be streams or tables.  ``lists_delay`` and ``quotes_delay``, such as ``"30 days"``,
    say how far behind its own latest row a stream may be.  With both, what can't match any more is
    forgotten, and so are rows that come later than that.  Without them everything is kept, since a list of any
    date may still come.
    """
    def period(day: Column) -> Column:
        # Never null, as the stored state fixes that from the first micro-batch on.
        return F.coalesce(F.floor(F.unix_date(day) / days), F.lit(0).cast("long"))

    day = parse_day("published_date")
    listed = (book_lists.select("list_id", day.alias("published_date"), F.explode(F.array_distinct("books.primary_isbn10")).alias("isbn10"))
              .filter(F.col("isbn10").isNotNull() & F.col("published_date").isNotNull())
              .withColumn("appears", F.col("published_date").cast("timestamp"))
              .withColumn("period", F.explode(F.array(period(F.col("published_date")), period(F.col("published_date")) + 1))))
    received = quotes.select(F.col("isbn10").alias("quoted"), "quote_id", "country", "price", "status", "received_at",
                             period(F.to_date("received_at")).alias("received"))
    if lists_delay and quotes_delay:
        listed, received = listed.withWatermark("appears", lists_delay), received.withWatermark("received_at", quotes_delay)
    soon = ((F.col("isbn10") == F.col("quoted")) & (F.col("period") == F.col("received"))
            & (F.col("received_at") >= F.col("appears"))
            & (F.col("received_at") < F.col("appears") + F.expr(f"INTERVAL {days} DAYS")))
    return listed.join(received, soon).select("list_id", "published_date", "isbn10", "quote_id", "country", "price",
                                              "status", "received_at")


def start_listing_quotes(spark: SparkSession, lists_source: str, quotes_source: str, out_dir: str, checkpoint_dir: str,
                         lists_schema, quotes_schema, available_now: bool = True, poll_seconds: int | None = None,
                         max_files_per_trigger: int | None = None, days: int = DAYS, lists_delay: str | None = None,
                         quotes_delay: str | None = None):
    """Start writing the matches of lists and quotes that arrive at the two sources to ``out_dir``."""
    use_utc(spark)
    found = quotes_within(file_stream(spark, lists_source, lists_schema, max_files_per_trigger),
                          file_stream(spark, quotes_source, quotes_schema, max_files_per_trigger),
                          days, lists_delay, quotes_delay)
    return run_stream(found.writeStream.format("parquet").option("path", out_dir)
                      .option("checkpointLocation", checkpoint_dir), available_now, poll_seconds)


def current_listing_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The matches so far, once each, however often a list or a quote was delivered."""
    return spark.read.schema(COLUMNS).parquet(out_dir).distinct()


def quotes_after_listing(spark, base_dir, out_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Run the join once over the stored lists and quotes; return the quotes within a week of a listing."""
    run = new_run_dir(spark, "listing_quotes")
    out_dir = out_dir or f"{run}/matches"
    names = ("book_lists", "price_quotes")
    start_listing_quotes(spark, *[table_path(base_dir, name) for name in names], out_dir, checkpoint_dir or f"{run}/checkpoint",
                         *[read_table(spark, base_dir, name).schema for name in names])
    return current_listing_quotes(spark, out_dir)
