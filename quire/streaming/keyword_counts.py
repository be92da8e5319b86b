"""Keyword counts kept current while archive articles arrive as a stream.

Each micro-batch counts its own keyword occurrences by (keyword, kind,
capped rank, UTC year, UTC month) and writes those partial counts into its
``batch_id`` folder of the counts table.  The current counts are the sum of
the partial counts over all committed batches.  No state store is needed,
late articles for old months are simply counted in the batch that brings
them, and a replayed batch whose counts are already complete writes nothing,
so nothing is lost or counted twice across restarts.  ``compact_counts`` sums the partial
counts so far into one snapshot, which ``current_counts`` then starts from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.articles import explode_keywords, with_pub_time
from quire.session import new_run_dir, use_utc
from quire.streaming.common import compact, file_stream, read_committed, run_stream, write_batch

KEY = ("keyword", "kind", "capped_rank", "year", "month")


def batch_counts(articles: DataFrame) -> DataFrame:
    """Keyword occurrences of timed articles by keyword, kind, capped rank and UTC month."""
    timed = (with_pub_time(articles.select("pub_date", "keywords"))
             .filter(F.col("pub_ts").isNotNull()))
    return (explode_keywords(timed, ["year", "month"])
            .groupBy(*KEY).agg(F.count(F.lit(1)).alias("count")))


def start_keyword_counts(spark: SparkSession, source: str, counts_dir: str, checkpoint_dir: str,
                         schema, available_now: bool = True, poll_seconds: int | None = None,
                         max_files_per_trigger: int | None = None):
    """Start maintaining the counts table under ``counts_dir`` from articles at ``source``."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_counts(batch), counts_dir, batch_id)

    stream = file_stream(spark, source, schema, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now, poll_seconds)


def _sum_counts(partial: DataFrame) -> DataFrame:
    return partial.groupBy(*KEY).agg(F.sum("count").cast("bigint").alias("count"))


def current_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The counts after every committed batch."""
    partial = read_committed(spark, counts_dir)
    if partial is None:
        return spark.createDataFrame(
            [], "keyword string, kind string, capped_rank int, year int, month int, count bigint")
    return _sum_counts(partial)


def compact_counts(spark: SparkSession, counts_dir: str) -> None:
    """Sum the counts of all committed batches into one snapshot."""
    compact(spark, counts_dir, fold=_sum_counts)


def stream_keyword_month_counts(spark, base_dir, counts_dir: str | None = None,
                                checkpoint_dir: str | None = None) -> DataFrame:
    """Run the counting stream once over the stored archive; return the current counts."""
    run = new_run_dir(spark, "keyword_stream")
    counts_dir = counts_dir or f"{run}/counts"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    source = f"{base_dir.rstrip('/')}/articles.parquet"
    schema = spark.read.parquet(source).schema
    start_keyword_counts(spark, source, counts_dir, checkpoint_dir, schema)
    return current_counts(spark, counts_dir)
