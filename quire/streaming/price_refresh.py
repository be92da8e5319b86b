"""The price table kept current from a stream of price quotes.

The stored price table is the starting snapshot.  Each micro-batch reduces
its quotes to the winning quote per ISBN-10 (latest ``quoted_at``, ties to the
larger ``quote_id``) with a partial aggregate and writes only those winners as
the batch's changes, which does not read the table.  Then the changes are folded into a new full snapshot: after every
batch, or after every ``snapshot_every`` batches if the table is large.

* a winner replaces the stored row when that row came from no quote, or from
  an earlier quote in event-time order, so late and redelivered quotes cannot
  roll a price back; this rule does not depend on the order in which
  changes are merged;
* a replayed batch whose outputs are already complete writes nothing, and a
  snapshot due at batch ``N`` is built from the latest snapshot before ``N``
  and the changes after it up to ``N``.

Changes and snapshots carry the winning quote's ``quoted_at`` and
``quote_id`` to make that comparison; readers use ``current_prices``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators.prices import PRICE_COLUMNS, latest_quotes
from quire.session import new_run_dir, use_utc
from quire.streaming.common import (batch_path, committed_batches, complete_attempt, file_stream, latest_attempt,
                                    run_stream, write_batch)

QUOTE_SCHEMA = ("quote_id bigint, isbn10 string, country string, price string, "
                "status string, quoted_at timestamp, received_at timestamp")
SNAPSHOT_SCHEMA = ("isbn10 string, price string, country string, last_update string, "
                   "quoted_at timestamp, quote_id bigint")
SNAPSHOT_EVERY = 1
CHANGES_DIR = "changes"
SNAPSHOTS_DIR = "snapshots"


def as_snapshot(prices: DataFrame) -> DataFrame:
    """A stored price table in snapshot form (no winning quote yet)."""
    return prices.select(*PRICE_COLUMNS, F.lit(None).cast("timestamp").alias("quoted_at"),
                         F.lit(None).cast("bigint").alias("quote_id"))


def merge_quotes(snapshot: DataFrame, quotes: DataFrame) -> DataFrame:
    """``snapshot`` with the winning quote of each ISBN-10 in ``quotes`` applied."""
    new = latest_quotes(quotes).select(
        "isbn10", *[F.col(c).alias(f"n_{c}") for c in
                    ("price", "country", "last_update", "quoted_at", "quote_id")])
    joined = snapshot.join(new, "isbn10", "full_outer")
    newer = F.col("n_quoted_at").isNotNull() & (
        F.col("quoted_at").isNull()
        | (F.struct(F.col("n_quoted_at"), F.col("n_quote_id"))
           > F.struct(F.col("quoted_at"), F.col("quote_id"))))
    cols = [F.when(newer, F.col(f"n_{c}")).otherwise(F.col(c)).alias(c)
            for c in ("price", "country", "last_update", "quoted_at", "quote_id")]
    return joined.select("isbn10", *cols)


def _state_at(spark: SparkSession, snapshots_dir: str, prices: DataFrame,
              batch_id: int) -> DataFrame:
    """The price table after batch ``batch_id``: last snapshot plus later changes."""
    start, snapshot = latest_attempt(spark, f"{snapshots_dir}/{SNAPSHOTS_DIR}", batch_id)
    base = spark.read.parquet(snapshot) if snapshot else as_snapshot(prices)
    changes = (complete_attempt(spark, batch_path(f"{snapshots_dir}/{CHANGES_DIR}", later))
               for later in range(start + 1, batch_id + 1))
    pending = [path for path in changes if path]
    if not pending:
        return base
    return merge_quotes(base, spark.read.schema(SNAPSHOT_SCHEMA).parquet(*pending))


def start_price_refresh(spark: SparkSession, quotes_source: str, prices: DataFrame,
                        snapshots_dir: str, checkpoint_dir: str, available_now: bool = True,
                        poll_seconds: int | None = None,
                        max_files_per_trigger: int | None = None,
                        snapshot_every: int = SNAPSHOT_EVERY):
    """Start applying quotes from ``quotes_source`` to ``prices``.

    Each batch writes its winning quotes under ``snapshots_dir``; every
    ``snapshot_every`` batches a full snapshot is written beside them.
    """
    use_utc(spark)
    if snapshot_every < 1:
        raise ValueError("snapshot_every must be at least 1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest_quotes(batch), f"{snapshots_dir}/{CHANGES_DIR}", batch_id)
        if (batch_id + 1) % snapshot_every == 0:
            write_batch(_state_at(spark, snapshots_dir, prices, batch_id),
                        f"{snapshots_dir}/{SNAPSHOTS_DIR}", batch_id)

    schema = spark.createDataFrame([], QUOTE_SCHEMA).schema
    stream = file_stream(spark, quotes_source, schema, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint_dir))
    return run_stream(writer, available_now, poll_seconds)


def current_prices(spark: SparkSession, snapshots_dir: str, prices: DataFrame) -> DataFrame:
    """The prices after the last committed batch (``prices`` when no batch has run)."""
    done = committed_batches(spark, f"{snapshots_dir}/{CHANGES_DIR}")
    if not done:
        return prices.select(*PRICE_COLUMNS)
    return _state_at(spark, snapshots_dir, prices, max(done)).select(*PRICE_COLUMNS)


def stream_price_refresh(spark, base_dir, snapshots_dir: str | None = None,
                         checkpoint_dir: str | None = None) -> DataFrame:
    """Run the refresh stream once over the stored quotes; return the current prices."""
    run = new_run_dir(spark, "price_stream")
    snapshots_dir = snapshots_dir or f"{run}/snapshots"
    checkpoint_dir = checkpoint_dir or f"{run}/checkpoint"
    prices = spark.read.parquet(f"{base_dir.rstrip('/')}/prices.parquet")
    start_price_refresh(spark, f"{base_dir.rstrip('/')}/price_quotes.parquet", prices,
                        snapshots_dir, checkpoint_dir)
    return current_prices(spark, snapshots_dir, prices)
