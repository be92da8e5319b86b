"""Alerts for books that get much cheaper than they were in the last 30 days.

Quotes are handled in the order in which they were received, one book, shop
country and currency at a time.  The state of each holds only the prices that a later
quote may still be compared with: one that is both older and no lower than
another can't be the lowest again, and one 30 days older than the latest quote is too old.
So the state has at most one entry per distinct amount of 30 days.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from quire.functions.prices import AMOUNT_TYPE, price_amount
from quire.session import new_run_dir, use_utc
from quire.sources.tables import read_table, table_path
from quire.streaming.common import file_stream, run_stream

DAYS = 30
#: An alert's amount is at most this many percent of the lowest one.
PERCENT = 90
KEY = ["isbn10", "country", "currency"]
ALERTS = (f"quote_id bigint, isbn10 string, country string, currency string, amount {AMOUNT_TYPE}, "
          f"lowest {AMOUNT_TYPE}, quoted_at timestamp, received_at timestamp")


class RecentPrices:
    """The prices that can still be the lowest of ``span`` time units, oldest and lowest first."""

    def __init__(self, times: list[int], amounts: list[int], span: int):
        self.times, self.amounts, self.span = times, amounts, span

    def lowest_before(self, time: int, amount: int) -> int | None:
        """Add a price; return the lowest earlier one within the span, unless the price is older than another."""
        latest = not self.times or time >= self.times[-1]
        lowest = None
        if latest:
            old = bisect_left(self.times, time - self.span)
            del self.times[:old], self.amounts[:old]
            lowest = self.amounts[0] if self.amounts else None
        place = bisect_right(self.times, time)
        # Amounts rise with time, so the next later price is the lowest of all later ones.
        newer = bisect_left(self.times, time)
        if newer < len(self.times) and self.amounts[newer] <= amount:
            return lowest
        first = bisect_left(self.amounts, amount, 0, place)
        self.times[first:place], self.amounts[first:place] = [time], [amount]
        return lowest


def _drops(span: int, percent: int):
    def run(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        received, quote, times, amounts = state.get if state.exists else (-1 << 63, 0, [], [])
        prices = RecentPrices(list(times), list(amounts), span)
        quotes = pd.concat(frames).sort_values(["received", "quote_id"])
        found = []
        for row in quotes.itertuples(index=False):
            if (row.received, row.quote_id) <= (received, quote):
                continue  # delivered again
            received, quote = row.received, row.quote_id
            lowest = prices.lowest_before(row.quoted, row.cents)
            if lowest is not None and 100 * row.cents <= percent * lowest:
                found.append((quote, *key, row.cents, lowest, row.quoted, received))
        state.update((received, quote, prices.times, prices.amounts))
        yield pd.DataFrame(found, columns=["quote_id", *KEY, "cents", "lowest", "quoted", "received"])
    return run


def price_drops(quotes: DataFrame, days: int = DAYS, percent: int = PERCENT) -> DataFrame:
    """The stream of alerts for a stream of quotes.

    An alert is a readable, successful quote whose amount is at most
    ``percent`` of 100 of the lowest one received before it and made at most ``days`` days
    before it.  A quote made before another that has already come gives no alert.
    """
    amount = price_amount("price")
    readable = quotes.filter(F.col("status") == "OK").select(
        "quote_id", "isbn10", "country", amount["currency"].alias("currency"),
        (amount["amount"] * 100).cast("long").alias("cents"), F.unix_micros("quoted_at").alias("quoted"),
        F.unix_micros("received_at").alias("received")).filter(F.col("cents").isNotNull())
    found = readable.groupBy(*KEY).applyInPandasWithState(
        _drops(days * 86_400_000_000, percent),
        "quote_id long, isbn10 string, country string, currency string, cents long, lowest long, quoted long, received long",
        "received long, quote_id long, times array<long>, amounts array<long>", "append", GroupStateTimeout.NoTimeout)
    return found.select("quote_id", *KEY, *[(F.col(cents).cast("decimal(12,0)") / 100).cast(AMOUNT_TYPE).alias(name)
                                            for cents, name in (("cents", "amount"), ("lowest", "lowest"))],
                        F.timestamp_micros("quoted").alias("quoted_at"), F.timestamp_micros("received").alias("received_at"))


def start_price_drops(spark: SparkSession, source: str, alerts_dir: str, checkpoint_dir: str, schema,
                      available_now: bool = True, poll_seconds: int | None = None,
                      max_files_per_trigger: int | None = None, days: int = DAYS, percent: int = PERCENT):
    """Start writing alerts for the quotes that arrive at ``source`` to the table ``alerts_dir``.

    Files bring quotes in the order received; one from before a book's last is
    taken for a redelivered copy.  A micro-batch's quotes of one book are sorted in
    a task's memory, so ``max_files_per_trigger`` should bound a long backlog.
    """
    use_utc(spark)
    alerts = price_drops(file_stream(spark, source, schema, max_files_per_trigger), days, percent)
    return run_stream(alerts.writeStream.format("parquet").option("path", alerts_dir)
                      .option("checkpointLocation", checkpoint_dir), available_now, poll_seconds)


def price_drop_alerts(spark, base_dir, alerts_dir: str | None = None, checkpoint_dir: str | None = None) -> DataFrame:
    """Run the alert stream once over the stored quotes; return all alerts."""
    run = new_run_dir(spark, "price_drops")
    alerts_dir = alerts_dir or f"{run}/alerts"
    schema = read_table(spark, base_dir, "price_quotes").schema
    start_price_drops(spark, table_path(base_dir, "price_quotes"), alerts_dir, checkpoint_dir or f"{run}/checkpoint", schema)
    return spark.read.schema(ALERTS).parquet(alerts_dir)
