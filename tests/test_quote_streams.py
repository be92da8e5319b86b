"""Quote streams with state: late and repeated quotes, batch boundaries and restarts."""

from __future__ import annotations

import datetime as dt
import random
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quire.plans import plain_sql
from quire.sources.tables import read_table
from quire.streaming import listing_quotes, price_drops, quote_failures
from tests.compare import assert_same_rows, duckdb_rows, spark_rows
from tests.test_streams import forget_last_commit, publish as copy_files, write_chunks

QUOTES = ("quote_id bigint, isbn10 string, country string, price string, status string, "
          "quoted_at timestamp, received_at timestamp")


def publish(paths: list[str], source: str, start: int) -> None:
    """Copy files one after the other, so that a stream takes them in this order."""
    for number, path in enumerate(paths, start):
        copy_files([path], source, number)
        time.sleep(0.02)


def restart_between(spark, scratch_dir, start, table: str, order: str, base: str, checkpoints=("",)) -> None:
    """Run ``start(source, checkpoint)`` over half of a table, then over the rest and a chunk delivered again."""
    chunks = write_chunks(read_table(spark, base, table), order, 4, f"{scratch_dir}/chunks")
    source, checkpoint = f"{scratch_dir}/source", f"{scratch_dir}/checkpoint"
    publish(chunks[:2], source, 0)
    start(source, checkpoint)
    for name in checkpoints:
        forget_last_commit(f"{checkpoint}{name}")
    publish(chunks[2:] + chunks[1:2], source, 2)
    start(source, checkpoint)


def test_quote_failures_restart(spark, sf001, scratch_dir):
    schema, out = read_table(spark, sf001, "price_quotes").schema, f"{scratch_dir}/out"
    started = []
    restart_between(spark, scratch_dir, lambda source, checkpoint: started.append(quote_failures.start_quote_failures(
        spark, source, out, checkpoint, schema, max_files_per_trigger=1)), "price_quotes", "received_at", sf001, ("/counts", "/late"))
    assert_same_rows(spark_rows(quote_failures.current_failures(spark, out)),
                     duckdb_rows(plain_sql("quote_failures_by_hour"), sf001)[1])
    late = duckdb_rows("SELECT DISTINCT * FROM price_quotes WHERE received_at > quoted_at + INTERVAL 24 HOURS", sf001)[1]
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/late")), late)
    # Only the hours that can still change are remembered.
    state = started[-1][0].lastProgress["stateOperators"]
    assert sum(s["numRowsTotal"] for s in state) < 50


def test_price_drops_restart(spark, sf001, scratch_dir):
    schema, out = read_table(spark, sf001, "price_quotes").schema, f"{scratch_dir}/out"
    restart_between(spark, scratch_dir, lambda source, checkpoint: price_drops.start_price_drops(
        spark, source, out, checkpoint, schema, max_files_per_trigger=1), "price_quotes", "received_at", sf001)
    assert_same_rows(spark_rows(spark.read.parquet(out)), duckdb_rows(plain_sql("price_drop_alerts"), sf001)[1])


def test_recent_prices_equal_looking_at_all():
    pick = random.Random(4)
    for _ in range(300):
        span, seen = pick.randint(1, 12), []
        prices = price_drops.RecentPrices([], [], span)
        for _ in range(60):
            time, amount = pick.randint(0, 40) if pick.random() < 0.3 else len(seen), pick.randint(0, 9)
            near = [a for t, a in seen if t >= time - span]
            overtaken = any(t > time for t, _ in seen)
            assert prices.lowest_before(time, amount) == (min(near) if near and not overtaken else None)
            seen.append((time, amount))
        assert len(prices.times) <= 10


def test_price_drop_bounds(spark, scratch_dir):
    start = dt.datetime(2024, 1, 1)

    def quote(number, hours, price, received=None, **other):
        row = {"isbn10": "1", "country": "US", "status": "OK", **other}
        return (number, row["isbn10"], row["country"], price, row["status"], start + dt.timedelta(hours=hours),
                start + dt.timedelta(hours=hours if received is None else received))
    # Made-up quotes.
    rows = [quote(1, 0, "$10.00", isbn10="2"), quote(2, 720, "$9.00", isbn10="2"), quote(3, 0, "$10.00", isbn10="3"),
            quote(4, 721, "$9.00", isbn10="3"), quote(12, 0, "$10.00"), quote(13, 1, "$9.01"), quote(5, 1442, "$1.00"),
            quote(6, 1441, "$0.10", 1443), quote(7, 1444, "$0.09"), quote(7, 1444, "$0.09"), quote(8, 1445, "£0.01"),
            quote(9, 1446, "$0.00", status="KO"), quote(10, 1447, "$0.00"), quote(10, 1447, "$0.00"), quote(11, 1448, "$0.01", country="UK")]
    spark.createDataFrame(rows, QUOTES).write.parquet(f"{scratch_dir}/price_quotes.parquet")
    found = price_drops.price_drop_alerts(spark, scratch_dir).collect()
    assert sorted((r["quote_id"], r["lowest"]) for r in found) == [
        (2, Decimal("10.00")), (7, Decimal("0.10")), (10, Decimal("0.09"))]


@pytest.mark.parametrize("delays", [{}, {"lists_delay": "40 days", "quotes_delay": "1 hour"}])
@pytest.mark.parametrize("ahead", ["lists", "quotes"])
def test_listing_quotes_whichever_stream_is_ahead(spark, sf001, scratch_dir, ahead, delays):
    # With delays, the lists come in order of date.
    quotes, lists = read_table(spark, sf001, "price_quotes"), read_table(spark, sf001, "book_lists")
    lists = lists.filter("published_date >= '2024-05'")
    parts = {"quotes": write_chunks(quotes, "received_at", 3, f"{scratch_dir}/q"),
             "lists": write_chunks(lists, "published_date" if delays else "updated", 3, f"{scratch_dir}/l")}
    checkpoint, out = f"{scratch_dir}/checkpoint", f"{scratch_dir}/out"

    def run():
        listing_quotes.start_listing_quotes(spark, f"{scratch_dir}/lists", f"{scratch_dir}/quotes", out, checkpoint,
                                            lists.schema, quotes.schema, max_files_per_trigger=1, **delays)
    for name, chunks in parts.items():
        publish(chunks if name == ahead else chunks[:1], f"{scratch_dir}/{name}", 0)
    run()
    forget_last_commit(checkpoint)
    behind = ({"lists", "quotes"} - {ahead}).pop()
    publish(parts[behind][1:] + parts[behind][:1], f"{scratch_dir}/{behind}", 1)
    run()
    assert_same_rows(spark_rows(listing_quotes.current_listing_quotes(spark, out)),
                     duckdb_rows(plain_sql("quotes_after_listing"), sf001)[1])


def test_listing_quotes_of_one_week(spark):
    # Made-up lists and quotes.
    book = "array(named_struct('primary_isbn10', 'a'), named_struct('primary_isbn10', 'a'), named_struct('primary_isbn10', null))"
    lists = spark.sql(f"select 1 as list_id, explode(array('2024-01-07', '07/01/2024', '1969-12-28')) as published_date, {book} as books")
    times = ["2024-01-06 23:59:59", "2024-01-07 00:00:00", "2024-01-13 23:59:59", "2024-01-14 00:00:00", "1970-01-03 12:00:00"]
    rows = [(k, "a", "US", "$1", "OK", None, dt.datetime.fromisoformat(time)) for k, time in enumerate(times)]
    found = listing_quotes.quotes_within(lists, spark.createDataFrame(rows, QUOTES))
    assert sorted(r["quote_id"] for r in found.collect()) == [1, 2, 4]
