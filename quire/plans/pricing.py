"""Price jobs: freshness, refresh passes, upserts, shop URLs and price texts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.html import price_span_text
from quire.functions.prices import PRICE_VALIDITY_DAYS, UNKNOWN_PRICE, fresh_since
from quire.operators import prices as ops
from quire.session import new_run_dir, use_utc
from quire.sources.sinks import write_snapshot
from quire.sources.tables import read_table

# As-of date of the refresh pass and of the freshness reports.
PRICING_AS_OF = dt.date(2025, 1, 15)
# Default update batch: the quotes of January 2025.
BATCH_START = dt.datetime(2025, 1, 1)
BATCH_END = dt.datetime(2025, 2, 1)


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, name)


def _write_snapshot(spark: SparkSession, df: DataFrame, snapshot_dir: str | None,
                    purpose: str) -> DataFrame:
    """Write ``df`` to a new folder (never the one being read) and read it back."""
    target = snapshot_dir or new_run_dir(spark, purpose)
    write_snapshot(df, target)
    return spark.read.parquet(target)


def fresh_isbns(spark, base_dir, as_of=PRICING_AS_OF,
                validity_days: int = PRICE_VALIDITY_DAYS) -> DataFrame:
    """ISBN-10s with a US price updated within the validity."""
    return ops.fresh_isbns(_read(spark, base_dir, "prices"), fresh_since(as_of, validity_days))


def isbns_to_price(spark, base_dir, as_of=PRICING_AS_OF,
                   validity_days: int = PRICE_VALIDITY_DAYS) -> DataFrame:
    """Listed ISBN-10s needing a price, with the US shop URL to look them up."""
    return ops.isbns_to_price(_read(spark, base_dir, "book_lists"),
                              _read(spark, base_dir, "prices"), as_of, validity_days)


def refresh_prices(spark, base_dir, as_of=PRICING_AS_OF,
                   validity_days: int = PRICE_VALIDITY_DAYS,
                   snapshot_dir: str | None = None) -> DataFrame:
    """One refresh pass, written as a new price-table snapshot."""
    result = ops.refresh_prices(_read(spark, base_dir, "book_lists"),
                                _read(spark, base_dir, "prices"),
                                _read(spark, base_dir, "price_quotes"), as_of, validity_days)
    return _write_snapshot(spark, result, snapshot_dir, "prices_refresh")


def upsert_prices(spark, base_dir, start=BATCH_START, end=BATCH_END,
                  snapshot_dir: str | None = None) -> DataFrame:
    """Apply one batch of quotes to the price table, written as a new snapshot."""
    quotes = ops.quotes_in_window(_read(spark, base_dir, "price_quotes"), start, end)
    result = ops.upsert_prices(_read(spark, base_dir, "prices"), ops.latest_quotes(quotes))
    return _write_snapshot(spark, result, snapshot_dir, "prices_upsert")


def prices_for(spark, base_dir) -> DataFrame:
    """Stored price of every ISBN-10 that reached rank 1."""
    return ops.prices_for(_read(spark, base_dir, "book_lists"), _read(spark, base_dir, "prices"))


def attach_prices(spark, base_dir) -> DataFrame:
    """Every listed ISBN-10 with its stored price (null when unpriced)."""
    return ops.attach_prices(_read(spark, base_dir, "book_lists"),
                             _read(spark, base_dir, "prices"))


def product_urls(spark, base_dir) -> DataFrame:
    """Shop page URL of each stored price row."""
    return ops.product_urls(_read(spark, base_dir, "prices"))


def price_amounts(spark, base_dir) -> DataFrame:
    """Decimal amount and currency of each stored price text."""
    return ops.price_amounts(_read(spark, base_dir, "prices"))


def format_prices(spark, base_dir) -> DataFrame:
    """Successful quotes formatted as the price text of their country."""
    return ops.format_prices(_read(spark, base_dir, "price_quotes"))


def price_coverage(spark, base_dir, as_of=PRICING_AS_OF,
                   validity_days: int = PRICE_VALIDITY_DAYS) -> DataFrame:
    """Per shop country: priced, fresh, failed and null-price rows."""
    return ops.price_coverage(_read(spark, base_dir, "prices"), fresh_since(as_of, validity_days))


def quote_history(spark, base_dir) -> DataFrame:
    """Successful quotes summarised per ISBN-10 and country."""
    return ops.quote_history(_read(spark, base_dir, "price_quotes"))


def best_offers(spark, base_dir) -> DataFrame:
    """The cheapest current offer of every listed book in each currency."""
    return ops.best_offers(_read(spark, base_dir, "book_lists"), _read(spark, base_dir, "price_quotes"))


def list_basket_prices(spark, base_dir) -> DataFrame:
    """What all books of each list cost together in the US shop, week by week."""
    return ops.list_basket_prices(_read(spark, base_dir, "book_lists"),
                                  _read(spark, base_dir, "price_quotes"))


def scrape_page_prices(spark, base_dir) -> DataFrame:
    """Displayed price of every stored shop page, with status OK or KO."""
    pages = _read(spark, base_dir, "product_pages")
    text = price_span_text("html")
    found = pages.select("isbn10", "country", text.alias("t"))
    ok = F.col("t").isNotNull() & (F.col("t") != "")
    return found.select("isbn10", "country",
                        F.when(ok, F.col("t")).otherwise(F.lit(UNKNOWN_PRICE)).alias("price"),
                        F.when(ok, F.lit("OK")).otherwise(F.lit("KO")).alias("status"))


def price_range_30_days(spark, base_dir) -> DataFrame:
    """Price range of each book and shop over the 30 days up to each day, for price charts."""
    return ops.price_range(_read(spark, base_dir, "price_quotes"), 30)
