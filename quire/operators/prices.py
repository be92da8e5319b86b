"""Operators over the price table and the stream of price quotes.

The price table holds one row per ISBN-10.  Updates are keyed on the ISBN-10
alone: a quote for another country replaces the stored row.  The winning
quote of an ISBN is the one with the latest ``quoted_at``, ties going to the
larger ``quote_id``; it is chosen with ``max`` over a struct, a partial
aggregate, so one ISBN holding a large share of the quotes is combined
map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from quire.functions.dates import parse_day, ts_bound
from quire.functions.prices import (UNKNOWN_PRICE, format_price, fresh_since, is_fresh,
                                    price_amount, product_url)
from quire.operators.books import all_isbns

PRICE_COLUMNS = ("isbn10", "price", "country", "last_update")
US = "US"


def fresh_isbns(prices: DataFrame, oldest: dt.date, country: str = US) -> DataFrame:
    """ISBN-10s with a row of ``country`` updated on or after ``oldest``.

    Failed lookups (``unknown price``) count as fresh: they are not retried
    before the validity runs out.
    """
    rows = prices.filter((F.col("country") == country) & is_fresh("last_update", oldest))
    return rows.select("isbn10").distinct()


def isbns_to_price(book_lists: DataFrame, prices: DataFrame, as_of: dt.date,
                   validity_days: int = 90, country: str = US) -> DataFrame:
    """Listed ISBN-10s with no fresh price for ``country``, with their shop URL."""
    fresh = fresh_isbns(prices, fresh_since(as_of, validity_days), country)
    due = all_isbns(book_lists).join(fresh, "isbn10", "left_anti")
    return due.select("isbn10", product_url("isbn10", F.lit(country)).alias("product_url"))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The winning quote of each ISBN-10 as a price-table row.

    ``last_update`` is the quote's UTC date as ``yyyy-MM-dd``.
    """
    best = quotes.groupBy("isbn10").agg(
        F.max(F.struct("quoted_at", "quote_id", "price", "country")).alias("q"))
    return best.select("isbn10", F.col("q.price").alias("price"),
                       F.col("q.country").alias("country"),
                       F.date_format("q.quoted_at", "yyyy-MM-dd").alias("last_update"),
                       F.col("q.quoted_at").alias("quoted_at"),
                       F.col("q.quote_id").alias("quote_id"))


def upsert_prices(prices: DataFrame, updates: DataFrame) -> DataFrame:
    """Price table with ``updates`` applied by ISBN-10; new ISBNs are inserted.

    ``updates`` must hold at most one row per ISBN-10 (see ``latest_quotes``).
    """
    rest = [c for c in PRICE_COLUMNS if c != "isbn10"]
    old, new = (side.select("isbn10", F.struct(*rest).alias(name))
                for side, name in ((prices, "old"), (updates, "new")))
    both = old.join(new, "isbn10", "full_outer").select("isbn10", F.coalesce("new", "old").alias("row"))
    return both.select(*[F.col("isbn10") if c == "isbn10" else F.col(f"row.{c}") for c in PRICE_COLUMNS])


def quotes_in_window(quotes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Quotes with ``start <= quoted_at < end``."""
    return quotes.filter((F.col("quoted_at") >= ts_bound(start))
                         & (F.col("quoted_at") < ts_bound(end)))


def refresh_prices(book_lists: DataFrame, prices: DataFrame, quotes: DataFrame,
                   as_of: dt.date, validity_days: int = 90, country: str = US) -> DataFrame:
    """One refresh pass: due ISBNs take their latest ``country`` quote up to ``as_of``."""
    due = isbns_to_price(book_lists, prices, as_of, validity_days, country).select("isbn10")
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time())
    usable = quotes.filter((F.col("country") == country)
                           & (F.col("quoted_at") < ts_bound(cutoff)))
    # Reduce the quotes to one winner per ISBN (combined map-side, so a hot ISBN
    # never lands whole in one task) before matching them with the due ISBNs.
    picked = latest_quotes(usable).join(due, "isbn10", "left_semi")
    return upsert_prices(prices, picked)


def prices_for(book_lists: DataFrame, prices: DataFrame, rank: int = 1) -> DataFrame:
    """Stored price of every ISBN-10 that reached ``rank`` on any list."""
    entries = book_lists.select(F.explode("books").alias("b")).select("b.primary_isbn10",
                                                                    "b.rank")
    wanted = (entries.filter((F.col("rank") == rank) & F.col("primary_isbn10").isNotNull())
              .select(F.col("primary_isbn10").alias("isbn10")).distinct())
    return prices.select("isbn10", "price").join(wanted, "isbn10", "left_semi")


def attach_prices(book_lists: DataFrame, prices: DataFrame) -> DataFrame:
    """Every listed ISBN-10 with its stored price and country (null when unpriced)."""
    return all_isbns(book_lists).join(prices.select("isbn10", "price", "country"),
                                      "isbn10", "left")


def product_urls(prices: DataFrame) -> DataFrame:
    """Shop page URL of each stored price row."""
    return prices.select("isbn10", "country",
                         product_url("isbn10", "country").alias("product_url"))


def price_amounts(prices: DataFrame) -> DataFrame:
    """Decimal amount and currency code of each stored price text."""
    parsed = prices.select("isbn10", "price", price_amount("price").alias("p"))
    return parsed.select("isbn10", "price", F.col("p.amount").alias("amount"),
                         F.col("p.currency").alias("currency"))


def format_prices(quotes: DataFrame) -> DataFrame:
    """Successful quotes with their amount formatted as the country's price text."""
    ok = quotes.filter(F.col("status") == "OK")
    amounts = ok.select("quote_id", "country", price_amount("price")["amount"].alias("amount"))
    return amounts.select("quote_id", "country", "amount",
                          format_price("amount", "country").alias("formatted"))


def price_coverage(prices: DataFrame, oldest: dt.date) -> DataFrame:
    """Per shop country: rows, fresh rows, failed lookups and null prices."""
    return prices.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.count_if(is_fresh("last_update", oldest)).alias("n_fresh"),
        F.count_if(F.col("price") == UNKNOWN_PRICE).alias("n_unknown"),
        F.count_if(F.col("price").isNull()).alias("n_null"))


def quote_history(quotes: DataFrame) -> DataFrame:
    """Successful quotes per (ISBN-10, country): count, time span, amount range, last text.

    Redelivered quotes are identical copies, so they change neither the
    distinct count nor the extremes nor the latest quote.
    """
    ok = (quotes.filter(F.col("status") == "OK")
          .withColumn("amount", price_amount("price")["amount"]))
    hist = ok.groupBy("isbn10", "country").agg(
        F.count_distinct("quote_id").alias("n_quotes"),
        F.min("quoted_at").alias("first_quoted_at"),
        F.max("quoted_at").alias("last_quoted_at"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        F.max(F.struct("quoted_at", "quote_id", "price")).alias("last"))
    return hist.select("isbn10", "country", "n_quotes", "first_quoted_at", "last_quoted_at",
                       "min_amount", "max_amount", F.col("last.price").alias("last_price"))



def best_offers(book_lists: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per listed ISBN-10 and currency, the shop whose current offer costs least.

    A shop's current offer is its latest successful quote; when its price cannot
    be read the shop has none.  Equal amounts go to the smaller country code.
    """
    ok = quotes.filter(F.col("status") == "OK")
    current = (ok.groupBy("isbn10", "country")
                 .agg(F.max(F.struct("quoted_at", "quote_id", "price")).alias("q"))
                 .join(all_isbns(book_lists), "isbn10", "left_semi")
                 .select("isbn10", "country", "q.price", "q.quoted_at", price_amount("q.price").alias("p"))
                 .filter(F.col("p.amount").isNotNull()))
    best = current.groupBy("isbn10", F.col("p.currency").alias("currency")).agg(
        F.min(F.struct("p.amount", "country", "price", "quoted_at")).alias("best"),
        F.count(F.lit(1)).alias("shops"))
    return best.select("isbn10", "currency", "best.country", "best.amount", "best.price",
                       "best.quoted_at", "shops")


def list_basket_prices(book_lists: DataFrame, quotes: DataFrame, country: str = US,
                       currency: str = "USD") -> DataFrame:
    """Total price of each list's books on each publication date, as known that day.

    Quotes are first reduced to the last one per ISBN-10 and day, so that the
    window that carries a price forward holds at most two rows per day of an
    ISBN-10, however often it is quoted or listed.
    """
    entries = (book_lists.select("list_id", parse_day("published_date").alias("published_date"),
                                 F.explode_outer("books.primary_isbn10").alias("isbn10"))
               .filter(F.col("published_date").isNotNull()).distinct())
    daily = (quotes.filter((F.col("country") == country) & (F.col("status") == "OK"))
             .groupBy("isbn10", F.to_date("quoted_at").alias("day"))
             .agg(F.max(F.struct("quoted_at", "quote_id", "price")).alias("quote")))
    asked = (entries.filter(F.col("isbn10").isNotNull())
             .select("isbn10", F.col("published_date").alias("day")).distinct())
    # On one day the quote comes first: it is known by the end of that day.
    until_now = (Window.partitionBy("isbn10").orderBy("day", "asks")
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    price = price_amount("known.price")
    known = (daily.withColumn("asks", F.lit(False))
             .unionByName(asked.withColumn("asks", F.lit(True)), allowMissingColumns=True)
             .withColumn("known", F.last("quote", ignorenulls=True).over(until_now))
             .filter("asks")
             .select("isbn10", F.col("day").alias("published_date"),
                     F.when(price["currency"] == currency, price["amount"]).alias("amount")))
    return (entries.join(known, ["isbn10", "published_date"], "left")
            .groupBy("list_id", "published_date")
            .agg(F.count("isbn10").alias("books"), F.count("amount").alias("priced"),
                 F.sum("amount").alias("total")))


def price_range(quotes: DataFrame, days: int = 30) -> DataFrame:
    """Lowest, highest and mean amount of each book, shop country and currency over the ``days`` days up to each day.

    Quotes are first summed up by day, so a window holds one row per day of a book, however often it is quoted.
    """
    amount = price_amount("price")
    once = (quotes.filter(F.col("status") == "OK")
            .select("quote_id", "isbn10", "country", F.to_date("quoted_at").alias("day"), amount["currency"].alias("currency"),
                    amount["amount"].alias("amount"))
            .filter(F.col("amount").isNotNull()).dropDuplicates(["quote_id"]))
    key = ["isbn10", "country", "currency"]
    daily = once.groupBy(*key, "day").agg(F.count(F.lit(1)).alias("n"), F.min("amount").alias("low"),
                                          F.max("amount").alias("high"), F.sum("amount").alias("total"))
    until = Window.partitionBy(*key).orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    number = F.sum("n").over(until)
    return daily.select(*key, "day", number.alias("quotes"), F.min("low").over(until).alias("lowest"),
                        F.max("high").over(until).alias("highest"),
                        (F.sum("total").over(until).cast("double") / number).alias("mean"))
