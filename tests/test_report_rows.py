"""Reports on small made-up rows, with the expected rows written by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quire.operators import articles, books, prices

ARTICLE_DDL = ("article_id string, pub_date string, section_name string, word_count int, "
               "keywords array<struct<name: string, value: string, rank: int>>, byline string, "
               "headline struct<main: string>, abstract string, web_url string")
START, END = dt.date(2022, 1, 1), dt.date(2025, 1, 1)


def article(key, pub_date, section=None, count=None, keywords=None, byline=None):
    return (key, pub_date, section, count, keywords, byline, (f"Headline {key}",), None, None)


@pytest.fixture(scope="module")
def archive(spark):
    by = '{"person": [%s]}'
    ann, bo, surname = '{"firstname": "Ann", "lastname": "Young"}', '{"firstname": "Bo"}', '{"lastname": "Young"}'
    rows = [
        # 31 January 20:00 at -0500 is 1 February in UTC.
        article("1", "2024-01-31T20:00:00-0500", "Arts", 100,
                [("subject", "Tea", 1), ("subject", "Tea", 30), ("place", "Oslo Bay", None)], by % f"{ann}, {ann}"),
        article("1", "2024-01-31T20:00:00-0500", "Arts", 90, [("subject", "Tea", 1)], by % ann),     # loaded again
        article("2", "2024-02-29T23:59:59+0000", "Books", None, [("place", "Oslo Bay", 2), ("subject", None, 1)],
                by % f"{bo}, {surname}, {{}}"),
        article("3", "2024-03-01T00:00:00+0000", None, 7, [], by % bo + " trailing"),
        article("4", "2023-02-30T00:00:00+0000", "Arts", 5, [("subject", "Tea", 1)], by % bo),       # no such day
        article("5", "2025-01-01T00:00:00+0000", "Arts", 5, [("subject", "Tea", 1)], '{"person": null}'),
        article("6", None, "Arts", 5, None, None),
    ]
    return spark.createDataFrame(rows, ARTICLE_DDL)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


def test_monthly_reports(archive):
    assert rows(articles.articles_per_month(archive, START, END)) == [("2024/02", 2024, 2, 3), ("2024/03", 2024, 3, 1)]
    top = articles.top_sections_by_month(archive, START, END, k=1)
    assert rows(top) == [("Arts", 1, 2024, 2, 2)]
    assert rows(articles.missing_months(archive, dt.date(2024, 4, 15), 4)) == [(2024, 1), (2024, 4)]
    words = articles.section_word_counts(archive.filter("article_id < '4'"))
    assert rows(words) == sorted([("Arts", 2024, 2, 1, 90, 90.0, 90), ("Books", 2024, 2, 1, None, None, None),
                                  (None, 2024, 3, 1, 7, 7.0, 7)], key=repr)


def test_keyword_reports(archive):
    assert rows(articles.top_keywords(archive, START, END, k=1)) == [(1, "Tea", 3)]
    ranks = rows(articles.keyword_frequency_rank(archive, START, END), "keyword", "count", "mean_rank", "score")
    assert ranks == [("Oslo Bay", 2, 2.0, 1 / 3), ("Tea", 3, 22 / 3, 1 / (22 / 3 + 1))]
    assert rows(articles.keyword_terms(archive, START, END)) == [("bay", 1), ("oslo", 1), ("tea", 1)]
    counts = rows(articles.keyword_counts(archive, START, END), "keyword", "capped_rank", "count")
    assert counts == sorted([("Tea", 1, 2), ("Tea", 20, 1), ("Oslo Bay", None, 1), ("Oslo Bay", 2, 1),
                             (None, 1, 1)], key=repr)
    assert rows(articles.keyword_pairs(archive)) == [("Oslo Bay", "Tea", 1)]


def test_browsing_takes_months_in_either_order(archive):
    february = [("1", dt.datetime(2024, 2, 1, 1)), ("1", dt.datetime(2024, 2, 1, 1))]
    for months in (("2024/02", "2023/12"), ("2023/12", "2024/02")):
        assert rows(articles.browse_articles(archive, "Tea", *months), "article_id", "published") == february
    assert rows(articles.browse_articles(archive, "tea", "2022/01", "2024/12")) == []


def test_reporters(archive):
    first, last = dt.datetime(2024, 2, 1, 1), dt.datetime(2024, 2, 29, 23, 59, 59)
    assert rows(articles.reporter_articles(archive)) == sorted([
        ("Ann", "Young", 1, 1, first, first), ("Bo", None, 2, 2, last, last), (None, "Young", 1, 1, last, last)], key=repr)


BOOK = ("struct<title: string, author: string, publisher: string, primary_isbn10: string, primary_isbn13: string, "
        "description: string, rank: int, book_image: string, amazon_product_url: string>")


def book(key, rank, publisher="P", author="A", image=None):
    return (f"Title {key}", author, publisher, key, key and f"978{key}", None, rank, image, None)


@pytest.fixture(scope="module")
def lists(spark):
    return spark.createDataFrame([
        ("2024-07-07", 1, [book("a", 1, image="old"), book("b", 3, "Q"), book("a", 3)]),
        ("2024-07-14", 1, [book("a", 1, image="new"), book(None, 2), book("c", None, "Q", None)]),
        ("2024-07-14", 1, [book("a", 1, image="new"), book(None, 2), book("c", None, "Q", None)]),  # loaded again
        ("2024-07-21", 2, None),
        ("21/07/2024", 3, [book("d", 1)]),
    ], f"published_date string, list_id int, books array<{BOOK}>")


def test_book_rankings(spark, lists):
    # Publishers tie on no book: P has "a", Q has "b" only, as "c" has no rank.
    assert rows(books.best_by(lists, "publisher", START, END)) == [(1, "P", 1, (3 * 0.5 + 0.25) / 4), (2, "Q", 1, 0.25)]
    assert rows(books.best_by(lists, "author", START, END, k=1), "author", "total") == [("A", 2)]
    stored = spark.createDataFrame([("a", "$1.00"), ("z", "$9.00")], "isbn10 string, price string")
    best = books.best_books(lists, stored, START, END, k=2)
    assert rows(best, "isbn10", "total", "score", "author", "book_image", "price") == [
        ("a", 4, (3 * 0.5 + 0.25) / 4, "A", "new", "$1.00"), ("c", 2, None, None, None, None)]


def test_fetch_calendar(lists):
    calendar = books.list_fetch_calendar(lists, dt.date(2024, 7, 7), dt.date(2024, 7, 28))
    assert rows(calendar) == [(dt.date(2024, 7, 14), 1, False), (dt.date(2024, 7, 21), 1, False),
                              (dt.date(2024, 7, 28), 0, True), (dt.date(2024, 7, 7), 1, False)]


@pytest.fixture(scope="module")
def quotes(spark):
    at = lambda day, hour=0: dt.datetime(2024, 7, day, hour)
    return spark.createDataFrame([
        (1, "a", "US", "$5.00", "OK", at(7, 23)), (2, "a", "US", "$4.00", "OK", at(8)),
        (2, "a", "US", "$4.00", "OK", at(8)),                                      # delivered again
        (3, "a", "CA", "$4.00", "OK", at(9)), (4, "a", "FR", "3,00 €", "OK", at(9)),
        (5, "b", "US", "$1.00", "OK", at(1)), (6, "b", "US", "no price", "OK", at(7)),
        (7, "b", "UK", "£2.00", "KO", at(7)), (8, "c", "US", "$2.50", "OK", at(15)), (9, "z", "US", "$1.00", "OK", at(1)),
    ], "quote_id bigint, isbn10 string, country string, price string, status string, quoted_at timestamp")


def test_offers_and_baskets(lists, quotes):
    offers = rows(prices.best_offers(lists, quotes), "isbn10", "currency", "country", "amount", "shops")
    assert offers == [("a", "EUR", "FR", Decimal("3.00"), 1), ("a", "USD", "CA", Decimal("4.00"), 2),
                      ("c", "USD", "US", Decimal("2.50"), 1)]
    # "b" has only an unreadable price by then, and "c" is quoted a day too late.
    assert rows(prices.list_basket_prices(lists, quotes)) == [
        (1, dt.date(2024, 7, 14), 2, 1, Decimal("4.00")), (1, dt.date(2024, 7, 7), 2, 1, Decimal("5.00")),
        (2, dt.date(2024, 7, 21), 0, 0, None)]


def test_price_refresh_and_history(spark, lists, quotes):
    stored = spark.createDataFrame([
        ("a", "7,00 €", "FR", "2024-07-10"),           # another country: due
        ("b", "unknown price", "US", "2024-07-01"),    # a fresh failed lookup stays
        ("y", "$3.00", "US", "2020-01-01"),            # stale but not listed
    ], "isbn10 string, price string, country string, last_update string")
    assert rows(prices.refresh_prices(lists, stored, quotes, dt.date(2024, 7, 14))) == [
        ("a", "$4.00", "US", "2024-07-08"), ("b", "unknown price", "US", "2024-07-01"), ("y", "$3.00", "US", "2020-01-01")]
    due = rows(prices.isbns_to_price(lists, stored, dt.date(2024, 7, 14)), "isbn10")
    assert due == [("a",), ("c",), ("d",)]
    assert rows(prices.attach_prices(lists, stored), "isbn10", "price") == [
        ("a", "7,00 €"), ("b", "unknown price"), ("c", None), ("d", None)]
    assert rows(prices.prices_for(lists, stored)) == [("a", "7,00 €")]
    history = prices.quote_history(quotes.filter("isbn10 = 'a' AND country = 'US'"))
    assert rows(history, "n_quotes", "min_amount", "max_amount", "last_price") == [
        (2, Decimal("4.00"), Decimal("5.00"), "$4.00")]
