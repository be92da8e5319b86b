"""Bestseller reports: rankings, book groups, list history and cover tags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quire.operators import books as ops
from quire.session import use_utc
from quire.sources.tables import read_table

# Default period of the bestseller dashboard rankings: ten whole years.
RANKING_START = dt.date(2015, 1, 1)
RANKING_END = dt.date(2025, 1, 1)
# Default period of the book-at-rank listing.
LISTING_START = dt.date(2020, 1, 5)
LISTING_END = dt.date(2025, 1, 1)
# Default period of the backfill calendar, both days included.
BACKFILL_FIRST = dt.date(2022, 7, 1)
BACKFILL_LAST = dt.date(2024, 9, 10)


def _lists(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "book_lists")


def best_publishers(spark, base_dir, start=RANKING_START, end=RANKING_END, list_ids=None,
                    k: int = 10) -> DataFrame:
    """Ten publishers with most distinct books on the lists, with mean inverse rank."""
    return ops.best_by(_lists(spark, base_dir), "publisher", start, end, list_ids, k)


def best_authors(spark, base_dir, start=RANKING_START, end=RANKING_END, list_ids=None,
                 k: int = 10) -> DataFrame:
    """Ten authors with most distinct books on the lists, with mean inverse rank."""
    return ops.best_by(_lists(spark, base_dir), "author", start, end, list_ids, k)


def best_books(spark, base_dir, start=RANKING_START, end=RANKING_END, list_ids=None,
               k: int = 50) -> DataFrame:
    """Fifty books most often on the lists, with details and stored price."""
    return ops.best_books(_lists(spark, base_dir), read_table(spark, base_dir, "prices"),
                          start, end, list_ids, k)


def list_catalog(spark, base_dir) -> DataFrame:
    """Bestseller lists with their number of stored snapshots."""
    return ops.list_catalog(_lists(spark, base_dir))


def all_books(spark, base_dir) -> DataFrame:
    """Every book-at-rank with count, first appearance and lists."""
    return ops.all_books(_lists(spark, base_dir))


def list_books(spark, base_dir, start=LISTING_START, end=LISTING_END,
               list_ids=None) -> DataFrame:
    """Book-at-rank groups of a period and set of lists, with latest image and link."""
    return ops.list_books(_lists(spark, base_dir), start, end, list_ids)


def all_isbns(spark, base_dir) -> DataFrame:
    """Distinct primary ISBN-10s on any list."""
    return ops.all_isbns(_lists(spark, base_dir))


def book_entries(spark, base_dir) -> DataFrame:
    """One row per list entry with list, date and book fields."""
    return ops.book_entries(_lists(spark, base_dir))


def cover_tags(spark, base_dir) -> DataFrame:
    """Linked cover-image tag of every listed book, from its latest entry."""
    return ops.cover_tags(_lists(spark, base_dir))


def missing_list_weeks(spark, base_dir) -> DataFrame:
    """Weeks missing from each list's history."""
    return ops.missing_list_weeks(_lists(spark, base_dir))


def list_fetch_calendar(spark, base_dir, first=BACKFILL_FIRST, last=BACKFILL_LAST) -> DataFrame:
    """Every Sunday of a period with its number of stored lists, marking those to fetch."""
    return ops.list_fetch_calendar(_lists(spark, base_dir), first, last)


def book_runs(spark, base_dir) -> DataFrame:
    """Weeks, first/last date, best rank and longest run of each book on each list."""
    return ops.book_runs(_lists(spark, base_dir))


def rank_moves(spark, base_dir) -> DataFrame:
    """Reported last-week rank checked against the previous stored snapshot."""
    return ops.rank_moves(_lists(spark, base_dir))


def publisher_share_by_year(spark, base_dir) -> DataFrame:
    """Each publisher's share of the list entries of each year."""
    return ops.publisher_share_by_year(_lists(spark, base_dir))


def author_list_reach(spark, base_dir) -> DataFrame:
    """Distinct lists, list weeks and books of each author."""
    return ops.author_list_reach(_lists(spark, base_dir))


def rival_runs(spark, base_dir, min_weeks: int = 4) -> DataFrame:
    """Authors with two books on one list together for four weeks or more."""
    return ops.rival_runs(_lists(spark, base_dir), min_weeks)
