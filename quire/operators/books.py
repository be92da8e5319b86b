"""Operators over the bestseller lists.

Input is the list table: one row per list and publication date, each holding
an array of book entries.  "Entries" below are the array elements; a
repeated load of the same list counts again wherever counts are involved.

Several reports pick the first or last entry of a group in the order
(publication date, list id, rank).  That choice is made with ``min`` over a
struct ordering key, a partial aggregate: each task sends one row per group to
the shuffle, so a group that holds much of the table is never in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quire.functions.dates import day_bound, in_range, parse_day, sunday_week, sundays_between
from quire.functions.html import cover_tag
from quire.functions.ranks import inverse_rank
from quire.operators.topk import top_k

ENTRY_FIELDS = (
    "title", "author", "publisher", "primary_isbn10", "primary_isbn13",
    "amazon_product_url", "description", "rank", "rank_last_week", "weeks_on_list",
    "book_image", "book_image_width", "book_image_height",
)
BOOK_KEY = ("author", "title", "publisher", "primary_isbn10", "primary_isbn13", "rank")
_BIG = 2_147_483_647


def explode_books(df: DataFrame, keep: Sequence[str] = ("published_date", "list_id"),
                  fields: Sequence[str] = ENTRY_FIELDS) -> DataFrame:
    """One row per book entry: the ``keep`` list columns and the entry ``fields``.

    Null or empty ``books`` arrays give no rows.
    """
    return (df.select(*keep, F.explode("books").alias("b"))
              .select(*keep, *[F.col(f"b.{f}").alias(f) for f in fields]))


def day_text_range(start, end) -> Column:
    """``published_date`` text in ``[start, end)``: ``yyyy-MM-dd`` text sorts like
    the date, so this range can be pushed down to the Parquet scan; the exact
    filter on the parsed date still follows (other text forms are dropped there).
    """
    lo, hi = str(start)[:10], str(end)[:10]
    return (F.col("published_date") >= F.lit(lo)) & (F.col("published_date") < F.lit(hi))


def with_day(df: DataFrame) -> DataFrame:
    """Add ``day``: ``published_date`` as a DATE, null for other forms."""
    return df.withColumn("day", parse_day("published_date"))


def in_lists(df: DataFrame, list_ids: int | Sequence[int] | None) -> DataFrame:
    """Rows of one list or several; ``None``, an empty choice or ``-1`` means every list."""
    chosen = [list_ids] if isinstance(list_ids, int) else list(list_ids or [])
    return df.filter(F.col("list_id").isin(chosen)) if chosen and -1 not in chosen else df


def entries_in_period(df: DataFrame, start, end, list_ids: Sequence[int] | None = None,
                      fields: Sequence[str] = ENTRY_FIELDS) -> DataFrame:
    """Entries whose list date is in ``[start, end)`` and whose list is chosen.

    ``list_ids`` of ``None``, empty, or containing ``-1`` means every list.
    The filters apply to the list rows before the arrays are unwound.
    """
    rows = with_day(df.select("published_date", "list_id", "books")
                    .filter(day_text_range(start, end)))
    rows = rows.filter(in_range(F.col("day"), day_bound(start), day_bound(end)))
    rows = in_lists(rows, list_ids)
    return explode_books(rows, ("published_date", "day", "list_id"), fields)


def _entry_order() -> list[Column]:
    return [F.col("day"), F.col("list_id"), F.col("rank")]


def first_non_null(value: str) -> Column:
    """Aggregate: ``value`` of the first entry where it is not null.

    Ties on (date, list, rank) go to the smaller value.
    """
    key = F.struct(*_entry_order(), F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), key)).getField("v")


def _reverse_order() -> list[Column]:
    # Latest first; a null part sorted first in the natural order sorts last here.
    return [F.coalesce(-F.unix_date("day"), F.lit(_BIG)),
            F.coalesce(-F.col("list_id"), F.lit(_BIG)),
            F.coalesce(-F.col("rank"), F.lit(_BIG))]


def last_non_null(value: str) -> Column:
    """Aggregate: ``value`` of the last entry where it is not null.

    Ties on (date, list, rank) go to the smaller value.
    """
    key = F.struct(*_reverse_order(), F.col(value).alias("v"))
    return F.min(F.when(F.col(value).isNotNull(), key)).getField("v")


def _date_parts(day: Column) -> list[Column]:
    return [F.year(day).alias("year"), F.month(day).alias("month"),
            F.dayofmonth(day).alias("day"), sunday_week(day).alias("week")]


def book_groups(entries: DataFrame, last_fields: Sequence[str] = (),
                first_fields: Sequence[str] = ("description", "book_image")) -> DataFrame:
    """Book-at-rank groups with counts, first date parts and list memberships."""
    aggs = [F.count(F.lit(1)).alias("count"), F.min("day").alias("first_day")]
    aggs += [first_non_null(f).alias(f) for f in first_fields]
    aggs += [last_non_null(f).alias(f) for f in last_fields]
    aggs += [F.array_sort(F.collect_set("list_id")).alias("list_ids"),
             F.array_sort(F.collect_set("list_name")).alias("list_names")]
    grouped = entries.groupBy(*BOOK_KEY).agg(*aggs)
    return grouped.select(*BOOK_KEY, "count", *_date_parts(F.col("first_day")),
                          *first_fields, *last_fields, "list_ids", "list_names")


def all_books(df: DataFrame) -> DataFrame:
    """Every book-at-rank with count, first date parts, description, image, lists."""
    entries = explode_books(with_day(df.select("published_date", "list_id", "list_name",
                                               "books")),
                            ("day", "list_id", "list_name"))
    return book_groups(entries)


def list_books(df: DataFrame, start, end, list_ids: Sequence[int] | None = None) -> DataFrame:
    """Book-at-rank groups of a period and set of lists, with the latest image and link."""
    rows = with_day(df.select("published_date", "list_id", "list_name", "books")
                    .filter(day_text_range(start, end)))
    rows = rows.filter(in_range(F.col("day"), day_bound(start), day_bound(end)))
    rows = in_lists(rows, list_ids)
    entries = explode_books(rows, ("day", "list_id", "list_name"))
    out = book_groups(entries, first_fields=("description",),
                      last_fields=("book_image", "book_image_width", "book_image_height",
                                   "amazon_product_url"))
    return out.select(*BOOK_KEY, "count", "year", "month", "day", "week", "description",
                      "book_image", "list_ids", "list_names", "book_image_width",
                      "book_image_height", "amazon_product_url")


def book_entries(df: DataFrame) -> DataFrame:
    """One row per list entry with its list, date and thirteen book fields."""
    return explode_books(df, ("published_date", "bestsellers_date", "list_id", "list_name",
                              "display_name"))


def list_catalog(df: DataFrame) -> DataFrame:
    """Stored snapshots per (list id, name, encoded name, display name)."""
    return df.groupBy("list_id", "list_name", "list_name_encoded", "display_name").count()


def all_isbns(df: DataFrame) -> DataFrame:
    """Distinct non-null primary ISBN-10 of all entries, as ``isbn10``."""
    return (df.select(F.explode("books.primary_isbn10").alias("isbn10"))
              .filter(F.col("isbn10").isNotNull()).distinct())


def best_by(df: DataFrame, key: str, start, end, list_ids=None, k: int = 10) -> DataFrame:
    """Top ``k`` values of ``key`` (publisher or author) by distinct ISBN-13s.

    ``score`` is the mean inverse rank over the key's entries, which equals
    the mean of each book's score weighted by its number of entries.
    """
    entries = (entries_in_period(df, start, end, list_ids,
                                 fields=(key, "primary_isbn13", "rank"))
               .filter(F.col(key).isNotNull() & F.col("primary_isbn13").isNotNull()
                       & F.col("rank").isNotNull()))
    per_key = entries.groupBy(key).agg(
        F.count_distinct("primary_isbn13").alias("total"),
        F.avg(inverse_rank("rank")).alias("score"))
    ranked = top_k(per_key, k, [F.desc("total"), F.asc(key)])
    return ranked.select(F.col("position").cast("int"), key, "total", "score")


def best_books(df: DataFrame, prices: DataFrame, start, end, list_ids=None,
               k: int = 50) -> DataFrame:
    """The ``k`` ISBN-10s with most entries in a period, with details and stored price."""
    entries = (entries_in_period(df, start, end, list_ids,
                                 fields=("primary_isbn10", "author", "title", "description",
                                         "book_image", "amazon_product_url", "rank"))
               .filter(F.col("primary_isbn10").isNotNull())
               .withColumnRenamed("primary_isbn10", "isbn10"))
    # Count first: only the chosen books' texts are then moved.
    counts = entries.groupBy("isbn10").agg(F.count(F.lit(1)).alias("total"),
                                           F.avg(inverse_rank("rank")).alias("score"))
    best = top_k(counts, k, [F.desc("total"), F.asc("isbn10")])
    details = entries.join(F.broadcast(best), "isbn10").groupBy("isbn10", best["total"], best["score"]).agg(  # k rows
        first_non_null("author").alias("author"),
        first_non_null("title").alias("title"),
        first_non_null("description").alias("description"),
        last_non_null("book_image").alias("book_image"),
        last_non_null("amazon_product_url").alias("amazon_product_url"))
    return details.join(prices.select("isbn10", "price"), "isbn10", "left").select(
        "isbn10", "author", "title", "description", "book_image", "amazon_product_url", "total", "score", "price")


def cover_tags(df: DataFrame) -> DataFrame:
    """The linked cover-image tag of every listed ISBN-10, from its last entry."""
    entries = (explode_books(with_day(df.select("published_date", "list_id", "books")),
                             ("day", "list_id"),
                             ("primary_isbn10", "rank", "amazon_product_url", "book_image",
                              "description"))
               .filter(F.col("primary_isbn10").isNotNull()))
    last = F.min(F.struct(*_reverse_order(), "amazon_product_url", "book_image",
                          "description")).alias("e")
    picked = entries.groupBy("primary_isbn10").agg(last)
    return picked.select(F.col("primary_isbn10").alias("isbn10"),
                         cover_tag("e.amazon_product_url", "e.book_image",
                                   "e.description").alias("tag"))


# ---------------------------------------------------------------- list history

def list_snapshots(df: DataFrame) -> DataFrame:
    """Distinct stored (list_id, date) of each list, numbered in date order."""
    dates = (with_day(df.select("list_id", "published_date"))
             .filter(F.col("day").isNotNull()).select("list_id", "day").distinct())
    # One window per list over its dates: bounded by the calendar, not the data.
    w = Window.partitionBy("list_id").orderBy("day")
    return dates.select("list_id", "day",
                        F.row_number().over(w).alias("snap"),
                        F.lag("day").over(w).alias("prev_day"))


def missing_list_weeks(df: DataFrame) -> DataFrame:
    """Every 7th day from each list's first to last date that has no snapshot."""
    present = (with_day(df.select("list_id", "published_date"))
               .filter(F.col("day").isNotNull()).select("list_id", "day").distinct())
    spans = present.groupBy("list_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    expected = spans.select(
        "list_id",
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("day"))
    missing = expected.join(present, ["list_id", "day"], "left_anti")
    return missing.select("list_id", F.col("day").alias("published_date"))


def book_runs(df: DataFrame) -> DataFrame:
    """Weeks present, first/last date, best rank and longest unbroken run per book and list."""
    snaps = list_snapshots(df).select("list_id", "day", "snap")
    entries = (explode_books(with_day(df.select("published_date", "list_id", "books")),
                             ("day", "list_id"), ("primary_isbn13", "rank"))
               .filter(F.col("day").isNotNull() & F.col("primary_isbn13").isNotNull()))
    per_week = (entries.groupBy("list_id", "primary_isbn13", "day")
                .agg(F.min("rank").alias("rank")))
    numbered = per_week.join(snaps, ["list_id", "day"])
    # Gaps and islands: consecutive snapshots share snap - row_number.
    w = Window.partitionBy("list_id", "primary_isbn13").orderBy("snap")
    islands = numbered.withColumn("island", F.col("snap") - F.row_number().over(w))
    runs = (islands.groupBy("list_id", "primary_isbn13", "island")
            .agg(F.count(F.lit(1)).alias("run"), F.min("day").alias("first_date"),
                 F.max("day").alias("last_date"), F.min("rank").alias("best_rank")))
    return (runs.groupBy("list_id", "primary_isbn13")
            .agg(F.sum("run").cast("bigint").alias("weeks"),
                 F.min("first_date").alias("first_date"),
                 F.max("last_date").alias("last_date"),
                 F.min("best_rank").alias("best_rank"),
                 F.max("run").cast("int").alias("longest_run")))


def rank_moves(df: DataFrame) -> DataFrame:
    """Each book's rank against the list's previous stored snapshot."""
    snaps = list_snapshots(df).select("list_id", "day", "snap", "prev_day")
    entries = (explode_books(with_day(df.select("published_date", "list_id", "books")),
                             ("day", "list_id"), ("primary_isbn13", "rank", "rank_last_week"))
               .filter(F.col("day").isNotNull() & F.col("primary_isbn13").isNotNull()))
    per_week = (entries.groupBy("list_id", "day", "primary_isbn13")
                .agg(F.min("rank").alias("rank"),
                     F.min("rank_last_week").alias("reported_last")))
    numbered = per_week.join(snaps, ["list_id", "day"])
    # The book's previous appearance on the list counts only when it is the
    # list's previous snapshot; one window per book and list, no self-join.
    w = Window.partitionBy("list_id", "primary_isbn13").orderBy("snap")
    prev_rank = F.when(F.lag("snap").over(w) == F.col("snap") - 1, F.lag("rank").over(w))
    moved = numbered.withColumn("prev_rank", prev_rank)
    return moved.select(
        "list_id", F.col("day").alias("published_date"), "primary_isbn13", "rank",
        "reported_last", F.col("prev_day").alias("prev_date"), "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("change"),
        (F.col("reported_last") == F.coalesce(F.col("prev_rank"), F.lit(0))).alias("consistent"))


def publisher_share_by_year(df: DataFrame) -> DataFrame:
    """Entries per (year, publisher) and their share of the year's entries."""
    entries = (explode_books(with_day(df.select("published_date", "list_id", "books")),
                             ("day",), ("publisher",))
               .filter(F.col("day").isNotNull()))
    counts = (entries.groupBy(F.year("day").alias("year"), "publisher")
              .agg(F.count(F.lit(1)).alias("entries")))
    # One row per calendar year.
    per_year = counts.groupBy("year").agg(F.sum("entries").alias("year_entries"))
    return (counts.join(F.broadcast(per_year), "year")
            .select("year", "publisher", "entries",
                    (F.col("entries") / F.col("year_entries")).alias("share")))


def author_list_reach(df: DataFrame) -> DataFrame:
    """Distinct lists, list weeks and books of each author."""
    entries = (explode_books(df.select("published_date", "list_id", "books"),
                             ("published_date", "list_id"), ("author", "primary_isbn13"))
               .filter(F.col("author").isNotNull()))
    return entries.groupBy("author").agg(
        F.count_distinct("list_id").alias("n_lists"),
        F.count_distinct("list_id", "published_date").alias("n_weeks"),
        F.count_distinct("primary_isbn13").alias("n_books"))


def list_fetch_calendar(book_lists: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Every Sunday from ``first`` to ``last`` with its number of stored lists.

    A Sunday without any is to be fetched; one request brings all lists of a date.
    """
    stored = (book_lists.filter(F.col("published_date").between(str(first), str(last)))
              .select(parse_day("published_date").alias("published_date"), "list_id")
              .groupBy("published_date").agg(F.count_distinct("list_id").alias("n")))
    sundays = sundays_between(book_lists.sparkSession, first, last).withColumnRenamed("day", "published_date")
    lists_stored = F.coalesce("n", F.lit(0).cast("bigint"))
    return sundays.join(stored, "published_date", "left").select(
        "published_date", lists_stored.alias("lists_stored"), (lists_stored == 0).alias("to_fetch"))


def rival_runs(df: DataFrame, min_weeks: int = 4, span: int = 26) -> DataFrame:
    """Pairs of one author's books whose unbroken runs on a list share ``min_weeks`` snapshots or more.

    A run is noted in each stretch of ``span`` snapshots that it touches.  Only runs in one
    stretch are compared, and a pair counts in the stretch where its shared part begins.
    """
    snaps = list_snapshots(df).select("list_id", "day", "snap")
    entries = (explode_books(with_day(df.select("published_date", "list_id", "books")), ("day", "list_id"),
                             ("primary_isbn13", "author")).filter(F.col("primary_isbn13").isNotNull()))
    weeks = entries.filter(F.col("day").isNotNull()).select("list_id", "primary_isbn13", "day").distinct().join(snaps, ["list_id", "day"])
    in_order = Window.partitionBy("list_id", "primary_isbn13").orderBy("snap")
    runs = (weeks.withColumn("island", F.col("snap") - F.row_number().over(in_order))
            .groupBy("list_id", "primary_isbn13", "island").agg(F.min("snap").alias("first"), F.max("snap").alias("last"))
            .filter(F.col("last") - F.col("first") >= min_weeks - 1))
    authors = (entries.select("primary_isbn13", F.regexp_replace("author", r"^\s+|\s+$", "").alias("author"))
               .filter(F.col("author").isNotNull()).distinct())
    runs = runs.join(authors, "primary_isbn13").select(
        "author", "list_id", F.struct(F.col("primary_isbn13").alias("isbn13"), "first", "last").alias("run"),
        F.explode(F.sequence(F.floor(F.col("first") / span), F.floor(F.col("last") / span))).alias("stretch"))
    first, last = F.greatest("a.first", "b.first"), F.least("a.last", "b.last")
    shared = (runs.withColumnRenamed("run", "a").join(runs.withColumnRenamed("run", "b"), ["author", "list_id", "stretch"])
              .filter((F.col("a.isbn13") < F.col("b.isbn13")) & (last - first >= min_weeks - 1)
                      & (F.floor(first / span) == F.col("stretch")))
              .select("author", "list_id", F.col("a.isbn13").alias("isbn13_a"), F.col("b.isbn13").alias("isbn13_b"),
                      first.alias("from"), last.alias("to")))
    for end in ("from", "to"):
        shared = shared.join(snaps.select("list_id", F.col("snap").alias(end), F.col("day").alias(f"{end}_date")), ["list_id", end])
    return shared.select("author", "list_id", "isbn13_a", "isbn13_b", "from_date", "to_date",
                         (F.col("to") - F.col("from") + 1).cast("bigint").alias("weeks"))
