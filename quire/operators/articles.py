"""Operators over the article archive.

Input is the archive table (one row per loaded article, repeated loads
included).  Every operator is a lazy ``DataFrame -> DataFrame`` step.  Period
reports first keep a superset range of the raw date text, which the Parquet
scan applies (row-group skipping), then the exact range on the parsed UTC
time; only the columns a report needs are selected before any ``explode``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from quire.functions.dates import (in_range, month_bounds, months_back, parse_pub_ts, sunday_week,
                                   ts_bound, year_month)
from quire.functions.ranks import cap_rank, inverse_rank
from quire.functions.text import ENGLISH_STOP_WORDS, is_json, words
from quire.operators.topk import top_k, top_k_per_group

ARTICLE_PREFIX = "news://article/"


def with_pub_time(df: DataFrame, src: str = "pub_date") -> DataFrame:
    """Add ``pub_ts`` (UTC time or null) and its UTC ``year`` and ``month``."""
    return (df.withColumn("pub_ts", parse_pub_ts(src))
              .withColumn("year", F.year("pub_ts"))
              .withColumn("month", F.month("pub_ts")))


def in_period(df: DataFrame, start, end, ts_col: str = "pub_ts",
              inclusive_end: bool = False) -> DataFrame:
    """Rows whose time lies in ``[start, end)`` (or ``[start, end]``).

    Rows without a time are left out.
    """
    return df.filter(in_range(F.col(ts_col), ts_bound(start), ts_bound(end), inclusive_end))


def text_prefilter(start, end, src: str = "pub_date") -> Column:
    """A range on the raw date text that keeps every row of ``[start, end)`` UTC.

    Printed dates differ from UTC dates by at most a day, and the accepted
    text form sorts like the time it encodes, so this superset range can be
    pushed down to the Parquet scan to skip row groups; the exact filter on
    the parsed time follows.
    """
    lo = _as_date(start) - dt.timedelta(days=1)
    hi = _as_date(end) + dt.timedelta(days=2)
    return (F.col(src) >= F.lit(lo.isoformat())) & (F.col(src) < F.lit(hi.isoformat()))


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def timed_in_period(df: DataFrame, start, end, columns: Sequence[str] = (),
                    inclusive_end: bool = False) -> DataFrame:
    """Only ``columns`` plus ``pub_ts``, ``year``, ``month`` of rows in the period.

    Selecting first keeps the Parquet scan to the columns a report needs.
    """
    needed = list(dict.fromkeys(["pub_date", *columns]))
    if "pub_year" in df.columns:  # a stored archive is partitioned by UTC year
        df = df.filter(F.col("pub_year").between(_as_date(start).year, _as_date(end).year))
    rows = df.select(*needed).filter(text_prefilter(start, end))
    return in_period(with_pub_time(rows), start, end, inclusive_end=inclusive_end)


def explode_keywords(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per keyword element: ``keep`` columns, kind, keyword, rank, capped_rank.

    Null or empty keyword arrays give no rows.
    """
    kw = df.select(*keep, F.explode("keywords").alias("kw"))
    return kw.select(*keep,
                     F.col("kw.name").alias("kind"),
                     F.col("kw.value").alias("keyword"),
                     F.col("kw.rank").alias("rank"),
                     cap_rank("kw.rank").alias("capped_rank"))


# ---------------------------------------------------------------- counts

def value_counts(df: DataFrame, column: str, ascending: bool | None = None) -> DataFrame:
    """Rows per distinct value of ``column``, null being a group of its own.

    ``ascending`` orders the result by count (then value); ``None`` leaves it
    unordered.
    """
    counts = df.groupBy(column).count()
    return counts if ascending is None else order_by_count(counts, [column], ascending)


def order_by_count(df: DataFrame, keys: Sequence[str], ascending: bool) -> DataFrame:
    """``df`` sorted by ``count`` (up or down), ties by the keys."""
    first = F.asc("count") if ascending else F.desc("count")
    return df.orderBy(first, *[F.asc_nulls_first(k) for k in keys])


def count_by_month(df: DataFrame, by: Sequence[str], start, end, inclusive_end: bool = False,
                   ascending: bool | None = None) -> DataFrame:
    """Rows by ``by`` columns, UTC year and month over a period; null keys kept.

    ``inclusive_end`` includes the end instant; ``ascending`` orders the
    result by count, ``None`` leaves it unordered.
    """
    timed = timed_in_period(df, start, end, by, inclusive_end)
    counts = timed.groupBy(*by, "year", "month").count()
    if ascending is None:
        return counts
    return order_by_count(counts, [*by, "year", "month"], ascending)


def articles_per_month(df: DataFrame, start, end) -> DataFrame:
    """Rows per UTC month of the period, labelled ``YYYY/MM``."""
    counts = count_by_month(df, [], start, end)
    return counts.select(year_month("year", "month").alias("year_month"),
                         "year", "month", "count")


def monthly_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC year and month over the whole table; untimed rows left out."""
    timed = with_pub_time(df.select("pub_date")).filter(F.col("pub_ts").isNotNull())
    return timed.groupBy("year", "month").count()


def year_limits(df: DataFrame, year: Column) -> DataFrame:
    """One row: least and greatest of a year expression (nulls ignored)."""
    return df.select(year.alias("y")).agg(F.min("y").cast("int").alias("year_min"),
                                          F.max("y").cast("int").alias("year_max"))


def keyword_counts(df: DataFrame, start, end) -> DataFrame:
    """Keyword occurrences by keyword, kind, capped rank, UTC year and month."""
    timed = timed_in_period(df, start, end, ["keywords"])
    return (explode_keywords(timed, ["year", "month"])
            .groupBy("keyword", "kind", "capped_rank", "year", "month").count())


def keyword_rows(df: DataFrame) -> DataFrame:
    """Every keyword element with its article id, capped rank and UTC month."""
    timed = with_pub_time(df.select("article_id", "pub_date", "keywords"))
    return explode_keywords(timed, ["article_id", "year", "month"]).select(
        "article_id", "kind", "keyword", "rank", "capped_rank", "year", "month")


def keyword_totals(df: DataFrame, start, end) -> DataFrame:
    """Occurrences per keyword value over a period, whatever kind or rank."""
    timed = timed_in_period(df, start, end, ["keywords"])
    return (timed.select(F.explode("keywords.value").alias("keyword"))
                 .filter(F.col("keyword").isNotNull())
                 .groupBy("keyword").agg(F.count(F.lit(1)).alias("total")))


# ---------------------------------------------------------------- reports

def top_sections_by_month(df: DataFrame, start, end, k: int = 10) -> DataFrame:
    """Monthly counts of the ``k`` sections with most rows over the whole period."""
    monthly = (timed_in_period(df, start, end, ["section_name"])
               .filter(F.col("section_name").isNotNull())
               .groupBy("section_name", "year", "month").count())
    # Section totals come from the monthly aggregate, not a second scan.
    totals = monthly.groupBy("section_name").agg(F.sum("count").alias("total"))
    best = top_k(totals, k, [F.desc("total"), F.asc("section_name")], "section_rank")
    # At most k rows: a broadcast of a proven size.
    return (monthly.join(F.broadcast(best.select("section_name", "section_rank")),
                         "section_name")
            .select("section_name", F.col("section_rank").cast("int"), "year", "month",
                    "count"))


def top_keywords(df: DataFrame, start, end, k: int = 7) -> DataFrame:
    """The ``k`` keyword values with most occurrences in the period."""
    ranked = top_k(keyword_totals(df, start, end), k,
                   [F.desc("total"), F.asc("keyword")])
    return ranked.select(F.col("position").cast("int"), "keyword", "total")


def keyword_frequency_rank(df: DataFrame, start, end, k: int = 20) -> DataFrame:
    """Top ``k`` (keyword, kind) by occurrences with mean capped rank and score."""
    timed = timed_in_period(df, start, end, ["keywords"])
    groups = (explode_keywords(timed)
              .filter(F.col("keyword").isNotNull() & F.col("kind").isNotNull())
              .groupBy("keyword", "kind")
              .agg(F.count(F.lit(1)).alias("count"),
                   F.avg("capped_rank").alias("mean_rank")))
    ranked = top_k(groups, k, [F.desc("count"), F.asc("keyword"), F.asc("kind")])
    return ranked.select(F.col("position").cast("int"), "keyword", "kind", "count",
                         "mean_rank", inverse_rank("mean_rank").alias("score"))


def keyword_terms(df: DataFrame, start, end, k_keywords: int = 50,
                  k_terms: int = 50,
                  stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Word counts over the top keyword values of a period, for a word cloud.

    Each of the ``k_keywords`` values is split into lower-cased words once;
    stop words are removed and the ``k_terms`` most frequent words are kept.
    """
    best = top_k(keyword_totals(df, start, end), k_keywords,
                 [F.desc("total"), F.asc("keyword")])
    terms = (best.select(F.explode(words("keyword")).alias("term"))
                 .filter(~F.col("term").isin(list(stop_words)))
                 .groupBy("term").agg(F.count(F.lit(1)).alias("n")))
    return top_k(terms, k_terms, [F.desc("n"), F.asc("term")]).select("term", "n")


def section_keywords(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent keyword values of each section."""
    counts = (df.filter(F.col("section_name").isNotNull())
                .select("section_name", F.explode("keywords.value").alias("keyword"))
                .filter(F.col("keyword").isNotNull())
                .groupBy("section_name", "keyword").agg(F.count(F.lit(1)).alias("n")))
    ranked = top_k_per_group(counts, ["section_name"], k,
                             [F.desc("n"), F.asc("keyword")])
    return ranked.select("section_name", F.col("position").cast("int"), "keyword", "n")


def get_article(df: DataFrame, article_id: str) -> DataFrame:
    """Rows whose id equals ``article_id``, with the id prefix added when missing."""
    wanted = article_id if article_id.startswith(ARTICLE_PREFIX) else ARTICLE_PREFIX + article_id
    return df.filter(F.col("article_id") == F.lit(wanted))


def missing_months(df: DataFrame, as_of: dt.date, n: int = 36) -> DataFrame:
    """Months among the ``n`` ending with ``as_of``'s month with no timed article."""
    months = months_back(as_of, n)
    expected = df.sparkSession.createDataFrame(months, "year int, month int")
    start = dt.date(*min(months), 1)
    end = (as_of.replace(day=1) + dt.timedelta(days=31)).replace(day=1)
    present = timed_in_period(df, start, end).select("year", "month").distinct()
    return expected.join(present, ["year", "month"], "left_anti")


def article_dates(df: DataFrame) -> DataFrame:
    """Each row's parsed UTC time, calendar parts, Sunday week and month label."""
    timed = with_pub_time(df.select("article_id", "pub_date"))
    return timed.select(
        "article_id", "pub_date", "pub_ts",
        F.col("pub_ts").isNotNull().alias("valid"),
        "year", "month",
        F.dayofmonth("pub_ts").alias("day"),
        sunday_week("pub_ts").alias("week"),
        F.when(F.col("pub_ts").isNotNull(), year_month("year", "month")).alias("year_month"))


def section_word_counts(df: DataFrame) -> DataFrame:
    """Articles, total, mean and longest word count by section and UTC month.

    Repeated loads of an article count once: the copy with the least
    word count decides its group and values.
    """
    timed = (with_pub_time(df.select("article_id", "pub_date", "section_name", "word_count"))
             .filter(F.col("pub_ts").isNotNull()))
    pick = F.min(F.struct(F.col("word_count").isNull().alias("no_count"),
                          "word_count", "section_name", "year", "month")).alias("a")
    one = timed.groupBy("article_id").agg(pick).select("a.*")
    return (one.groupBy("section_name", "year", "month")
               .agg(F.count(F.lit(1)).alias("n_articles"),
                    F.sum("word_count").cast("bigint").alias("words"),
                    F.avg("word_count").alias("mean_words"),
                    F.max("word_count").alias("max_words")))


def keyword_pairs(df: DataFrame) -> DataFrame:
    """Articles sharing each unordered pair of keyword values.

    Each article contributes the pairs of its own distinct values (bounded by
    its keyword list), built with array functions on its row; no self-join.
    """
    values = (df.select("article_id", F.explode("keywords.value").alias("v"))
                .filter(F.col("v").isNotNull())
                .groupBy("article_id")
                .agg(F.array_sort(F.collect_set("v")).alias("vs")))
    pairs = values.select(F.explode(F.flatten(F.transform(
        "vs",
        lambda a, i: F.transform(F.slice("vs", i + 2, F.size("vs")),
                                 lambda b: F.struct(a.alias("keyword_a"),
                                                    b.alias("keyword_b")))))).alias("p"))
    return pairs.groupBy("p.keyword_a", "p.keyword_b").agg(
        F.count(F.lit(1)).alias("n_articles"))


def keyword_monthly_trend(df: DataFrame) -> DataFrame:
    """Occurrences of each keyword value per UTC month against the month before.

    ``prev_count`` is the value's count in the previous calendar month (0 when
    it did not occur); ``change`` is ``count - prev_count``.  Months in which
    the value does not occur have no row.  The previous month is found in a
    window that holds one row per month of a value, however frequent it is.
    """
    timed = (with_pub_time(df.select("pub_date", "keywords"))
             .filter(F.col("pub_ts").isNotNull()))
    counts = (timed.select("year", "month", F.explode("keywords.value").alias("keyword"))
              .filter(F.col("keyword").isNotNull())
              .groupBy("keyword", "year", "month").agg(F.count(F.lit(1)).alias("count"))
              .withColumn("idx", F.col("year") * 12 + F.col("month") - 1))
    months = Window.partitionBy("keyword").orderBy("idx")
    prev = F.when(F.lag("idx").over(months) == F.col("idx") - 1, F.lag("count").over(months)).otherwise(0).cast("bigint")
    return counts.select("keyword", "year", "month", year_month("year", "month").alias("year_month"),
                         "count", prev.alias("prev_count"),
                         (F.col("count") - prev).alias("change"))


def dedupe_articles(df: DataFrame) -> DataFrame:
    """One whole, unchanged row per article id."""
    return df.dropDuplicates(["article_id"])


def browse_articles(df: DataFrame, keyword: str, month: str, other_month: str) -> DataFrame:
    """Articles with ``keyword``, from the earlier to the later of two ``yyyy/MM`` months."""
    (y0, m0), (y1, m1) = (map(int, m.split("/")) for m in (month, other_month))
    shown = ["article_id", "headline", "section_name", "abstract", "web_url"]
    timed = timed_in_period(df, *month_bounds(y0, m0, y1, m1), [*shown, "keywords"])
    return (timed.filter(F.array_contains("keywords.value", keyword))
            .select("article_id", F.col("pub_ts").alias("published"), F.col("headline.main").alias("headline"),
                    "section_name", "abstract", "web_url"))


def reporter_articles(df: DataFrame) -> DataFrame:
    """Articles, sections and first and last publication time of each reporter.

    Reporters are the persons named in the byline's JSON text.  A byline that
    is not one JSON value or has no list of persons names nobody.
    """
    people = F.from_json("byline", "person array<struct<firstname string, lastname string>>")["person"]
    named = (df.filter(is_json("byline"))
             .select("article_id", "section_name", parse_pub_ts("pub_date").alias("pub_ts"),
                     F.explode(F.array_distinct(people)).alias("p"))
             .filter("p.firstname IS NOT NULL OR p.lastname IS NOT NULL"))
    return named.groupBy("p.firstname", "p.lastname").agg(
        F.count_distinct("article_id").alias("articles"),
        F.count_distinct("section_name").alias("sections"),
        F.min("pub_ts").alias("first_published"), F.max("pub_ts").alias("last_published"))


def keyword_bursts(df: DataFrame, gap_hours: int = 48) -> DataFrame:
    """Runs of articles on one keyword that follow each other within less than ``gap_hours``.

    Times are first reduced to the first and last of each period that is shorter than the gap,
    which can't hold a break.  The window that looks for breaks then has one row per
    period, however frequent a keyword is.
    """
    times = with_pub_time(df.select("article_id", "pub_date", "keywords")).filter(F.col("pub_ts").isNotNull())
    named = (times.select("article_id", "pub_ts", F.explode(F.array_distinct("keywords.value")).alias("keyword"),
                          F.floor(F.unix_seconds("pub_ts") / (gap_hours * 3600)).alias("period"))
             .filter(F.col("keyword").isNotNull()))
    periods = named.groupBy("keyword", "period").agg(F.min("pub_ts").alias("first"), F.max("pub_ts").alias("last"))
    in_time = Window.partitionBy("keyword").orderBy("period")
    breaks = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(in_time)) >= gap_hours * 3600
    started = F.last(F.when(F.coalesce("breaks", F.lit(True)), F.col("first")), ignorenulls=True).over(in_time)
    runs = periods.withColumn("breaks", breaks).withColumn("started", started).select("keyword", "period", "started")
    return (named.join(runs, ["keyword", "period"]).groupBy("keyword", "started")
            .agg(F.max("pub_ts").alias("ended"), F.count_distinct("article_id").alias("articles")))


def archive_subtotals(df: DataFrame) -> DataFrame:
    """Articles by section, desk and UTC year, with a total over every choice of the three.

    ``all_sections``, ``all_desks`` and ``all_years`` tell a total from a real null.
    The rows are counted before the totals are taken, so each total adds up counts only.
    """
    keys = {"section_name": "all_sections", "news_desk": "all_desks", "year": "all_years"}
    counts = with_pub_time(df.select("section_name", "news_desk", "pub_date")).groupBy(*keys).count()
    return counts.cube(*keys).agg(
        *[(F.grouping(key) == 1).alias(total) for key, total in keys.items()], F.sum("count").alias("articles"))


def row_differences(left: DataFrame, right: DataFrame, columns: Sequence[str], left_copies: str,
                    right_copies: str) -> DataFrame:
    """Distinct rows of ``columns`` that one side has more often than the other, with both numbers of copies."""
    both = left.select(*columns, F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(*columns, F.lit(0).alias("l"), F.lit(1).alias("r")))
    return (both.groupBy(*columns).agg(F.sum("l").alias(left_copies), F.sum("r").alias(right_copies))
            .filter(F.col(left_copies) != F.col(right_copies)))
