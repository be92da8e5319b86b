"""Archive reports: monthly trends, sections, keywords, article lookup and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.operators import articles as ops, sketches
from quire.functions.dates import parse_day, parse_pub_ts
from quire.plans.ingest import load_search_files
from quire.session import new_run_dir, use_utc
from quire.sources.landing import ARTICLE_COLUMNS
from quire.sources.tables import read_table

# Default report period of the archive dashboard: three whole years.
PERIOD_START = dt.date(2022, 1, 1)
PERIOD_END = dt.date(2025, 1, 1)
# As-of date of the 36-month backfill coverage report.
BACKFILL_AS_OF = dt.date(2024, 12, 15)
BACKFILL_MONTHS = 36


def _articles(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "articles")


def articles_per_month(spark, base_dir, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Articles per UTC month of the period, labelled YYYY/MM (the trend chart)."""
    return ops.articles_per_month(_articles(spark, base_dir), start, end)


def top_sections_by_month(spark, base_dir, start=PERIOD_START, end=PERIOD_END,
                          k: int = 10) -> DataFrame:
    """Monthly counts of the ten largest sections of the period."""
    return ops.top_sections_by_month(_articles(spark, base_dir), start, end, k)


def top_keywords(spark, base_dir, start=PERIOD_START, end=PERIOD_END, k: int = 7) -> DataFrame:
    """The seven most frequent keyword values of the period."""
    return ops.top_keywords(_articles(spark, base_dir), start, end, k)


def keyword_frequency_rank(spark, base_dir, start=PERIOD_START, end=PERIOD_END,
                           k: int = 20) -> DataFrame:
    """Top twenty (keyword, kind) with mean capped rank and inverse-rank score."""
    return ops.keyword_frequency_rank(_articles(spark, base_dir), start, end, k)


def keyword_terms(spark, base_dir, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Word-cloud terms of the fifty top keywords, stop words removed."""
    return ops.keyword_terms(_articles(spark, base_dir), start, end)


def year_limits(spark, base_dir) -> DataFrame:
    """First and last year of the archive (UTC) and of the bestseller lists."""
    use_utc(spark)
    arts = ops.with_pub_time(read_table(spark, base_dir, "articles").select("pub_date"))
    books = read_table(spark, base_dir, "book_lists").select("published_date")
    a = ops.year_limits(arts, F.col("year")).select(F.lit("articles").alias("source"), "*")
    b = ops.year_limits(books, F.year(parse_day("published_date"))).select(
        F.lit("book_lists").alias("source"), "*")
    return a.unionByName(b)


def value_counts(spark, base_dir, column: str = "section_name",
                 ascending: bool | None = None) -> DataFrame:
    """Articles per section name, null included; optionally ordered by count."""
    return ops.value_counts(_articles(spark, base_dir), column, ascending)


def count_by_month(spark, base_dir, start=PERIOD_START, end=PERIOD_END,
                   by=("news_desk", "type_of_material"), inclusive_end: bool = False,
                   ascending: bool | None = None) -> DataFrame:
    """Articles by news desk, type of material, UTC year and month; null groups kept."""
    return ops.count_by_month(_articles(spark, base_dir), list(by), start, end,
                              inclusive_end, ascending)


def keyword_counts(spark, base_dir, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Keyword occurrences by keyword, kind, capped rank, UTC year and month."""
    return ops.keyword_counts(_articles(spark, base_dir), start, end)


def get_article(spark, base_dir, article_id: str) -> DataFrame:
    """Archive rows of one article id, given with or without its prefix."""
    return ops.get_article(_articles(spark, base_dir), article_id)


def missing_months(spark, base_dir, as_of=BACKFILL_AS_OF, n: int = BACKFILL_MONTHS) -> DataFrame:
    """Months of the backfill window with no archived article."""
    return ops.missing_months(_articles(spark, base_dir), as_of, n)


def keyword_rows(spark, base_dir) -> DataFrame:
    """One row per article keyword with capped rank and UTC month."""
    return ops.keyword_rows(_articles(spark, base_dir))


def section_word_counts(spark, base_dir) -> DataFrame:
    """Article length by section and UTC month, repeated loads counted once."""
    return ops.section_word_counts(_articles(spark, base_dir))


def keyword_monthly_trend(spark, base_dir) -> DataFrame:
    """Each keyword's monthly occurrences with the previous month's and the change."""
    return ops.keyword_monthly_trend(_articles(spark, base_dir))


def keyword_pairs(spark, base_dir) -> DataFrame:
    """Articles sharing each pair of keyword values."""
    return ops.keyword_pairs(_articles(spark, base_dir))


def section_keywords(spark, base_dir, k: int = 10) -> DataFrame:
    """The ten most frequent keyword values of each section."""
    return ops.section_keywords(_articles(spark, base_dir), k)


def article_dates(spark, base_dir, quarantine_dir: str | None = None) -> DataFrame:
    """Parsed UTC time and calendar parts of every article; bad dates quarantined.

    Rows whose date does not parse are written to ``quarantine_dir`` (a new
    folder under the shared folder when not given).
    """
    dates = ops.article_dates(_articles(spark, base_dir))
    target = quarantine_dir or new_run_dir(spark, "article_dates_quarantine")
    dates.filter(~F.col("valid")).select("article_id", "pub_date").write.mode(
        "errorifexists").parquet(target)
    return dates


def dedupe_articles(spark, base_dir, snapshot_dir: str | None = None) -> DataFrame:
    """Archive with one row per article id, written as a new snapshot."""
    articles = _articles(spark, base_dir)
    deduped = ops.dedupe_articles(articles).withColumn(
        "pub_year", F.year(parse_pub_ts("pub_date")))
    target = snapshot_dir or new_run_dir(spark, "articles_snapshot")
    # Partitioned by UTC year like the loaded archive, so period reports prune.
    deduped.write.mode("errorifexists").partitionBy("pub_year").parquet(target)
    return spark.read.parquet(target).select(*articles.columns)


def export_monthly_counts(spark, base_dir, output_dir: str | None = None) -> DataFrame:
    """Articles per UTC month as JSON lines ``{"year":Y,"month":M,"count":N}``."""
    counts = ops.monthly_counts(_articles(spark, base_dir))
    # One row per month: a single output file.
    records = counts.select(F.to_json(F.struct("year", "month", "count")).alias("record"))
    target = output_dir or new_run_dir(spark, "monthly_counts_export")
    records.repartition(1).write.mode("errorifexists").text(target)
    return spark.read.text(target).withColumnRenamed("value", "record")


def approx_distinct_keywords(spark, base_dir) -> DataFrame:
    """Estimated distinct keyword values per UTC month (HyperLogLog++)."""
    return sketches.approx_distinct_keywords(_articles(spark, base_dir))


def approx_word_count_quantiles(spark, base_dir) -> DataFrame:
    """Approximate median, 90th and 99th percentile word count per section."""
    return sketches.approx_word_count_quantiles(_articles(spark, base_dir))


def approx_top_keywords(spark, base_dir, k: int = 20) -> DataFrame:
    """Approximately the twenty most frequent keywords, in one pass."""
    return sketches.approx_top_keywords(_articles(spark, base_dir), k)


def browse_articles(spark, base_dir, keyword: str = "Elections and Governance",
                    month: str = "2024/03", other_month: str = "2023/10") -> DataFrame:
    """Articles with a keyword in a range of whole months, given in either order."""
    return ops.browse_articles(_articles(spark, base_dir), keyword, month, other_month)


def reporter_articles(spark, base_dir) -> DataFrame:
    """How much each reporter has published, from the bylines."""
    return ops.reporter_articles(_articles(spark, base_dir))


def keyword_bursts(spark, base_dir, gap_hours: int = 48) -> DataFrame:
    """When each keyword was in the news: unbroken runs of articles, with start, end and size."""
    return ops.keyword_bursts(_articles(spark, base_dir), gap_hours)


def archive_subtotals(spark, base_dir) -> DataFrame:
    """Articles by section, desk and year with every subtotal and the grand total."""
    return ops.archive_subtotals(_articles(spark, base_dir))


def archive_search_differences(spark, base_dir) -> DataFrame:
    """Article rows that the archive and the search files don't have equally often.

    ``multimedia`` and ``byline`` are JSON text whose spacing may differ, so they aren't compared.
    """
    columns = [c for c in ARTICLE_COLUMNS if c not in ("multimedia", "byline")]
    return ops.row_differences(_articles(spark, base_dir), load_search_files(spark, base_dir), columns,
                               "archive_copies", "search_copies")
