"""The nightly run behind the dashboard: from the delivered files to the data of every chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.functions.dates import year_month
from quire.operators import articles as news, books
from quire.plans.archive import PERIOD_END, PERIOD_START
from quire.plans.bestsellers import RANKING_END, RANKING_START
from quire.session import new_run_dir, use_utc
from quire.sources import landing
from quire.sources.sinks import write_snapshot
from quire.sources.tables import read_table, table_path

CHART_SCHEMA = "label string, detail string, value bigint, score double, price string"


def _chart(rows: DataFrame, label: str, value: str, detail=None, score: str | None = None,
           price: str | None = None) -> DataFrame:
    """The rows of one chart in the columns that all charts share."""
    def column(name):
        return F.lit(None) if name is None else F.col(name) if isinstance(name, str) else name
    return rows.select(F.col(label).alias("label"), column(detail).cast("string").alias("detail"),
                       F.col(value).cast("bigint").alias("value"), column(score).cast("double").alias("score"),
                       column(price).cast("string").alias("price"))


def chart_data(articles: DataFrame, lists: DataFrame, prices: DataFrame) -> dict[str, DataFrame]:
    """The rows of each chart, by its name, for the dashboard's default periods."""
    period, ranking = (PERIOD_START, PERIOD_END), (RANKING_START, RANKING_END)
    return {
        "articles_per_month": _chart(news.articles_per_month(articles, *period), "year_month", "count"),
        "top_sections_by_month": _chart(news.top_sections_by_month(articles, *period), "section_name", "count",
                                        detail=year_month("year", "month")),
        "top_keywords": _chart(news.top_keywords(articles, *period), "keyword", "total"),
        "keyword_frequency_rank": _chart(news.keyword_frequency_rank(articles, *period), "keyword", "count",
                                         detail="kind", score="score"),
        "keyword_terms": _chart(news.keyword_terms(articles, *period), "term", "n"),
        "best_publishers": _chart(books.best_by(lists, "publisher", *ranking), "publisher", "total", score="score"),
        "best_authors": _chart(books.best_by(lists, "author", *ranking), "author", "total", score="score"),
        "best_books": _chart(books.best_books(lists, prices, *ranking), "isbn10", "total", score="score", price="price"),
    }


def publish_dashboard(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the article and list tables from all delivered files, then write one table per chart.

    ``out_dir`` gets the two tables, ``quarantine`` with the files that can't be
    read or have no payload, and ``charts``.  Each delivered file is parsed for
    the tables only; the charts read the tables.  Returns all charts' rows.
    """
    use_utc(spark)
    out_dir = out_dir or new_run_dir(spark, "publish_dashboard")
    files = read_table(spark, base_dir, "landing_files")
    write_snapshot(landing.newest_articles(files), table_path(out_dir, "articles"))
    write_snapshot(landing.newest_lists(files), table_path(out_dir, "book_lists"))
    write_snapshot(landing.failed_files(landing.parse_landing(files)), f"{out_dir}/quarantine")
    charts = chart_data(read_table(spark, out_dir, "articles"), read_table(spark, out_dir, "book_lists"),
                        read_table(spark, base_dir, "prices"))
    for name, rows in charts.items():
        write_snapshot(rows, f"{out_dir}/charts/chart={name}")
    stored = spark.read.schema(f"{CHART_SCHEMA}, chart string").parquet(f"{out_dir}/charts")
    return stored.select("chart", "label", "detail", "value", "score", "price")
