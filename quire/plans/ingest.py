"""Batch loaders of landing files, and their audit.

Each loader parses the landing rows of one collection, appends the loaded
rows to its table (partitioned by UTC year), copies failed files to a
quarantine folder and records one audit row per file with its result code.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from quire.session import new_run_dir, use_utc
from quire.sources import landing
from quire.sources.sinks import append_table
from quire.sources.tables import read_table

log = logging.getLogger(__name__)

# Table written for each landing collection.
TABLE_OF = {landing.ARCHIVES: "archive", landing.SEARCH: "search_articles",
            landing.BOOKS: "book_lists"}


def load_collection(parsed: DataFrame, collection: str, out_dir: str) -> None:
    """Append a collection's loaded rows, quarantine and audit rows under ``out_dir``."""
    mine = parsed.filter(F.col("collection") == collection)
    append_table(landing.rows_for(mine, collection), f"{out_dir}/{TABLE_OF[collection]}",
                 ["pub_year"])
    append_table(landing.failed_files(mine), f"{out_dir}/quarantine")
    append_table(landing.audit_rows(mine), f"{out_dir}/audit")


def _load(spark: SparkSession, base_dir: str, collection: str, out_dir: str | None) -> DataFrame:
    use_utc(spark)
    out_dir = out_dir or new_run_dir(spark, f"load_{collection}")
    files = read_table(spark, base_dir, "landing_files").filter(
        F.col("collection") == collection)
    parsed = landing.parse_landing(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        load_collection(parsed, collection, out_dir)
    finally:
        parsed.unpersist()
    schema = landing.rows_for(parsed, collection).schema  # there may be no file to take it from
    table = spark.read.schema(schema).parquet(f"{out_dir}/{TABLE_OF[collection]}")
    columns = landing.BOOK_LIST_COLUMNS if collection == landing.BOOKS \
        else landing.ARTICLE_COLUMNS
    return table.select("file_name", *columns)


def load_archive_files(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Load the archive landing files; returns the rows appended to the archive table."""
    return _load(spark, base_dir, landing.ARCHIVES, out_dir)


def load_search_files(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Load the search-article landing files; returns the rows appended."""
    return _load(spark, base_dir, landing.SEARCH, out_dir)


def load_bestseller_files(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Load the bestseller landing files; returns the list rows appended."""
    return _load(spark, base_dir, landing.BOOKS, out_dir)


def rebuild_articles(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Write one current article table from all archive and search files ever delivered.

    Files that can't be read or have no payload go to ``quarantine`` beside it.
    """
    use_utc(spark)
    out_dir = out_dir or new_run_dir(spark, "rebuild_articles")
    files = read_table(spark, base_dir, "landing_files")
    articles = landing.newest_articles(files)
    append_table(articles, f"{out_dir}/articles")
    failed = landing.failed_files(landing.parse_landing(files.filter(F.col("collection") != landing.BOOKS)))
    append_table(failed, f"{out_dir}/quarantine")
    return spark.read.schema(articles.schema).parquet(f"{out_dir}/articles")


def landing_file_audit(spark, base_dir, out_dir: str | None = None) -> DataFrame:
    """Classify every landing file; writes the audit table and quarantines failures.

    The run's worst code and set of codes are logged and written to
    ``summary`` beside the audit table.
    """
    use_utc(spark)
    out_dir = out_dir or new_run_dir(spark, "landing_audit")
    parsed = landing.parse_landing(read_table(spark, base_dir, "landing_files")).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        append_table(landing.audit_rows(parsed), f"{out_dir}/audit")
        append_table(landing.failed_files(parsed), f"{out_dir}/quarantine")
    finally:
        parsed.unpersist()
    audit = spark.read.parquet(f"{out_dir}/audit")
    summary = landing.audit_summary(audit)
    summary.write.mode("errorifexists").parquet(f"{out_dir}/summary")
    row = spark.read.parquet(f"{out_dir}/summary").first()
    log.info("landing audit: worst code %s, codes %s", row["worst_code"], row["codes"])
    return audit.select(*landing.AUDIT_COLUMNS)
