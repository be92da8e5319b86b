"""Approximate aggregates for archive-scale summaries.

* Distinct keywords per month use Spark's HyperLogLog sketches with 2**14
  slots, an error of about 1%.
* Word-count quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose rank error is ``1 / accuracy``.
* Frequent keywords use Spark's frequent-item sketches (``approx_top_k``), whose
  size does not depend on the number of distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quire.operators.articles import with_pub_time

DISTINCT_LG_SLOTS = 14
QUANTILE_ACCURACY = 10_000
TRACKED_ITEMS = 10_000
MERGE_GROUPS = 64


def approx_distinct_keywords(articles: DataFrame, lg_slots: int = DISTINCT_LG_SLOTS) -> DataFrame:
    """Estimated distinct keyword values per UTC month with at least one timed article."""
    timed = (with_pub_time(articles.select("pub_date", "keywords"))
             .filter(F.col("pub_ts").isNotNull()))
    values = timed.select("year", "month", F.explode_outer("keywords.value").alias("v"))
    return values.groupBy("year", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("v", F.lit(lg_slots))).cast("double").alias("est_distinct"))


def approx_word_count_quantiles(articles: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile word count per section."""
    rows = articles.select("section_name", "word_count").filter(
        F.col("section_name").isNotNull() & F.col("word_count").isNotNull())
    q = F.percentile_approx("word_count", [0.5, 0.9, 0.99], accuracy)
    summary = rows.groupBy("section_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return summary.select("section_name", "n", F.col("q")[0].cast("int").alias("p50"),
                          F.col("q")[1].cast("int").alias("p90"),
                          F.col("q")[2].cast("int").alias("p99"))


def approx_top_keywords(articles: DataFrame, k: int = 20, tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Approximately the ``k`` most frequent keyword values with estimated counts.

    Each task's sketch tracks at most ``tracked`` values.  Sketches are merged
    in groups first, so the last merge is small whatever the number of tasks.
    """
    values = (articles.select(F.explode("keywords.value").alias("keyword"))
              .filter(F.col("keyword").isNotNull()))
    groups = values.groupBy(F.pmod(F.spark_partition_id(), F.lit(MERGE_GROUPS)).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(keyword, {tracked})").alias("sketch"))
    merged = groups.groupBy(F.lit("all").alias("all")).agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    # Grouped by a constant, no keywords give no row rather than a sketch of nothing.
    found = merged.select(F.expr(f"inline(approx_top_k_estimate(sketch, {k}))").alias("keyword", "est_count"))
    return found.orderBy(F.desc("est_count"), "keyword")
