"""Exact ranks in large groups without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def with_rank(rows: DataFrame, group: str, bucket: Column, *order: str,
              about: DataFrame | None = None) -> DataFrame:
    """Add ``rank`` (from 0) within ``group`` and the group's ``members``.

    Ranks follow ``bucket``, then ``order``.  Buckets split a group into parts
    that are sorted on their own; the sizes of the parts before give each part
    its first rank.  The group column holds no nulls.  ``about`` has one row per
    group, whose other columns are added too.
    """
    rows = rows.withColumn("bucket", bucket)
    # Rows already dealt by group alone would otherwise stay so, with a large group in one task.
    dealt = rows.repartition(group, "bucket")
    parts = rows.groupBy(group, "bucket").agg(F.count("*").alias("part"))
    whole = Window.partitionBy(group)
    parts = parts.select(
        group, "bucket",
        (F.sum("part").over(whole.orderBy("bucket")) - F.col("part")).alias("ahead"),
        F.sum("part").over(whole).alias("members"))
    if about is not None:  # joined here, since a group has few parts but may have most of the rows
        parts = parts.join(about, group)
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order))
    return (dealt.join(parts, [group, "bucket"])
            .withColumn("rank", F.col("ahead") + place - 1).drop("bucket", "ahead"))


def stratum(column: str) -> Column:
    """A text key that is never null and differs between null and every value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("null"))
