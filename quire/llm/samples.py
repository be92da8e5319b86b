"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def remainder(id_col: str, parts: int):
    """Remainder of the id text's CRC-32 when divided by ``parts``; it splits rows into folds."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def per_class(labelled: DataFrame, id_col: str, class_col: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of each class, the same ones in every run.

    Up to 1000 rows, Spark cuts each task's rows to that number before it
    shuffles them, so a large class never meets in one task.
    """
    turn = F.row_number().over(Window.partitionBy(class_col).orderBy(F.xxhash64(id_col), id_col))
    return (labelled.where(F.col(class_col).isNotNull() & F.col(id_col).isNotNull())
            .select(id_col, class_col).withColumn("turn", turn).where(F.col("turn") <= rows).drop("turn"))


def sampled_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The sampled rows with their texts; the sample is bounded, so it goes to every task."""
    return docs.where(F.col(text_col).isNotNull()).select(id_col, text_col).join(F.broadcast(sample), id_col)
