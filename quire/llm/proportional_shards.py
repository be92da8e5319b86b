"""Deals rows into shards so that every shard has the mixture of the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quire.llm.ranking import stratum, with_rank

PARTS = 4096


def shard_proportionally(rows: DataFrame, shards: int = 8, id_col: str = "doc_id",
                         source_col: str = "source", seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    The rows of each source are shuffled by a seeded hash and ranked.  Sorting
    all rows by their fractional rank interleaves the sources in proportion, and
    cutting that order into equal runs gives the shards, whose row counts are
    at most one apart.  A null source is a source of its own.  Rows may repeat,
    and every column is kept; columns named ``shard`` or ``slot`` are replaced.
    The same rows and seed give the same shards.
    """
    own = [name for name in rows.columns if name not in ("shard", "slot")]
    rows = rows.select(F.struct(*own).alias("row"), stratum(source_col).alias("source_key"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("shuffled"))
    top = F.shiftrightunsigned("shuffled", 52)
    ranked = with_rank(rows, "source_key", top, "shuffled", f"row.{id_col}").select(
        "row", "source_key", F.col("rank").alias("turn"),
        ((F.col("rank") + 0.5) / F.col("members")).alias("fraction"), F.lit(0).alias("all")).checkpoint()
    placed = with_rank(ranked, "all", F.floor(F.col("fraction") * PARTS), "fraction", "source_key", "turn")
    shard = F.expr(f"rank * {shards} div members")
    first = F.expr(f"(shard * members + {shards - 1}) div {shards}")
    return placed.withColumn("shard", shard).select(
        "row.*", F.col("shard").cast("int"), (F.col("rank") - first).alias("slot"))
