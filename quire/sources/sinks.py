"""Writing tables: appends and snapshots.

All writes are set-based Parquet writes from the executors.  They
either append or go to a new folder; nothing is overwritten, so a job never
replaces the data it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def append_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` to the Parquet table at ``path`` (no deduplication)."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder; fails if the folder already exists."""
    df.write.mode("errorifexists").parquet(path)
