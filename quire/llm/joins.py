"""Joins that leave a large table where it is as long as the other side is small."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: The most rows that a join sends to every task, some 100 bytes each.
BROADCAST_ROWS = 250_000


def counted(rows: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """``rows``, written out and counted; they are marked for broadcast if there are at most ``most``.

    More rows than that are joined in the usual way.
    """
    rows = rows.checkpoint()
    return F.broadcast(rows) if rows.count() <= most else rows
