"""Rank arithmetic shared by the keyword and bestseller reports."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Keyword ranks above this value are counted as this value.
RANK_CAP = 20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap_rank(c: Column | str, cap: int = RANK_CAP) -> Column:
    """The rank, or ``cap`` when above it; a null rank stays null.

    ``least(rank, cap)`` is not used because it would turn a null into the cap.
    """
    c = _col(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c).cast("int")


def inverse_rank(c: Column | str) -> Column:
    """``1 / (rank + 1)``: 0.5 for rank 1, smaller for lower places."""
    return F.lit(1.0) / (_col(c).cast("double") + F.lit(1.0))
