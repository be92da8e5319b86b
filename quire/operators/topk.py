"""Top-k selection, globally and per group.

Global top-k is ``orderBy(...).limit(k)``, which Spark runs as
``TakeOrderedAndProject``: each task keeps only its best ``k`` rows, so the
final merge handles ``k x tasks`` rows whatever the input size.

Per-group top-k is ``row_number() <= k`` over a window.  Spark inserts a
partial ``WindowGroupLimit`` before the shuffle, so a group holding a third of
all rows still sends at most ``k`` rows per task to its final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column],
          position_col: str = "position") -> DataFrame:
    """The ``k`` first rows of ``df`` in ``order`` with their 1-based position.

    ``order`` must be a total order (end it with the key) so ties are stable.
    """
    best = df.orderBy(*order).limit(k)
    # The window runs over at most k rows, after the limit.
    return best.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int,
                    order: Sequence[Column], position_col: str = "position") -> DataFrame:
    """The ``k`` first rows of each group in ``order`` with their position."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(position_col, F.row_number().over(w))
              .filter(F.col(position_col) <= k))
