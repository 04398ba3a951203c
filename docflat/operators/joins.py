"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a key-only side that are still cheap to ship to every executor.
DEFAULT_BROADCAST_ROWS = 500_000


def bounded_join(
    left: DataFrame,
    right: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Join, broadcasting ``right`` only when it has at most ``max_rows`` rows.

    The row count is one small job over ``right``.  Beyond the bound the join is
    left to the planner (a shuffle join, with adaptive skew handling).
    """
    n = right.count()
    side = F.broadcast(right) if n <= max_rows else right
    return left.join(side, on, how)
