"""Join helpers that keep broadcasts behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that the jobs broadcast to every executor. A lookup
# side of this many narrow rows stays a few megabytes.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Counts no further than ``max_rows + 1``, so the check stays cheap even
    when the answer is no.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it is proven small, else unchanged.

    Left unmarked, a large side is joined by shuffle, and adaptive execution
    splits any skewed partition of the other side.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df
