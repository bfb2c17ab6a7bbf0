"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup table may have to be broadcast by ``broadcast_if_small``.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a lookup table for broadcast after checking that it has at most ``max_rows``
    rows; a larger table is returned unmarked and joins as usual (shuffled, with
    adaptive skew handling).  The check is one count of the table."""
    return F.broadcast(df) if df.count() <= max_rows else df
