"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup (in rows) that is broadcast to every executor.  Reference
# tables such as the vehicle catalogue (a few thousand codes, not growing with
# the quote volume) sit far below it; anything larger is joined by shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, stopping early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def lookup_join(df: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left",
                max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only after checking its row count.

    Beyond ``max_rows`` the join falls back to an ordinary shuffle join, so the
    plan stays correct at any size; the lookup must be unique on ``on`` for the
    left side never to multiply.
    """
    side = F.broadcast(lookup) if is_small(lookup, max_rows) else lookup
    return df.join(side, on, how)
