"""Left lookup of company names with a size-checked broadcast.

The title table has one row per symbol, so the lookup never adds or drops a
row.  It is broadcast only after counting it and finding it under
``max_broadcast_rows``; above that the join is left to the planner (a
shuffled join, which adaptive execution may still turn into a broadcast from
measured sizes).  Callers join after aggregating, so the lookup runs once
per bar or range, not once per quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint if it holds at most ``max_rows`` rows."""
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def attach_titles(df: DataFrame, titles: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``title`` by exact ``stock_id``; NULL when the symbol has no entry."""
    side = bounded_broadcast(titles.select("stock_id", "title"), max_broadcast_rows)
    return df.join(side, "stock_id", "left")


def without_titles(df: DataFrame, titles: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Rows of ``df`` whose symbol has no entry in ``titles``."""
    side = bounded_broadcast(titles.select("stock_id"), max_broadcast_rows)
    return df.join(side, "stock_id", "left_anti")
