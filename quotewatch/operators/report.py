"""Report lines for stored bars and the "latest bars" view.

``latest`` is a distributed top-k: each task keeps its best ``n`` rows and
only those are merged, so the sort never gathers the table.  The rank is
numbered on the ``n`` survivors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import report_line
from ..schemas import BAR_DAYS

REPORT_ROWS = 50


def with_periods(bars: DataFrame, days: int = BAR_DAYS) -> DataFrame:
    """Add ``period_from`` (UTC date of the window start) and ``period_to``.

    The date comes from the epoch count, so it does not depend on the
    session time zone.
    """
    start = F.date_from_unix_date(F.floor(F.col("window_start") / F.lit(86_400_000)).cast("int"))
    return bars.withColumn("period_from", start).withColumn("period_to", F.date_add(start, days))


def report_lines(bars: DataFrame, days: int = BAR_DAYS) -> DataFrame:
    """Bars with ``period_from``, ``period_to`` and the formatted ``line``."""
    return with_periods(bars, days).withColumn("line", report_line())


def latest(bars: DataFrame, n: int = REPORT_ROWS) -> DataFrame:
    """The ``n`` most recent bars (window_start desc, stock_id asc) with ``rank``."""
    order = [F.col("window_start").desc(), F.col("stock_id").asc()]
    top = bars.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
