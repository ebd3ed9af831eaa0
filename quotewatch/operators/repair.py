"""What a stream that left out late quotes still owes: their bars and their alerts.

Late quotes are few, and so are the symbols and windows that they belong to.
Only the quotes of those are aggregated again; all others stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.windows import window_start_ms
from ..schemas import ANOMALY_COLUMNS, BAR_COLUMNS, BAR_DAYS, BAR_KEY, DEFAULT_PERCENT, RANGE_DAYS
from . import bars, ranges
from .lateness import with_lateness
from .lookup import attach_titles, bounded_broadcast


def touched(quotes: DataFrame, days: int) -> DataFrame:
    """The quotes of each symbol and window that has a late one, with ``late`` beside them."""
    flagged = with_lateness(quotes, {"late": days}).withColumn("__window", window_start_ms("date", days))
    key = ["__window", "stock_id"]
    return flagged.join(bounded_broadcast(flagged.filter("late").select(*key).distinct()), key, "left_semi").drop("__window")


def late_bars(quotes: DataFrame, titles: DataFrame, days: int = BAR_DAYS) -> DataFrame:
    """The titled bars that late quotes belong to, over all of their quotes."""
    return attach_titles(bars.period_bars(touched(quotes, days), days), titles).select(*BAR_COLUMNS)


def late_alerts(quotes: DataFrame, titles: DataFrame, days: int = RANGE_DAYS, percent: float = DEFAULT_PERCENT) -> DataFrame:
    """Alerts over all quotes that the quotes in time don't raise, or raise with other extremes."""
    found = touched(quotes, days)
    now = ranges.price_ranges(found, days).filter(ranges.above(percent))
    before = ranges.price_ranges(found.filter(~F.col("late")), days).filter(ranges.above(percent))
    before = before.select(*BAR_KEY, F.struct("min_low", "max_high").alias("__before"))
    changed = now.join(before, BAR_KEY, "left").filter(~F.struct("min_low", "max_high").eqNullSafe(F.col("__before")))
    return attach_titles(changed, titles).select(*ANOMALY_COLUMNS)
