"""Which delivered quotes arrive too late for their window.

A stream with a one-day allowance closes a window once the greatest event
time seen so far, minus one day, reaches the window's end.  So a quote is late
exactly when a quote with a smaller ``seq`` is dated a day or more after the
end of its window.

One aggregate finds the smallest ``seq`` per day.  From it comes, per window
end, the delivery position that closes the window: a table with a row per
window, whatever the number of quotes, which each quote looks up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.windows import window_end_ms, window_start_ms
from ..schemas import DAY_MS


def closing_positions(quotes: DataFrame, days: int) -> DataFrame:
    """``window_end, closed_by``: the smallest ``seq`` dated a day or more after each window's end.

    It has one row per window of ``days`` days that holds quotes or is closed by one.
    """
    day = F.floor(F.unix_millis("date") / F.lit(DAY_MS))
    per_day = quotes.filter(F.col("date").isNotNull()).groupBy(day.alias("day")).agg(F.min("seq").alias("first"))
    own = (F.floor(F.col("day") / days) + 1) * days
    closed = F.floor((F.col("day") - 1) / days) * days
    ends = per_day.select(F.explode(F.array(F.struct(own.alias("end"), F.lit(None).cast("bigint").alias("first")), F.struct(closed.alias("end"), F.col("first")))).alias("e"))
    per_end = ends.groupBy("e.end").agg(F.min("e.first").alias("first"))
    # A few thousand rows a century, so one task can order them.
    later = Window.orderBy(F.desc("end")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_end.select((F.col("end") * DAY_MS).alias("window_end"), F.min("first").over(later).alias("closed_by"))


def with_lateness(quotes: DataFrame, days: dict[str, int]) -> DataFrame:
    """``quotes`` with a boolean column for each name in ``days``: late for a window of that many days."""
    flagged = quotes
    for name, length in days.items():
        end = window_end_ms(window_start_ms("date", length), length)
        closing = closing_positions(quotes, length).select(F.col("window_end").alias(f"{name}_end"), F.col("closed_by").alias(f"{name}_by"))
        flagged = flagged.join(F.broadcast(closing), end == F.col(f"{name}_end"), "left")
        flagged = flagged.withColumn(name, F.coalesce(F.col(f"{name}_by") < F.col("seq"), F.lit(False)))
    return flagged.select(*quotes.columns, *days)


def late_quotes(quotes: DataFrame, bar_days: int, range_days: int) -> DataFrame:
    """``seq, stock_id, date, late_bar, late_range`` for quotes late for either window."""
    flagged = with_lateness(quotes.select("seq", "stock_id", "date"), {"late_bar": bar_days, "late_range": range_days})
    return flagged.filter(F.col("late_bar") | F.col("late_range")).dropDuplicates(["seq"])
