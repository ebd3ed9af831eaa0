"""The quote that first lifts a price range above the threshold.

A range can rise above the threshold and fall back, as when a greater high
follows a negative low, so every quote of a window counts, in order of
delivery.  Few windows ever get that far.  The others are ruled out by one
aggregate, and only the quotes of the few are put in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.windows import window_end_ms
from ..schemas import BAR_KEY, DEFAULT_PERCENT, RANGE_DAYS
from . import ranges
from .lookup import bounded_broadcast

#: Windows that may have an alert are looked up by a broadcast if they are this few.
MAX_BROADCAST = 100_000
#: Ranges so far, and whether they have had their alert.
RANGE_SO_FAR = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("alerted", T.BooleanType()),
    ]
)


def merge_ranges(rows: DataFrame) -> DataFrame:
    """One range per window and symbol from the ranges of parts of its quotes."""
    return rows.groupBy(*BAR_KEY).agg(
        F.min("min_low").alias("min_low"), F.max("max_high").alias("max_high"), F.bool_or("alerted").alias("alerted")
    )


def _may_alert(percent: float) -> Column:
    """False for ranges that can't have been above the threshold after any of their quotes.

    Without negative prices a range only grows, so its last state decides.  The
    margin covers rounding.
    """
    low, high = F.least("low", "min_low"), F.greatest("high", "max_high")
    grown = ranges.fluctuation(low, high) > ranges.threshold(percent) - 1e-9
    return F.coalesce(grown, F.lit(False)) | (F.least(low, F.col("least_high")) < 0)


def touched_ranges(quotes: DataFrame, before: DataFrame) -> DataFrame:
    """Per window and symbol of ``quotes``: their ``low``, ``high``, ``least_high`` and ``latest`` date, and the range ``before`` them.

    ``quotes`` have ``window_start``, ``stock_id``, ``date``, ``low`` and ``high``.
    ``before`` holds the ranges of earlier quotes (``RANGE_SO_FAR``).
    """
    own = quotes.groupBy(*BAR_KEY).agg(
        F.min("low").alias("low"), F.max("high").alias("high"), F.min("high").alias("least_high"), F.max("date").alias("latest")
    )
    return own.join(before, BAR_KEY, "left")


def first_alerts(quotes: DataFrame, touched: DataFrame, days: int = RANGE_DAYS, percent: float = DEFAULT_PERCENT) -> DataFrame:
    """Per window and symbol, the first quote after which the range is above ``percent``, with the range then.

    ``quotes`` have ``seq`` too; rows equal in ``seq`` are copies.  ``touched``
    are their ``touched_ranges``; those that have had their alert get no other.
    """
    known = touched.filter(~F.coalesce("alerted", F.lit(False)) & _may_alert(percent))
    few = bounded_broadcast(known.select(*BAR_KEY, "min_low", "max_high"), MAX_BROADCAST)
    so_far = Window.partitionBy(*BAR_KEY).orderBy("seq")
    running = quotes.join(few, BAR_KEY).select(
        *BAR_KEY, "seq", "date",
        F.least(F.min("low").over(so_far), "min_low").alias("min_low"),
        F.greatest(F.max("high").over(so_far), "max_high").alias("max_high"),
    )
    above = running.withColumn("fluctuation", ranges.fluctuation(F.col("min_low"), F.col("max_high"))).filter(ranges.above(percent))
    values = F.struct("seq", "date", "min_low", "max_high", "fluctuation")
    first = above.groupBy(*BAR_KEY).agg(F.min_by(values, "seq").alias("first"))
    return first.select("window_start", window_end_ms("window_start", days).alias("window_end"), "stock_id", "first.*")
