"""What the price did around a range alert, which itself hides the direction of the move.

Windows begin and end at midnight, so the last close of each day is enough,
however many quotes a symbol has a day.  Those closes and the moments asked
for are put in one order per symbol, and each moment takes the close before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import BAR_DAYS, DAY_MS
from .lookup import bounded_broadcast

MOMENTS = ["close_before", "close_at", "close_later"]


def daily_closes(quotes: DataFrame) -> DataFrame:
    """``stock_id, day, close``: the close of each symbol's latest quote of a day since 1970."""
    day = F.floor(F.unix_millis("date") / F.lit(DAY_MS))
    last = F.max_by(F.struct("close"), F.struct("date", "seq"))
    return quotes.groupBy("stock_id", day.alias("day")).agg(last.alias("close"))


def alert_outcomes(alerts: DataFrame, quotes: DataFrame, later_days: int = BAR_DAYS) -> DataFrame:
    """``alerts`` with the last close before the window, before its end, and ``later_days`` days after that.

    A close is null if the symbol has no quote before that moment.
    """
    start, end = (F.col(c) / DAY_MS for c in ("window_start", "window_end"))
    moments = F.array(*[
        F.struct(F.lit(name).alias("moment"), day.cast("bigint").alias("day")) for name, day in zip(MOMENTS, (start, end, end + later_days))
    ])
    asked = alerts.select("stock_id", "window_start", F.inline(moments))
    closes = daily_closes(quotes).join(bounded_broadcast(alerts.select("stock_id").distinct()), "stock_id", "left_semi")
    # A moment comes before the closes of the day that begins with it.
    order = Window.partitionBy("stock_id").orderBy("day", F.col("moment").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    both = asked.unionByName(closes, allowMissingColumns=True)
    known = both.withColumn("close", F.last("close", ignorenulls=True).over(order)["close"]).filter("moment IS NOT NULL")
    found = known.groupBy("stock_id", "window_start").agg(*[F.max(F.when(F.col("moment") == m, F.col("close"))).alias(m) for m in MOMENTS])
    columns = ["window_start", "window_end", "stock_id", "title", "fluctuation"]
    return alerts.select(*columns).join(found, ["stock_id", "window_start"]).select(*columns, *MOMENTS)
