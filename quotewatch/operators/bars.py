"""Per-symbol 30-day bars.

Standard bars: mean close, least low, greatest high and total volume (64
bit) per exact ``stock_id`` and epoch-aligned window.  All four are
decomposable, so Spark aggregates partially before the shuffle and a hot
symbol costs one partial row per task and window.

Literal bars reproduce 32-bit as-written arithmetic: a halving running close
folded in arrival order (see :mod:`quotewatch.operators.halving`), extremes
seeded with 0, and volumes summed with 32-bit wraparound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..functions.windows import window_start_ms
from ..schemas import BAR_DAYS, BAR_KEY, MEASURES
from . import halving
from .lookup import bounded_broadcast


def counted_bars(quotes: DataFrame, copies: str, days: int = BAR_DAYS) -> DataFrame:
    """The bars of ``period_bars`` if each quote stood there as often as its column ``copies`` says."""
    n = F.col(copies)
    return quotes.groupBy(window_start_ms("date", days).alias("window_start"), "stock_id").agg(
        (F.sum(F.col("close") * n) / F.sum(n)).alias("close"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum(F.col("volume") * n).cast("bigint").alias("volume"),
    )


def period_bars(quotes: DataFrame, days: int = BAR_DAYS) -> DataFrame:
    """``window_start, stock_id, close, low, high, volume`` per symbol and window."""
    return (
        quotes.select(
            window_start_ms("date", days).alias("window_start"),
            "stock_id",
            "close",
            "low",
            "high",
            "volume",
        )
        .groupBy("window_start", "stock_id")
        .agg(
            F.avg("close").alias("close"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
            F.sum("volume").cast("bigint").alias("volume"),
        )
    )


def period_bars_literal(
    quotes: DataFrame,
    order: list[str],
    days: int = BAR_DAYS,
    typed32: bool = False,
    copies_share_order: bool = True,
    stored: DataFrame | None = None,
) -> DataFrame:
    """As-written bars: ``close, low, high`` FLOAT and ``volume`` INT.

    ``order`` names the arrival-order columns (``seq`` for delivered
    quotes, ``file, line_no`` for part files).  With ``typed32`` the prices
    are already 32-bit floats and volume a saturated int; otherwise they are
    rounded here.  ``copies_share_order`` says rows with equal order values
    are identical re-deliveries.  With ``stored``, the bars so far (bar columns),
    the quotes go on from them, and the bars that they change are returned.
    """
    if typed32:
        close, low, high, vol = F.col("close"), F.col("low"), F.col("high"), F.col("volume")
    else:
        close, low, high = N.float32("close"), N.float32("low"), N.float32("high")
        vol = N.literal_volume("volume")
    rows = quotes.select(
        window_start_ms("date", days).alias("window_start"),
        "stock_id",
        *order,
        close.alias("close"),
        low.alias("low"),
        high.alias("high"),
        vol.alias("volume"),
    )
    if stored is None:
        return halving.fold_bars(rows, BAR_KEY, order, copies_share_order)
    touched = bounded_broadcast(rows.select(*BAR_KEY).distinct())
    stored = stored.join(touched, BAR_KEY, "left_semi").select(*BAR_KEY, *[F.col(m).cast("float").alias(m) for m in MEASURES[:-1]], "volume")
    fresh = halving.fold_bars(rows, BAR_KEY, order, copies_share_order, stored)
    both = fresh.alias("f").join(stored.alias("s"), BAR_KEY, "left")
    total = F.col("f.volume").cast("bigint") + F.coalesce("s.volume", F.lit(0))
    return both.select(
        *BAR_KEY, "f.close", F.least("f.low", "s.low").alias("low"), F.greatest("f.high", "s.high").alias("high"),
        N.wrapped_int(F.pmod(total, F.lit(65536)), F.shiftright(total, 16)).alias("volume"),
    )
