"""7-day price ranges and the anomaly rule.

A range is the least low and greatest high of one symbol in one
epoch-aligned window, with ``fluctuation = (max_high - min_low) / max_high``:
the move as a share of the maximum, blind to direction.  An anomaly is a
range whose fluctuation is strictly above ``percent / 100``.

Standard mode uses doubles; a zero maximum gives a NULL fluctuation, which
is never flagged.  The literal mode seeds both extremes with 0 and divides
in 32-bit floats, so positive prices always give 1.0, both-zero gives NaN
(never flagged) and a zero maximum over a negative low gives +Infinity
(always flagged); its threshold is ``percent / 100`` rounded to a float.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import numbers as N
from ..functions.windows import window_end_ms, window_start_ms
from ..schemas import ANOMALY_COLUMNS, DEFAULT_PERCENT, RANGE_COLUMNS, RANGE_DAYS
from .lookup import attach_titles


def fluctuation(min_low: Column, max_high: Column) -> Column:
    return F.when(max_high != 0, (max_high - min_low) / max_high)


def price_ranges(quotes: DataFrame, days: int = RANGE_DAYS) -> DataFrame:
    """``window_start, window_end, stock_id, min_low, max_high, fluctuation``."""
    agg = (
        quotes.select(window_start_ms("date", days).alias("window_start"), "stock_id", "low", "high")
        .groupBy("window_start", "stock_id")
        .agg(F.min("low").alias("min_low"), F.max("high").alias("max_high"))
    )
    return agg.select(
        "window_start",
        window_end_ms("window_start", days).alias("window_end"),
        "stock_id",
        "min_low",
        "max_high",
        fluctuation(F.col("min_low"), F.col("max_high")).alias("fluctuation"),
    )


def literal_fluctuation(min_low: Column, max_high: Column) -> Column:
    diff = (max_high - min_low).cast("float")
    return (
        F.when(max_high != 0, (diff / max_high).cast("float"))
        .when(min_low < 0, F.lit(float("inf")).cast("float"))
        .otherwise(F.lit(float("nan")).cast("float"))
    )


def price_ranges_literal(quotes: DataFrame, days: int = RANGE_DAYS, typed32: bool = False) -> DataFrame:
    """Ranges with zero-seeded extremes and a 32-bit float ratio (FLOAT columns)."""
    low = F.col("low") if typed32 else N.float32("low")
    high = F.col("high") if typed32 else N.float32("high")
    zero = F.lit(0.0).cast("float")
    agg = (
        quotes.select(window_start_ms("date", days).alias("window_start"), "stock_id", low.alias("low"), high.alias("high"))
        .groupBy("window_start", "stock_id")
        .agg(F.min("low").alias("min_low"), F.max("high").alias("max_high"))
        .select(
            "window_start",
            "stock_id",
            F.least(F.col("min_low"), zero).alias("min_low"),
            F.greatest(F.col("max_high"), zero).alias("max_high"),
        )
    )
    return agg.select(
        "window_start",
        window_end_ms("window_start", days).alias("window_end"),
        "stock_id",
        "min_low",
        "max_high",
        literal_fluctuation(F.col("min_low"), F.col("max_high")).alias("fluctuation"),
    )


def threshold(percent: float) -> float:
    """``percent / 100`` as a double (``12.5`` -> ``0.125``)."""
    return float(percent) / 100.0


def above(percent: float) -> Column:
    """Standard rule: fluctuation strictly above the threshold; NULL is never."""
    return F.coalesce(F.col("fluctuation") > F.lit(threshold(percent)), F.lit(False))


def above_literal(percent: float) -> Column:
    """Literal rule in 32-bit floats; NaN is never above, +Infinity always."""
    limit = F.lit(threshold(percent)).cast("float")
    f = F.col("fluctuation")
    return F.coalesce(~F.isnan(f) & (f > limit), F.lit(False))


def anomalies(ranges: DataFrame, titles: DataFrame, percent: float = DEFAULT_PERCENT, literal: bool = False) -> DataFrame:
    """Flagged ranges with their company name (NULL when unknown).

    The threshold filter runs before the title lookup, so only flagged rows
    are joined.
    """
    rule = above_literal(percent) if literal else above(percent)
    return attach_titles(ranges.filter(rule), titles).select(*ANOMALY_COLUMNS)


def threshold_sweep(ranges: DataFrame, percents: Sequence[int]) -> DataFrame:
    """``percent, windows, flagged`` for each threshold, from one pass."""
    aggs = [F.count(F.lit(1)).alias("windows")]
    aggs += [F.count_if(above(p)).alias(f"p{p}") for p in percents]
    wide = ranges.agg(*aggs)
    rows = F.explode(
        F.array(*[F.struct(F.lit(int(p)).alias("percent"), F.col(f"p{p}").alias("flagged")) for p in percents])
    )
    return wide.select("windows", rows.alias("r")).select(
        F.col("r.percent").alias("percent"), F.col("windows").cast("bigint"), F.col("r.flagged").cast("bigint").alias("flagged")
    )


def window_sweep(quotes: DataFrame, days_list: Sequence[int], percent: float = DEFAULT_PERCENT) -> DataFrame:
    """``days, windows, flagged`` for several window lengths in one scan.

    Each quote is tagged with its window in every length, then one grouped
    aggregate (partial before the shuffle) computes all ranges at once.
    """
    tags = F.explode(
        F.array(*[F.struct(F.lit(int(d)).alias("days"), window_start_ms("date", d).alias("ws")) for d in days_list])
    )
    per_window = (
        quotes.select("stock_id", "low", "high", tags.alias("t"))
        .groupBy(F.col("t.days").alias("days"), F.col("t.ws").alias("window_start"), "stock_id")
        .agg(F.min("low").alias("min_low"), F.max("high").alias("max_high"))
        .withColumn("fluctuation", fluctuation(F.col("min_low"), F.col("max_high")))
    )
    return per_window.groupBy("days").agg(
        F.count(F.lit(1)).alias("windows"), F.count_if(above(percent)).cast("bigint").alias("flagged")
    ).select(F.col("days").cast("int"), "windows", "flagged")


def counts_per_symbol(ranges: DataFrame, percent: float = DEFAULT_PERCENT) -> DataFrame:
    """Per symbol: windows seen, windows flagged, largest range, first flagged window."""
    flagged = above(percent)
    return ranges.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("windows"),
        F.count_if(flagged).cast("bigint").alias("flagged"),
        F.max("fluctuation").alias("max_fluctuation"),
        F.min(F.when(flagged, F.col("window_start"))).alias("first_flagged_start"),
    )


__all__ = [
    "RANGE_COLUMNS",
    "anomalies",
    "counts_per_symbol",
    "price_ranges",
    "price_ranges_literal",
    "threshold_sweep",
    "window_sweep",
]
