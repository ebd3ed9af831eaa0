"""Audits of the inputs: feed quality, symbol coverage and volume totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lines import REASONS
from .lookup import without_titles


def validation_summary(checked_lines: DataFrame) -> DataFrame:
    """Per part file: lines, data lines, accepted and rejects by reason.

    ``checked_lines`` holds every line (header included) with ``reason`` set
    by validation for data lines.  One grouped aggregate, partial before the
    shuffle.
    """
    data = F.col("line_no") > 0
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(data).cast("bigint").alias("data_lines"),
        F.count_if(data & F.col("reason").isNull()).cast("bigint").alias("accepted"),
    ]
    aggs += [F.count_if(data & (F.col("reason") == r)).cast("bigint").alias(r) for r in REASONS]
    return checked_lines.groupBy("file").agg(*aggs)


def symbol_activity(quotes: DataFrame) -> DataFrame:
    """Per exact symbol: row count, total volume, first and last date."""
    return quotes.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def untitled_symbols(quotes: DataFrame, titles: DataFrame) -> DataFrame:
    """Quoted symbols with no entry in the title lookup, with their activity."""
    activity = symbol_activity(quotes).select("stock_id", "quotes", "first_date", "last_date")
    return without_titles(activity, titles)
