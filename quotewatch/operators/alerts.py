"""Reading the alert topic: alert and quote texts typed back into rows.

Alert texts are ``Result(start,end,symbol,title,min,max,fluctuation)``.
A title may itself hold commas, so the title is everything between the
symbol and the last three numbers.  Quote texts are
``StockPrice(<date>,open,high,low,close,adjusted,volume,symbol)`` with the
date written as ``Thu Jan 09 00:00:00 UTC 2020``.  ``null`` prints mark
missing values and read back as NULL (so a title spelled ``null`` cannot be
told from a missing one).  Texts of the other kind, or malformed ones, are
left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_PATTERN = r"^Result\((-?[0-9]+),(-?[0-9]+),([^,]*),(.*),([^,]*),([^,]*),([^,]*)\)$"
QUOTE_PATTERN = (
    r"^StockPrice\([A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) (-?[0-9]+),"
    r"([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)\)$"
)


def _group(text: Column, pattern: str, i: int) -> Column:
    return F.regexp_extract(text, pattern, i)


def _nullable(c: Column) -> Column:
    return F.when(c != "null", c)


def alert_results(messages: DataFrame, keep: list[str], value: str = "msg_value") -> DataFrame:
    """Typed rows of the ``Result(...)`` texts."""
    v = F.col(value)
    def g(i: int) -> Column:
        return _group(v, RESULT_PATTERN, i)

    typed = messages.filter(v.rlike(RESULT_PATTERN)).select(
        *keep,
        g(1).try_cast("bigint").alias("window_start"),
        g(2).try_cast("bigint").alias("window_end"),
        g(3).alias("stock_id"),
        _nullable(g(4)).alias("title"),
        _nullable(g(5)).try_cast("double").alias("min_low"),
        _nullable(g(6)).try_cast("double").alias("max_high"),
        _nullable(g(7)).try_cast("double").alias("fluctuation"),
    )
    # A bound that doesn't fit is a malformed text.
    return typed.filter("window_start IS NOT NULL AND window_end IS NOT NULL")


def tapped_quotes(messages: DataFrame, keep: list[str], value: str = "msg_value") -> DataFrame:
    """Typed rows of the ``StockPrice(...)`` texts."""
    v = F.col(value)

    def g(i: int) -> Column:
        return _group(v, QUOTE_PATTERN, i)

    # The zone written in the text (UTC for the tap) is part of the parse.
    when = F.try_to_timestamp(F.concat_ws(" ", g(5), g(1), g(2), g(3), g(4)), F.lit("yyyy MMM dd HH:mm:ss VV"))
    prices = ["open", "high", "low", "close", "adjusted_close"]
    return messages.filter(v.rlike(QUOTE_PATTERN)).select(
        *keep,
        when.alias("date"),
        *[_nullable(g(6 + i)).try_cast("double").alias(p) for i, p in enumerate(prices)],
        _nullable(g(11)).try_cast("bigint").alias("volume"),
        g(12).alias("stock_id"),
    )


#: An alert as last published: values and place of its latest message, and how many messages it has had.
_LATEST = T.StructType(
    [
        T.StructField("msg_time", T.TimestampType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("fluctuation", T.DoubleType()),
    ]
)
LATEST_ALERT = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("latest", _LATEST),
        T.StructField("messages", T.LongType()),
    ]
)
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def range_alerts(messages: DataFrame) -> DataFrame:
    """A row of ``LATEST_ALERT`` for each message that is a whole range alert.

    Texts with a bound that isn't a 64-bit integer or a measure that isn't a
    finite number are left out.
    """
    text = F.col("msg_value")
    inner = F.split(F.substring(text, 8, F.length(text) - 8), ",", -1)
    whole = messages.filter(text.startswith("Result(") & text.endswith(")")).withColumn("p", inner).filter(F.size("p") >= 7)
    p, size = F.col("p"), F.size("p")

    def bound(i: int) -> Column:
        return F.when(p[i].rlike(r"\A-?[0-9]+\z"), p[i].try_cast("bigint"))

    def measure(from_end: int) -> Column:
        value = F.element_at(p, -from_end)
        number = F.when(value.rlike(_DECIMAL), value.try_cast("double"))
        return F.when(F.abs(number) < float("inf"), number)

    typed = whole.select(
        bound(0).alias("window_start"), bound(1).alias("window_end"), p[2].alias("stock_id"),
        "msg_time", "msg_partition", "msg_offset",
        _nullable(F.array_join(F.slice(p, F.lit(4), size - 6), ",")).alias("title"),
        measure(3).alias("min_low"), measure(2).alias("max_high"), measure(1).alias("fluctuation"),
    )
    typed = typed.dropna(subset=["window_start", "window_end", "min_low", "max_high", "fluctuation"])
    latest = F.struct(*_LATEST.names).alias("latest")
    return typed.select("window_start", "window_end", "stock_id", latest, F.lit(1).cast("bigint").alias("messages"))


def merge_alerts(rows: DataFrame) -> DataFrame:
    """One row per window and symbol: the latest message's values and the number of messages."""
    # Messages differ in time, partition or offset, so the values behind them never decide.
    return rows.groupBy("window_start", "window_end", "stock_id").agg(F.max("latest").alias("latest"), F.sum("messages").alias("messages"))
