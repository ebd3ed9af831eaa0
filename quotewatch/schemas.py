"""Column layouts of the records the jobs read and write."""

from pyspark.sql import types as T

QUOTE_FIELDS = ["date", "open", "high", "low", "close", "adjusted_close", "volume", "stock_id"]
PRICE_FIELDS = ["open", "high", "low", "close", "adjusted_close"]

QUOTE = T.StructType(
    [
        T.StructField("date", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adjusted_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("stock_id", T.StringType()),
    ]
)

BAR = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]
)

BAR_COLUMNS = [f.name for f in BAR.fields]
BAR_KEY = ["window_start", "stock_id"]
MEASURES = ["close", "low", "high", "volume"]

RANGE_COLUMNS = ["window_start", "window_end", "stock_id", "min_low", "max_high", "fluctuation"]
ANOMALY_COLUMNS = ["window_start", "window_end", "stock_id", "title", "min_low", "max_high", "fluctuation"]

# Day lengths and defaults of the stream job.
DAY_MS = 86_400_000
BAR_DAYS = 30
RANGE_DAYS = 7
DEFAULT_PERCENT = 40
