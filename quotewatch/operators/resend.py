"""Lines that a broken replay has not sent.

Where a text stands on several lines and only some of its copies were sent,
the first lines in replay order count as sent.  Only such texts need an order.
It comes from range-partitioned rows, so a text that fills much of the feed is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session
from .ordering import with_position
from .validate import data_lines


def unsent_lines(quote_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """``file, line_no, msg_key, msg_value`` of the data lines of which ``messages`` hold too few copies."""
    spark = quote_lines.sparkSession
    due = data_lines(quote_lines).select("file", "line_no", F.col("line").alias("msg_value"))
    both = due.select("msg_value", F.lit(1).alias("due"), F.lit(0).alias("sent")).unionByName(
        messages.select("msg_value", F.lit(0).alias("due"), F.lit(1).alias("sent"))
    )
    counts = both.groupBy("msg_value").agg(F.sum("due").alias("due"), F.sum("sent").alias("sent"))
    # Written, so that the join below can split a text with very many lines.
    short = session.run_folder(spark, "texts-to-send")
    counts.filter("due > sent").select("msg_value", "sent").write.parquet(short)
    lines = due.join(spark.read.parquet(short), "msg_value")

    placed = with_position(lines.filter("sent > 0"), ["msg_value", "file", "line_no"])
    starts = placed.groupBy("msg_value").agg(F.min("pos").alias("start"))
    rest = placed.join(starts, "msg_value").filter(F.col("pos") - F.col("start") >= F.col("sent"))
    found = lines.filter("sent = 0").select(*due.columns).unionByName(rest.select(*due.columns))
    return found.select("file", "line_no", F.substring_index("msg_value", ",", 1).alias("msg_key"), "msg_value")
