"""Streams around range alerts: alerts at the quote that causes them, and a table of published alerts."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import alert_text
from ..functions.windows import window_end_ms, window_start_ms
from ..operators.alerts import LATEST_ALERT, merge_alerts, range_alerts
from ..operators.early import RANGE_SO_FAR, first_alerts, merge_ranges, touched_ranges
from ..operators.lateness import with_lateness
from ..schemas import ANOMALY_COLUMNS, DAY_MS, DEFAULT_PERCENT, RANGE_DAYS
from ..sources.merged import MergedTable
from ..sources.tables import table
from ..sources.topic import FileTopic
from .jobs import DEFAULT_STEPS, QUOTE_WITH_SEQ, Run, shared_titles, staged_quotes
from .pipeline import NO_DATE, first_step, kept_number
from .replay import release, stage_by_order

EARLY_ALERT = T.StructType(
    [
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("stock_id", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("min_low", T.DoubleType()),
        T.StructField("max_high", T.DoubleType()),
        T.StructField("fluctuation", T.DoubleType()),
    ]
)
TIMED_MESSAGE = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_value", T.StringType()),
        T.StructField("msg_time", T.TimestampType()),
    ]
)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, worked out once for several uses and kept on the executors' disks until the last."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


def early_alert_writer(
    topic: FileTopic, side: DataFrame, checkpoint: str, days: int = RANGE_DAYS, percent: float = DEFAULT_PERCENT, fold_every: int = 100
) -> Callable[[DataFrame, int], None]:
    """Publish an alert in the micro-batch with the quote that lifts its range above ``percent``.

    ``side`` is the shared title lookup.  The ranges of windows that are still
    open and the greatest date of all batches are kept in the query's
    ``checkpoint`` folder, batch by batch, so a repeated batch publishes the same.
    A quote is late, and doesn't count, if one delivered before it is dated a day
    or more after the end of its window; this doesn't depend on how the quotes
    are dealt out to batches, as long as they come in order of ``seq``.
    """
    spark, dates = topic.spark, f"{checkpoint}/greatest-dates"
    state = MergedTable(spark, f"{checkpoint}/ranges", RANGE_SO_FAR, merge_ranges, fold_every)
    first = first_step(topic, checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = kept_number(spark, f"{dates}/{batch_id}", lambda: NO_DATE)
        still_open = window_end_ms("window_start", days) * 1000 > F.lit(seen - DAY_MS * 1000)
        in_time = with_lateness(batch.select("seq", "date", "stock_id", "low", "high"), {"late": days}).filter("NOT late")
        in_time = in_time.withColumn("window_start", window_start_ms("date", days)).filter(still_open)
        with kept(in_time) as quotes, kept(touched_ranges(quotes, state.read(batch_id).filter(still_open))) as touched:
            alerts = first_alerts(quotes, touched, days, percent).join(side, "stock_id", "left")
            texts = alerts.select(*EARLY_ALERT.names, F.lit(None).cast("string").alias("msg_key"), alert_text().alias("msg_value"))
            topic.publish(texts, step=first + batch_id)

            published = spark.read.schema(EARLY_ALERT).parquet(topic.step_path(first + batch_id))
            own = touched.select("window_start", "stock_id", F.col("low").alias("min_low"), F.col("high").alias("max_high"), F.lit(False).alias("alerted"))
            state.put(batch_id, merge_ranges(own.unionByName(published.select(*own.columns[:-1], F.lit(True).alias("alerted")))), keep=still_open)
            # Late quotes are older than others, so the greatest date is among these.
            kept_number(spark, f"{dates}/{batch_id + 1}", lambda: max(seen, touched.agg(F.max(F.unix_micros("latest"))).first()[0] or seen))

    return write


def early_alerts(spark: SparkSession, folder: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """7-day range alerts published with the very quote that causes them, before the window has closed."""
    run = Run(spark, "early-alerts")
    stage, quotes = staged_quotes(spark, folder, run, steps)
    topic = FileTopic(spark, run.path("alert-topic"), writer="early")
    checkpoint = run.checkpoint("early")
    write = early_alert_writer(topic, shared_titles(spark, folder, run), checkpoint)
    sink = quotes.read_stream(QUOTE_WITH_SEQ).writeStream.queryName("early-alerts").foreachBatch(write)
    _replay(spark, stage, quotes, sink.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start())
    return topic.read(EARLY_ALERT).select(*EARLY_ALERT.names)


def _replay(spark: SparkSession, stage: str, topic: FileTopic, query: StreamingQuery) -> None:
    """Release the staged steps, each once ``query`` has read the one before, and stop it."""
    try:
        release(spark, stage, topic, pause=0.0, on_step=lambda _: query.processAllAvailable())
        query.processAllAvailable()
    finally:
        query.stop()


def follow_alerts(messages: DataFrame, alerts: MergedTable, checkpoint: str) -> StreamingQuery:
    """Start the query that keeps ``alerts`` up to date with a stream of alert-topic messages."""

    def write(batch: DataFrame, batch_id: int) -> None:
        alerts.put(batch_id, merge_alerts(range_alerts(batch)))

    sink = messages.writeStream.queryName("alert-table").foreachBatch(write)
    return sink.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()


def alert_table(spark: SparkSession, folder: str, steps: int = DEFAULT_STEPS) -> DataFrame:
    """The alert topic's range alerts by window and symbol, each as last published."""
    run = Run(spark, "alert-table")
    messages = table(spark, folder, "alert_messages").select(*TIMED_MESSAGE.names)
    stage, topic = run.path("stage"), FileTopic(spark, run.path("alert-topic"))
    stage_by_order(spark, messages, stage, "msg_offset", steps)
    alerts = MergedTable(spark, run.path("alerts"), LATEST_ALERT, merge_alerts)
    _replay(spark, stage, topic, follow_alerts(topic.read_stream(TIMED_MESSAGE), alerts, run.checkpoint("alerts")))
    last = F.col("latest")
    return alerts.read().select(
        *ANOMALY_COLUMNS[:3], *[last[c].alias(c) for c in ANOMALY_COLUMNS[3:]], last["msg_time"].alias("published"), "messages"
    )
