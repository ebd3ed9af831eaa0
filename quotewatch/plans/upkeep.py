"""Batch jobs that mend and tidy what the stream application leaves behind.

Each takes a Spark session and the folder of the input tables, like the jobs
of :mod:`quotewatch.plans.jobs`, and optionally the places of the bar table
and the alert topic.  All of them can run again without changing anything more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import session
from ..functions.text import alert_text
from ..operators import outcomes, ranges, repair, validate
from ..operators.bars import counted_bars
from ..operators.lookup import attach_titles
from ..operators.resend import unsent_lines
from ..schemas import ANOMALY_COLUMNS, BAR_COLUMNS
from ..sources.store import BarStore
from ..sources.tables import table
from ..sources.topic import MESSAGE, FileTopic
from .jobs import quotes, titles


def publish_new(topic: FileTopic, alerts: DataFrame) -> None:
    """Publish the texts of ``alerts`` that the topic doesn't hold yet."""
    messages = alerts.select(*ANOMALY_COLUMNS, F.lit(None).cast("string").alias("msg_key"), alert_text().alias("msg_value"))
    if topic.last_steps():
        messages = messages.join(topic.read(MESSAGE).select("msg_value").distinct(), "msg_value", "left_anti")
    topic.publish(messages)


def repair_late_quotes(spark: SparkSession, folder: str, store_path: str | None = None, topic_path: str | None = None) -> DataFrame:
    """Redo the bars and alerts that late quotes belong to, after a stream has left those quotes out.

    The bars are upserted into the bar table and the alert texts published to
    the alert topic, unless it holds them.  Returns both: ``kind`` is ``bar``
    or ``alert``, and an alert has only its window, symbol and ``text``.
    """
    q, names = quotes(spark, folder), titles(spark, folder)
    store = BarStore(spark, store_path or session.run_folder(spark, "bar-store"))
    version = store.upsert(repair.late_bars(q, names))
    bars = spark.read.parquet(f"{store.path}/version={version}")

    found = session.run_folder(spark, "late-alerts")
    repair.late_alerts(q, names).write.parquet(found)
    alerts = spark.read.parquet(found)
    publish_new(FileTopic(spark, topic_path or session.run_folder(spark, "alert-topic"), writer="repair"), alerts)

    columns = ["kind", *BAR_COLUMNS, "text"]
    texts = alerts.select(F.lit("alert").alias("kind"), "window_start", "stock_id", alert_text().alias("text"))
    both = bars.withColumn("kind", F.lit("bar")).unionByName(texts, allowMissingColumns=True)
    return both.select(*columns)


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The price before each range alert, at its end and 30 days later."""
    q = quotes(spark, folder)
    found = session.run_folder(spark, "alerts")
    ranges.anomalies(ranges.price_ranges(q), titles(spark, folder)).write.parquet(found)
    return outcomes.alert_outcomes(spark.read.parquet(found), q)


def refresh_bar_titles(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """The bar table with the company names of the symbol file, which upserts never change."""
    store = BarStore(spark, store_path or session.run_folder(spark, "bar-store"))
    if not store.live_versions():
        store.upsert(table(spark, folder, "bar_store"))
    store.refresh_titles(titles(spark, folder))
    return store.read()


def bar_store_compaction(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """The bar table after its upserts, version by version, have been folded into one."""
    store = BarStore(spark, store_path or session.run_folder(spark, "bar-store"))
    if not store.live_versions():
        store.load(table(spark, folder, "bar_versions"))
    store.compact()
    return store.read()


def rebuild_bars(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """The bar table built anew from the part files and the quote topic together.

    A replay copies lines to the topic unchanged, so a text found in both is one
    quote.  Each text counts as often as the source with more copies holds it.
    """
    lines = validate.data_lines(table(spark, folder, "quote_lines")).select("line", F.lit(1).alias("in_files"), F.lit(0).alias("in_topic"))
    messages = table(spark, folder, "quote_messages").select(F.col("msg_value").alias("line"), F.lit(0).alias("in_files"), F.lit(1).alias("in_topic"))
    texts = lines.unionByName(messages).groupBy("line").agg(F.greatest(F.sum("in_files"), F.sum("in_topic")).alias("copies"))
    counted = validate.accepted(validate.check_lines(texts), ["copies"])
    store = BarStore(spark, store_path or session.run_folder(spark, "bar-store"))
    store.replace(attach_titles(counted_bars(counted, "copies"), titles(spark, folder)))
    return store.read()


def resume_replay(spark: SparkSession, folder: str, topic_path: str | None = None, pause: float = 0.0) -> DataFrame:
    """Publish the lines of the part files that the quote topic doesn't hold yet, one file per step.

    A new topic first gets the messages of ``quote_messages``.  Returns the
    messages sent now.
    """
    from ..streaming.replay import publish_files

    topic = FileTopic(spark, topic_path or session.run_folder(spark, "quote-topic"))
    if not topic.last_steps():
        topic.publish(table(spark, folder, "quote_messages").select(*MESSAGE.names))
    first = topic.next_step()
    publish_files(spark, unsent_lines(table(spark, folder, "quote_lines"), topic.read(MESSAGE)), topic, pause)
    sent = T.StructType.fromDDL("file STRING, line_no BIGINT, msg_key STRING, msg_value STRING")
    return topic.read(sent).filter((F.col("writer") == topic.writer) & (F.col("step") >= first)).select(*sent.names)
