"""Batch jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(``quotes``, ``quote_lines``, ``quote_messages``, ``symbol_lines``,
``bar_store``, ``alert_messages`` as ``<name>.parquet``) and returns a
DataFrame.  Jobs that the stream application also performs as side effects
(publishing alert text, upserting the keyed bar table, setting rejects
aside) take optional destinations; when none is given those steps write
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions.text import alert_text, quote_text
from ..operators import audit, bars, ranges, report, symbols, validate
from ..operators.lookup import attach_titles
from ..operators.ordering import with_position
from ..schemas import ANOMALY_COLUMNS, BAR_COLUMNS, BAR_DAYS, DEFAULT_PERCENT, RANGE_DAYS
from ..sources import store as bar_store
from ..sources.tables import table
from ..sources.topic import FileTopic

# Threshold and window lengths of the tuning reports.
SWEEP_PERCENTS = [10, 20, 30, 40, 50, 60, 70, 80, 90]
SWEEP_DAYS = [1, 2, 5, 7, 14, 30]

LINE_KEYS = ["file", "line_no"]
MESSAGE_KEYS = ["msg_partition", "msg_offset"]


# -- inputs ---------------------------------------------------------------
def quotes(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "quotes")


def titles(spark: SparkSession, folder: str, csv: bool = False) -> DataFrame:
    return symbols.symbol_titles(table(spark, folder, "symbol_lines"), csv=csv)


def checked_lines(spark: SparkSession, folder: str, literal: bool = False) -> DataFrame:
    """Data lines of the part files, typed, with ``reason`` for rejects."""
    lines = validate.data_lines(table(spark, folder, "quote_lines"))
    return validate.check_lines(lines, "line", literal=literal)


def checked_messages(spark: SparkSession, folder: str) -> DataFrame:
    msgs = table(spark, folder, "quote_messages").select(*MESSAGE_KEYS, "msg_value")
    return validate.check_lines(msgs, "msg_value")


def _scratch(spark: SparkSession, name: str, given: str | None) -> str:
    return given or session.run_folder(spark, name)


# -- validation -----------------------------------------------------------
def parse_quote_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes from the accepted data lines of the part files."""
    return validate.accepted(checked_lines(spark, folder), LINE_KEYS)


def reject_quote_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Rejected data lines with the first rule they break; kept in a quarantine table."""
    rejects = validate.rejected(checked_lines(spark, folder), [*LINE_KEYS, "line"])
    path = _scratch(spark, "quarantine-lines", quarantine)
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_quote_lines_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes with 32-bit float prices and a saturated 32-bit volume."""
    return validate.accepted(checked_lines(spark, folder, literal=True), LINE_KEYS)


def parse_quotes_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes; raises if any data line has a bad number or date."""
    return validate.strict(checked_lines(spark, folder), LINE_KEYS, LINE_KEYS)


def parse_quote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed quotes from the quote topic's message values (all offsets)."""
    return validate.accepted(checked_messages(spark, folder), MESSAGE_KEYS)


def reject_quote_messages(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Messages whose value fails validation, with the reason; kept in a quarantine table."""
    rejects = validate.rejected(checked_messages(spark, folder), [*MESSAGE_KEYS, "msg_value"])
    path = _scratch(spark, "quarantine-messages", quarantine)
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quote_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per part file: lines, data lines, accepted lines and rejects by reason."""
    lines = table(spark, folder, "quote_lines")
    checked = validate.check_lines(lines, "line")
    return audit.validation_summary(checked)


# -- symbols --------------------------------------------------------------
def symbol_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol -> title lookup; the whole rest of the line is the title."""
    return titles(spark, folder)


def symbol_titles_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Symbol -> title lookup reading each line as a CSV record."""
    return titles(spark, folder, csv=True)


def symbol_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Symbols defined on several lines and the title that wins."""
    return symbols.symbol_duplicates(table(spark, folder, "symbol_lines"))


def untitled_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Quoted symbols without a title, with their quote count and date span."""
    return audit.untitled_symbols(quotes(spark, folder), titles(spark, folder))


def volume_by_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Quote count, total volume and date span per symbol."""
    return audit.symbol_activity(quotes(spark, folder))


# -- bars -----------------------------------------------------------------
def period_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Standard 30-day bars of all quotes."""
    return bars.period_bars(quotes(spark, folder))


def period_bars_literal(spark: SparkSession, folder: str) -> DataFrame:
    """As-written 30-day bars, closes folded in delivery (seq) order."""
    return bars.period_bars_literal(quotes(spark, folder), ["seq"])


def titled_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Standard 30-day bars with company names."""
    return attach_titles(period_bars(spark, folder), titles(spark, folder)).select(*BAR_COLUMNS)


def titled_bars_literal(spark: SparkSession, folder: str) -> DataFrame:
    """As-written 30-day bars with company names."""
    return attach_titles(period_bars_literal(spark, folder), titles(spark, folder)).select(*BAR_COLUMNS)


def latest_bars_from_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 most recent titled bars computed from the quotes, ranked."""
    top = report.latest(titled_bars(spark, folder))
    return top.select("rank", *BAR_COLUMNS)


def _bars_from_quotes_df(q: DataFrame, t: DataFrame) -> DataFrame:
    return attach_titles(bars.period_bars(q), t).select(*BAR_COLUMNS)


def bars_from_lines(
    spark: SparkSession, folder: str, store_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Part files -> validated quotes -> titled bars upserted into the bar table.

    Rejected lines are written to the quarantine folder; the returned
    DataFrame is the computed bars (one per key).
    """
    checked = checked_lines(spark, folder)
    _set_rejects_aside(spark, checked, quarantine)
    computed = _bars_from_quotes_df(validate.accepted(checked, LINE_KEYS), titles(spark, folder))
    store = bar_store.BarStore(spark, _scratch(spark, "bar-store", store_path))
    version = store.upsert(computed)
    return spark.read.parquet(f"{store.path}/version={version}")


def bars_from_messages(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Quote topic (from its earliest offset) -> titled bars upserted into the bar table."""
    q = validate.accepted(checked_messages(spark, folder), MESSAGE_KEYS)
    computed = _bars_from_quotes_df(q, titles(spark, folder))
    store = bar_store.BarStore(spark, _scratch(spark, "bar-store", store_path))
    version = store.upsert(computed)
    return spark.read.parquet(f"{store.path}/version={version}")


def bars_from_lines_literal(spark: SparkSession, folder: str) -> DataFrame:
    """As-written titled bars from the part files, closes folded in replay order."""
    q = validate.accepted(checked_lines(spark, folder, literal=True), LINE_KEYS)
    b = bars.period_bars_literal(q, LINE_KEYS, typed32=True, copies_share_order=False)
    return attach_titles(b, titles(spark, folder)).select(*BAR_COLUMNS)


# -- ranges and alerts ----------------------------------------------------
def price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """7-day price ranges of all quotes."""
    return ranges.price_ranges(quotes(spark, folder))


def price_ranges_literal(spark: SparkSession, folder: str) -> DataFrame:
    """7-day ranges with zero-seeded extremes and a 32-bit ratio."""
    return ranges.price_ranges_literal(quotes(spark, folder))


def _publish_alerts(spark: SparkSession, alerts: DataFrame, topic_path: str | None) -> DataFrame:
    """Publish each alert's text to the alert topic in one write and return the alerts.

    The typed alert travels beside its text, so the result is read back from
    the published step without computing the alerts twice.
    """
    topic = FileTopic(spark, _scratch(spark, "alert-topic", topic_path))
    messages = alerts.select(
        *ANOMALY_COLUMNS, F.lit(None).cast("string").alias("msg_key"), alert_text().alias("msg_value")
    )
    step = topic.publish(messages)
    return spark.read.parquet(topic.step_path(step)).select(*ANOMALY_COLUMNS)


def _set_rejects_aside(spark: SparkSession, checked: DataFrame, quarantine: str | None) -> None:
    """Write rejected lines to the quarantine table."""
    rejects = validate.rejected(checked, [*LINE_KEYS, "line"])
    rejects.write.mode("overwrite").parquet(_scratch(spark, "quarantine-lines", quarantine))


def anomalies(
    spark: SparkSession,
    folder: str,
    days: int = RANGE_DAYS,
    percent: float = DEFAULT_PERCENT,
    topic_path: str | None = None,
) -> DataFrame:
    """Titled ranges above ``percent``; each is published as alert text."""
    result = ranges.anomalies(ranges.price_ranges(quotes(spark, folder), days), titles(spark, folder), percent)
    return _publish_alerts(spark, result, topic_path)


def anomalies_custom(spark: SparkSession, folder: str, days: int = 14, percent: float = 12.5) -> DataFrame:
    """Anomalies with a chosen window length and (fractional) percent."""
    return ranges.anomalies(ranges.price_ranges(quotes(spark, folder), days), titles(spark, folder), percent)


def anomalies_literal(spark: SparkSession, folder: str) -> DataFrame:
    """Anomalies with as-written arithmetic and a 32-bit threshold."""
    lit_ranges = ranges.price_ranges_literal(quotes(spark, folder))
    return ranges.anomalies(lit_ranges, titles(spark, folder), DEFAULT_PERCENT, literal=True)


def anomalies_from_messages(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Quote topic -> titled 7-day range alerts above 40%, published as text."""
    q = validate.accepted(checked_messages(spark, folder), MESSAGE_KEYS)
    result = ranges.anomalies(ranges.price_ranges(q), titles(spark, folder))
    return _publish_alerts(spark, result, topic_path)


def anomalies_from_lines(
    spark: SparkSession, folder: str, topic_path: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Part files -> titled 7-day range alerts above 40%; rejects set aside."""
    checked = checked_lines(spark, folder)
    _set_rejects_aside(spark, checked, quarantine)
    result = ranges.anomalies(ranges.price_ranges(validate.accepted(checked, LINE_KEYS)), titles(spark, folder))
    return _publish_alerts(spark, result, topic_path)


def anomaly_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and flagged windows at thresholds 10%..90%."""
    return ranges.threshold_sweep(ranges.price_ranges(quotes(spark, folder)), SWEEP_PERCENTS)


def anomaly_window_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Windows and flagged windows at 40% for several window lengths."""
    return ranges.window_sweep(quotes(spark, folder), SWEEP_DAYS)


def anomaly_counts_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol: windows, flagged windows, largest range, first alert."""
    return ranges.counts_per_symbol(ranges.price_ranges(quotes(spark, folder)))


def alert_texts(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """Alert text of each anomaly, as published to the alert topic."""
    found = ranges.anomalies(ranges.price_ranges(quotes(spark, folder)), titles(spark, folder))
    topic = FileTopic(spark, _scratch(spark, "alert-topic", topic_path))
    step = topic.publish(
        found.select("window_start", "stock_id", F.lit(None).cast("string").alias("msg_key"), alert_text().alias("msg_value"))
    )
    published = spark.read.parquet(topic.step_path(step))
    return published.select("window_start", "stock_id", F.col("msg_value").alias("text"))


def alert_feed(spark: SparkSession, folder: str, topic_path: str | None = None) -> DataFrame:
    """The mixed alert topic: one quote text per quote plus one text per anomaly."""
    q = quotes(spark, folder)
    taps = q.select(F.lit("quote").alias("kind"), quote_text().alias("text"))
    found = ranges.anomalies(ranges.price_ranges(q), titles(spark, folder))
    alerts = found.select(F.lit("alert").alias("kind"), alert_text().alias("text"))
    topic = FileTopic(spark, _scratch(spark, "alert-topic", topic_path))
    step = topic.publish(taps.unionByName(alerts).select(F.col("kind").alias("msg_key"), F.col("text").alias("msg_value")))
    published = spark.read.parquet(topic.step_path(step))
    return published.select(F.col("msg_key").alias("kind"), F.col("msg_value").alias("text"))


# -- stored bars and reports ----------------------------------------------
def _loaded_store(spark: SparkSession, folder: str, store_path: str | None) -> bar_store.BarStore:
    """A bar table holding the stored bars (loaded when the table is new)."""
    store = bar_store.BarStore(spark, _scratch(spark, "bar-store", store_path))
    if not store.live_versions():
        store.upsert(table(spark, folder, "bar_store"))
    return store


def _stored_rows(spark: SparkSession, folder: str, store_path: str | None) -> DataFrame:
    """Rows of the bar table at ``store_path``, or of the stored bars where they lie."""
    if store_path:
        return _loaded_store(spark, folder, store_path).rows()
    return bar_store.as_rows(table(spark, folder, "bar_store"))


def upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What upserting the computed titled bars would do to each key of the stored table."""
    return bar_store.upsert_changes(table(spark, folder, "bar_store"), titled_bars(spark, folder))


def upsert_bars(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """The bar table after upserting the freshly computed titled bars."""
    store = _loaded_store(spark, folder, store_path)
    store.upsert(titled_bars(spark, folder))
    return store.read()


def bar_report_lines(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Every stored bar as a report line with its period."""
    stored = bar_store.merge_versions(_stored_rows(spark, folder, store_path))
    return report.report_lines(stored).select("window_start", "stock_id", "period_from", "period_to", "line")


def _report_top(rows: DataFrame) -> DataFrame:
    newest = bar_store.merge_versions(bar_store.newest_periods(rows, report.REPORT_ROWS))
    top = report.report_lines(report.latest(newest))
    return top.select("rank", *BAR_COLUMNS, "period_from", "period_to", "line")


def latest_bars_report(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """The 50 most recent stored bars as ranked report lines."""
    return _report_top(_stored_rows(spark, folder, store_path))


def report_after_upsert(spark: SparkSession, folder: str, store_path: str | None = None) -> DataFrame:
    """Upsert the computed bars, then report the table's 50 most recent bars."""
    store = _loaded_store(spark, folder, store_path)
    store.upsert(titled_bars(spark, folder))
    return _report_top(store.rows())


# -- replay ---------------------------------------------------------------
def replay_rows(quote_lines: DataFrame) -> DataFrame:
    """Data lines in replay order as keyed messages with their 1-based position."""
    data = validate.data_lines(quote_lines)
    placed = with_position(data, LINE_KEYS)
    return placed.select(
        (F.col("pos") + 1).alias("pos"),
        "file",
        "line_no",
        F.substring_index(F.col("line"), ",", 1).alias("msg_key"),
        F.col("line").alias("msg_value"),
    )


def replay_parts(spark: SparkSession, folder: str, topic_path: str | None = None, pause: float = 0.0) -> DataFrame:
    """Publish the part files' data lines to the quote topic, one file per step.

    Returns every published message with its replay position.
    """
    from ..streaming.replay import publish_files

    rows = replay_rows(table(spark, folder, "quote_lines"))
    topic = FileTopic(spark, _scratch(spark, "quote-topic", topic_path))
    publish_files(spark, rows, topic, pause=pause)
    return topic.read().select("pos", "file", "line_no", "msg_key", "msg_value")


def late_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Quotes delivered too late for their 30-day bar or 7-day range window."""
    from ..operators.lateness import late_quotes as find_late

    return find_late(quotes(spark, folder), BAR_DAYS, RANGE_DAYS)


# -- the alert topic, read back -------------------------------------------
def parse_alert_results(spark: SparkSession, folder: str) -> DataFrame:
    """Alert-topic ``Result`` texts typed back into range alerts."""
    from ..operators.alerts import alert_results

    return alert_results(table(spark, folder, "alert_messages"), MESSAGE_KEYS)


def parse_alert_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Alert-topic ``StockPrice`` texts (the quote tap) typed back into quotes."""
    from ..operators.alerts import tapped_quotes

    return tapped_quotes(table(spark, folder, "alert_messages"), MESSAGE_KEYS)
