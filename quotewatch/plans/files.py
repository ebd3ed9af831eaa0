"""Batch jobs whose inputs are files on disk rather than tables.

``parts_dir`` is a folder of CSV part files (one header line each) and
``symbol_file`` the symbol file; both are read as numbered lines
(:mod:`quotewatch.sources.parts`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..operators import bars, ranges, symbols, validate
from ..operators.lookup import attach_titles
from ..schemas import BAR_COLUMNS, DEFAULT_PERCENT, RANGE_DAYS
from ..sources.parts import read_lines, read_placed, read_symbol_file
from ..sources.store import BarStore
from ..sources.topic import FileTopic, KafkaTopic
from ..streaming.replay import release

LINE_KEYS = ["file", "line_no"]


def checked_part_lines(spark: SparkSession, parts_dir: str) -> DataFrame:
    """Data lines of every part file, typed, with ``reason`` for rejects."""
    return validate.check_lines(validate.data_lines(read_lines(spark, parts_dir)), "line")


def bars_from_files(spark: SparkSession, parts_dir: str, symbol_file: str, store_path: str, quarantine: str) -> DataFrame:
    """Part files -> titled 30-day bars upserted into the bar table at ``store_path``."""
    checked = checked_part_lines(spark, parts_dir)
    validate.rejected(checked, [*LINE_KEYS, "line"]).write.mode("overwrite").parquet(quarantine)
    titles = symbols.symbol_titles(read_symbol_file(spark, symbol_file))
    computed = attach_titles(bars.period_bars(validate.accepted(checked, LINE_KEYS)), titles).select(*BAR_COLUMNS)
    store = BarStore(spark, store_path)
    store.upsert(computed)
    return store.read()


def replay_files(spark: SparkSession, parts_dir: str, topic: FileTopic | KafkaTopic, pause: float = 1.0) -> int:
    """Publish the data lines of a folder of part files to ``topic``, one file per step in path order.

    Messages are keyed by the text before their line's first comma and carry
    ``pos``, their place in the whole replay.  Step numbers count all files, so
    one with only a header leaves a gap.  Unreadable files are logged and
    skipped.  Returns the number of files published.
    """
    lines = validate.data_lines(read_placed(spark, parts_dir, skip_unreadable=True))
    messages = lines.select("step", "pos", *LINE_KEYS, F.substring_index("line", ",", 1).alias("msg_key"), F.col("line").alias("msg_value"))
    stage = session.run_folder(spark, "replay-stage")
    messages.write.partitionBy("step").parquet(stage)
    return release(spark, stage, topic, pause=pause)


def anomalies_from_files(
    spark: SparkSession, parts_dir: str, symbol_file: str, days: int = RANGE_DAYS, percent: float = DEFAULT_PERCENT
) -> DataFrame:
    """Part files -> titled range alerts above ``percent``."""
    q = validate.accepted(checked_part_lines(spark, parts_dir), LINE_KEYS)
    titles = symbols.symbol_titles(read_symbol_file(spark, symbol_file))
    return ranges.anomalies(ranges.price_ranges(q, days), titles, percent)
