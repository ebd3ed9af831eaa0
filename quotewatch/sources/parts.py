"""Text files read as numbered lines: CSV part folders and the symbol file.

Each line keeps its file and its 0-based position in that file, so the header
(line 0) can be skipped per file.  A large file is split across many tasks, so
a first scan counts the lines of each split.  From that small table, a row per
split, a line's number follows from its place in its split: the text itself is
neither sorted nor moved.  Unreadable files are logged and skipped when
``skip_unreadable`` is set (Spark's ``ignoreCorruptFiles``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import session

_SPLIT = ["__path", "__block"]


def _scanned(spark: SparkSession, path: str, skip_unreadable: bool) -> DataFrame:
    """Every line with its split and a number that rises by one from line to line of the split."""
    session.use_utc(spark)
    reader = (
        spark.read.option("ignoreCorruptFiles", str(skip_unreadable).lower())
        .option("ignoreMissingFiles", str(skip_unreadable).lower())
        .option("recursiveFileLookup", "true")
    )
    return reader.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_name").alias("__name"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.monotonically_increasing_id().alias("__row"),
    )


def _splits(scanned: DataFrame) -> DataFrame:
    """Per split: its first row, the lines of its file before it, the file's place and the data lines of earlier files."""
    counts = scanned.groupBy(*_SPLIT).agg(F.min("__row").alias("__first"), F.count("*").alias("__n"))
    files = counts.groupBy("__path").agg(F.sum("__n").alias("__lines"))
    earlier = Window.orderBy("__path").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select(
        "__path",
        F.row_number().over(Window.orderBy("__path")).alias("step"),
        F.coalesce(F.sum(F.col("__lines") - 1).over(earlier), F.lit(0)).alias("__earlier"),
    )
    above = Window.partitionBy("__path").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__above", F.coalesce(F.sum("__n").over(above), F.lit(0)))
    return counts.join(files, "__path").select(*_SPLIT, "__first", "__above", "step", "__earlier")


def read_placed(spark: SparkSession, path: str, skip_unreadable: bool = False, name_only: bool = False) -> DataFrame:
    """``file, line_no, line, step, pos`` for every line of every file under ``path`` (sub-folders included).

    ``step`` is the file's 1-based place in path order, and ``pos`` the line's
    among the lines of all files without their headers.
    """
    scanned = _scanned(spark, path, skip_unreadable)
    placed = scanned.join(F.broadcast(_splits(scanned)), _SPLIT)
    line_no = F.col("__above") + F.col("__row") - F.col("__first")
    return placed.select(
        F.col("__name" if name_only else "__path").alias("file"), line_no.alias("line_no"), "line", "step",
        (F.col("__earlier") + line_no).alias("pos"),
    )


def read_lines(spark: SparkSession, path: str, skip_unreadable: bool = False, name_only: bool = False) -> DataFrame:
    """``file, line_no, line`` for every line of every file under ``path`` (sub-folders included)."""
    return read_placed(spark, path, skip_unreadable, name_only).select("file", "line_no", "line")


def read_symbol_file(spark: SparkSession, path: str) -> DataFrame:
    """``line_no, line`` of a symbol file (its first line is the header)."""
    return read_lines(spark, path).select("line_no", "line")
