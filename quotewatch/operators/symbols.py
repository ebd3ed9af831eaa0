"""Symbol -> company-name lookup from the symbol file.

The file's first line (smallest ``line_no``) is a header.  Every other line
is trimmed of characters up to U+0020 at both ends (tabs go, a no-break space
stays) and cut at its first two commas: ``flag,symbol,title``.  The title is
the whole rest of the line by default, kept verbatim with quotes, commas and
further columns; ``csv=True`` reads the line as a CSV record and takes only
the third field.  For a repeated symbol the line with the largest
``line_no`` wins.  Grouping uses partial aggregation, so a symbol repeated on
many lines costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters trimmed from both ends of a symbol-file line: U+0000 to U+0020.
_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+$"


def _body(symbol_lines: DataFrame) -> DataFrame:
    """Data lines (header dropped), trimmed."""
    header_no = symbol_lines.select(F.min("line_no")).scalar()
    return symbol_lines.filter(F.col("line_no") > header_no).select(
        "line_no", F.regexp_replace("line", _EDGE, "").alias("line")
    )


def symbol_entries(symbol_lines: DataFrame, csv: bool = False) -> DataFrame:
    """Kept lines as ``line_no, stock_id, title`` (lines with < 3 pieces dropped)."""
    body = _body(symbol_lines)
    if csv:
        rec = F.from_csv(
            F.col("line"),
            "flag STRING, stock_id STRING, title STRING",
            {"quote": '"', "escape": '"', "mode": "PERMISSIVE"},
        )
        # The CSV reader returns NULL for both an empty and a missing field, so
        # the field count comes from the separators outside quoted sections.
        unquoted = F.regexp_replace("line", r'"(?:[^"]|"")*"', "")
        fields = F.size(F.split(unquoted, ",", -1))
        parsed = body.select("line_no", rec.alias("r"), fields.alias("n"))
        return parsed.filter(F.col("n") >= 3).select(
            "line_no",
            F.coalesce(F.col("r.stock_id"), F.lit("")).alias("stock_id"),
            F.coalesce(F.col("r.title"), F.lit("")).alias("title"),
        )
    pieces = body.select("line_no", F.split("line", ",", 3).alias("p"))
    return pieces.filter(F.size("p") == 3).select(
        "line_no", F.col("p")[1].alias("stock_id"), F.col("p")[2].alias("title")
    )


def symbol_titles(symbol_lines: DataFrame, csv: bool = False) -> DataFrame:
    """One row per symbol: ``stock_id, title`` from its last line."""
    return (
        symbol_entries(symbol_lines, csv=csv)
        .groupBy("stock_id")
        .agg(F.max_by("title", "line_no").alias("title"))
    )


def symbol_duplicates(symbol_lines: DataFrame) -> DataFrame:
    """Symbols on two or more kept lines, with the winning (last) title."""
    return (
        symbol_entries(symbol_lines)
        .groupBy("stock_id")
        .agg(
            F.count("*").alias("lines"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            F.max_by("title", "line_no").alias("title"),
        )
        .filter(F.col("lines") >= 2)
    )
