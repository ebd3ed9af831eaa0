"""Validate and type quote lines, keeping rejects with their reason.

One projection computes the typed fields and the reject reason together, so
accepted rows and rejects come from a single scan with no shuffle; the
split into the two outputs is a filter on ``reason`` above it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import lines as L
from ..schemas import QUOTE_FIELDS


class BadQuoteValue(ValueError):
    """Raised by strict typing when a line has a bad number or date."""


def check_lines(df: DataFrame, line_col: str = "line", literal: bool = False) -> DataFrame:
    """Add the typed quote fields and ``reason`` (NULL when accepted).

    All input columns are kept, so callers can carry file and line numbers
    or topic offsets along.
    """
    tok = "__tokens"
    with_tokens = df.withColumn(tok, L.tokens(line_col))
    t = F.col(tok)
    typed = L.typed_fields(t, literal=literal)
    keep = [F.col(c) for c in df.columns]
    # Typed fields first, each computed once; the reason then refers to them.
    staged = with_tokens.select(*keep, t, *[typed[name].alias(name) for name in QUOTE_FIELDS])
    reason = L.reject_reason(t, {name: F.col(name) for name in QUOTE_FIELDS})
    out = staged.select(*keep, *QUOTE_FIELDS, reason.alias("reason"))
    # Filters on ``reason`` would otherwise be pushed below this projection
    # with the whole validation inlined at every reference; a one-row
    # generator keeps the checks computed once per line.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def accepted(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted quotes with the ``keep`` columns in front of the quote fields."""
    return checked.filter(F.col("reason").isNull()).select(*keep, *QUOTE_FIELDS)


def rejected(checked: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected lines: the ``keep`` columns and the reason."""
    return checked.filter(F.col("reason").isNotNull()).select(*keep, "reason")


def data_lines(quote_lines: DataFrame) -> DataFrame:
    """Lines of CSV part files without each file's header (line 0)."""
    return quote_lines.filter(F.col("line_no") > 0)


def strict(checked: DataFrame, keep: list[str], where: list[str]) -> DataFrame:
    """Accepted quotes, failing the job if any line has a bad value.

    Lines with the wrong shape (``field_count``, ``empty_field``) are dropped
    silently.  A bad number or date raises :class:`BadQuoteValue` naming the
    first such line (by ``where`` columns) before any row is returned.  The
    check is one distributed aggregate over the checked lines.
    """
    bad = checked.filter(F.col("reason").isin("bad_number", "bad_date"))
    first = bad.select(F.min(F.struct(*[F.col(c) for c in where], F.col("reason"))).alias("first")).first()
    if first is not None and first["first"] is not None:
        row = first["first"].asDict()
        raise BadQuoteValue(
            "quote line does not parse: " + ", ".join(f"{k}={row[k]!r}" for k in where) + f" ({row['reason']})"
        )
    return accepted(checked, keep)
