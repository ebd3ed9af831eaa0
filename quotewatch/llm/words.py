"""Words and white space of texts, as column expressions.

A word is a longest run of characters other than the six ASCII white-space
characters (tab, line feed, vertical tab, form feed, carriage return, space).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "[\\x20\\x09-\\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), lambda w: w != "")


def squeezed(text: Column) -> Column:
    """``text`` without white space; empty for a null text."""
    return F.concat_ws("", F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"))
