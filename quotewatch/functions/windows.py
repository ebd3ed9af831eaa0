"""Epoch-aligned tumbling windows over event time.

A window of ``days`` days is ``[s, s + days * 86,400,000)`` in epoch
milliseconds, where ``s`` is the largest multiple of the width not after the
event time.  Windows are not calendar months or weeks: 7-day windows start on
Thursdays and windows before 1970 have negative starts.  The arithmetic is
done on exact integers (``pmod`` of epoch milliseconds), so negative times
floor correctly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import DAY_MS


def width_ms(days: int) -> int:
    if int(days) != days or days <= 0:
        raise ValueError(f"window length must be a positive whole number of days, got {days!r}")
    return int(days) * DAY_MS


def window_start_ms(ts: Column | str, days: int) -> Column:
    """Start of the ``days``-day window holding ``ts``, in epoch ms."""
    # unix_millis floors, so sub-millisecond parts before 1970 round down too.
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    w = F.lit(width_ms(days))
    return ms - F.pmod(ms, w)


def window_end_ms(start: Column | str, days: int) -> Column:
    """Exclusive end of a window given its start."""
    start = F.col(start) if isinstance(start, str) else start
    return start + F.lit(width_ms(days))
