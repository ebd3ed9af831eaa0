"""Number handling: strict decimal checks and 32-bit float/int arithmetic.

Two arithmetic modes exist.  The standard mode uses doubles and 64-bit
integers.  The literal mode reproduces 32-bit arithmetic: prices rounded to
32-bit floats, volumes rounded to a float, truncated and saturated to a
32-bit int, and volume totals wrapping around at 2^32.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal: optional sign, digits with an optional point (or a
# leading point), optional exponent; white space around it is allowed.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Largest finite values of the two float widths.
DOUBLE_MAX = 1.7976931348623157e308
FLOAT_MAX = 3.4028234663852886e38


def decimal_to_double(text: Column | str) -> Column:
    """Double value of a decimal text; NULL unless it is a finite decimal.

    The syntax check excludes NaN and infinity words; a decimal too large for
    a double casts to infinity and is excluded by the range check.  Spark's
    cast ignores the surrounding white space the syntax allows.
    """
    d = F.when(_c(text).rlike(DECIMAL_PATTERN), _c(text).try_cast("double"))
    return F.when(F.abs(d) <= F.lit(DOUBLE_MAX), d)


def decimal_to_float(text: Column | str) -> Column:
    """32-bit float value of a decimal text; NULL if not finite as a float."""
    f = F.when(_c(text).rlike(DECIMAL_PATTERN), _c(text).try_cast("float"))
    return F.when(F.abs(f) <= F.lit(FLOAT_MAX).cast("float"), f)


def truncate_to_long(d: Column) -> Column:
    """Truncate a double toward zero; NULL outside the BIGINT range."""
    return d.try_cast("bigint")


def saturate_to_int(f: Column) -> Column:
    """Truncate a float toward zero and clamp it to the 32-bit int range."""
    return (
        F.when(f >= F.lit(float(INT32_MAX + 1)), F.lit(INT32_MAX))
        .when(f <= F.lit(float(INT32_MIN)), F.lit(INT32_MIN))
        .otherwise(f.cast("int"))
        .cast("int")
    )


def float32(c: Column | str) -> Column:
    return _c(c).cast("float")


def literal_volume(volume: Column | str) -> Column:
    """A volume as the literal mode holds it: via float, truncated, saturated."""
    return saturate_to_int(_c(volume).cast("float"))


def wrapped_int(lo_sum: Column, hi_sum: Column) -> Column:
    """32-bit wraparound total from the sums of the low 16 bits and of the signed
    high parts of 32-bit values (each sum a 64-bit integer that cannot overflow)."""
    two32 = F.lit(2**32)
    u = F.pmod(F.pmod(hi_sum, F.lit(65536)) * 65536 + F.pmod(lo_sum, two32), two32)
    return F.when(u >= F.lit(2**31), u - two32).otherwise(u).cast("int")


def halve_step(acc: Column, x: Column) -> Column:
    """One step of the literal close: ``(acc + x) / 2`` in 32-bit floats."""
    return ((acc + x) / 2).cast("float")
