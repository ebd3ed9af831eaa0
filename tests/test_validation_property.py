"""Validation against a plain-Python reading of the same rules, on generated lines."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quotewatch.operators import validate

DECIMAL = re.compile(r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z")


def python_reason(line: str):
    t = re.sub(r",+$", "", line).split(",")
    if len(t) != 8:
        return "field_count"
    if "" in t:
        return "empty_field"
    for i, f in enumerate(t[1:7], start=1):
        if not DECIMAL.fullmatch(f):
            return "bad_number"
        v = float(f.strip())
        if not math.isfinite(v):
            return "bad_number"
        if i == 6 and not (-(2**63) <= math.trunc(v) < 2**63):
            return "bad_number"
    if not DATE.fullmatch(t[0]):
        return "bad_date"
    try:
        dt.datetime.strptime(t[0], "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return "bad_date"
    return None


# Made-up field values, valid and damaged.
dates = st.sampled_from([
    "2020-01-09T00:00:00.000Z", "1962-03-05T04:00:00.000Z", "2020-02-29T22:00:00.000Z", "2021-02-29T00:00:00.000Z",
    "2020-13-01T00:00:00.000Z", "2020-01-09T24:00:00.000Z", "2020-01-09", "2020-01-09T00:00:00Z",
    "2020-01-09 00:00:00.000Z", "09/01/2020", "2020-01-09T00:00:00.000", "",
])
numbers = st.one_of(
    st.sampled_from(["12.0", "10.125", "100", "300.9", "1.2345E7", "-5", "+300", " 7.5 ", "\t1\t", ".5", "1.",
                     "abc", "n/a", "-", "12.3.4", "NaN", "Infinity", "1e999", "1 000", "$12.50", "null", "",
                     "2147483648", "9.99e9", "9.99e19", "0x10", "1d"]),
    st.decimals(allow_nan=False, allow_infinity=False, places=3, min_value=-10**6, max_value=10**6).map(str),
)
symbols = st.sampled_from(["AAA", "aaa", "AAA ", " AAA", "", "HVYX", "Ωμέγα"])


@st.composite
def lines(draw):
    fields = [draw(dates)] + [draw(numbers) for _ in range(6)] + [draw(symbols)]
    shape = draw(st.sampled_from(["ok", "ok", "ok", "drop", "extra", "comma1", "comma2", "blank"]))
    if shape == "drop":
        fields.pop(draw(st.integers(0, 7)))
    elif shape == "extra":
        fields.append(draw(symbols))
    line = ",".join(fields)
    if shape == "comma1":
        line += ","
    elif shape == "comma2":
        line += ",,"
    elif shape == "blank":
        line = draw(st.sampled_from(["", "   ", "\t"]))
    return line


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(lines(), min_size=50, max_size=120))
def test_reasons_match_plain_python(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "n int, line string")
    got = {r.n: r.reason for r in validate.check_lines(df, "line").select("n", "reason").collect()}
    for i, line in enumerate(batch):
        assert got[i] == python_reason(line), line
