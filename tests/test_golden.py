"""Bars, ranges, titles and text on the hand-made edge-case files."""

import math

from pyspark.sql import functions as F
from test_lines import part_lines
from quotewatch.operators import bars, ranges, symbols, validate

# Made-up symbol file: a repeated symbol, a title with a comma and extra
# columns, an empty title and a line without a title field.
SYMBOL_LINES = [
    "Traded,Symbol,Name",
    "Y,AAA,Old Alpha",
    "Y,AAA,Alpha Corp",
    'Y,BBB,"Beta, Inc.",N,100',
    "Y,ZRO,",
    "Y,BIG",
]


def symbol_lines(spark):
    return spark.createDataFrame(list(enumerate(SYMBOL_LINES)), "line_no bigint, line string")


def quotes(spark, literal=False):
    c = validate.check_lines(validate.data_lines(part_lines(spark)), "line", literal=literal)
    return validate.accepted(c, ["file", "line_no"])


def by_key(rows):
    return {(r.window_start, r.stock_id): r for r in rows}


def test_symbol_titles_last_wins_rest_of_line(spark):
    got = dict(symbols.symbol_titles(symbol_lines(spark)).collect())
    assert got == {"AAA": "Alpha Corp", "BBB": '"Beta, Inc.",N,100', "ZRO": ""}


def test_symbol_titles_csv_third_field(spark):
    got = dict(symbols.symbol_titles(symbol_lines(spark), csv=True).collect())
    assert got == {"AAA": "Alpha Corp", "BBB": "Beta, Inc.", "ZRO": ""}


def test_symbol_trim_keeps_no_break_space(spark):
    # Made-up lines: tabs and spaces around, one ending in a no-break space.
    df = spark.createDataFrame([(0, "h,h,h"), (1, " \tY,AAA,Alpha\t "), (2, "Y,BBB,Beta ")], "line_no bigint, line string")
    got = dict(symbols.symbol_titles(df).collect())
    assert got == {"AAA": "Alpha", "BBB": "Beta "}


def test_symbol_duplicates(spark):
    rows = symbols.symbol_duplicates(symbol_lines(spark)).collect()
    assert [(r.stock_id, r.lines, r.first_line_no, r.last_line_no, r.title) for r in rows] == [
        ("AAA", 2, 1, 2, "Alpha Corp")
    ]


def test_standard_bars(spark):
    got = by_key(bars.period_bars(quotes(spark)).collect())
    assert len(got) == 5
    aaa = got[(1578528000000, "AAA")]
    assert (aaa.close, aaa.low, aaa.high, aaa.volume) == (23.0, 9.0, 36.0, 1000)
    big = got[(1578528000000, "BIG")]
    assert (big.close, big.low, big.high, big.volume) == (6.5, 4.0, 8.0, 4000000000)
    feb = got[(1581120000000, "AAA")]
    assert (feb.close, feb.low, feb.high, feb.volume) == (42.0, 40.0, 50.0, 500)


def test_literal_bars(spark):
    b = bars.period_bars_literal(quotes(spark), ["file", "line_no"], copies_share_order=False)
    got = by_key(b.collect())
    assert got[(1578528000000, "AAA")].close == 26.625
    assert got[(1578528000000, "AAA")].low == 0.0
    assert got[(1578528000000, "BBB")].close == 40.0
    assert got[(1578528000000, "BIG")].close == 5.0
    assert got[(1578528000000, "BIG")].volume == -294967296
    assert got[(1581120000000, "AAA")].close == 21.0
    assert dict(b.dtypes) == {
        "window_start": "bigint", "stock_id": "string", "close": "float", "low": "float", "high": "float", "volume": "int"
    }


def test_ranges_and_anomalies(spark):
    r = ranges.price_ranges(quotes(spark))
    got = by_key(r.collect())
    assert got[(1578528000000, "AAA")].fluctuation == 0.75
    assert got[(1578528000000, "BBB")].fluctuation == 0.4
    assert got[(1578528000000, "ZRO")].fluctuation is None
    assert got[(1579132800000, "BIG")].fluctuation == 0.5
    flagged = ranges.anomalies(r, symbols.symbol_titles(symbol_lines(spark)), 40).collect()
    assert {(a.window_start, a.stock_id, a.title) for a in flagged} == {
        (1578528000000, "AAA", "Alpha Corp"),
        (1579132800000, "BIG", None),
    }


def test_literal_ranges(spark):
    r = ranges.price_ranges_literal(quotes(spark))
    got = by_key(r.collect())
    assert got[(1578528000000, "AAA")].fluctuation == 1.0
    assert math.isnan(got[(1578528000000, "ZRO")].fluctuation)
    flagged = ranges.anomalies(r, symbols.symbol_titles(symbol_lines(spark)), 40, literal=True).collect()
    assert len(flagged) == 5
    assert (1578528000000, "ZRO") not in {(a.window_start, a.stock_id) for a in flagged}


def test_negative_low_gives_infinite_literal_ratio(spark):
    df = spark.createDataFrame([("2020-01-09 00:00:00", -1.0, 0.0)], "date string, low double, high double")
    df = df.select(F.to_timestamp("date").alias("date"), F.lit("X").alias("stock_id"), "low", "high")
    row = ranges.price_ranges_literal(df).first()
    assert row.fluctuation == float("inf")


def _java_text(x: float) -> str:
    """Shortest round-trip text in the JVM's layout, from Python's repr."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    mant, exp = f"{x:.17e}".split("e")
    digits = repr(abs(x))
    # Python repr gives the shortest digits; re-lay them out.
    s = repr(abs(x)).replace("e", "E")
    sign = "-" if x < 0 else ""
    if 1e-3 <= abs(x) < 1e7:
        if "E" in s:
            s = f"{abs(x):f}".rstrip("0")
        if s.endswith("."):
            s += "0"
        if "." not in s:
            s += ".0"
        return sign + s
    m, e = f"{abs(x):e}".split("e")
    d = repr(abs(x))
    if "e" in d:
        m = d.split("e")[0]
        e = d.split("e")[1]
    else:
        m = f"{abs(x):.16e}".split("e")[0]
        for p in range(0, 17):
            cand = f"{abs(x):.{p}e}"
            if float(cand) == abs(x):
                m, e = cand.split("e")
                break
    if "." not in m:
        m += ".0"
    m = m.rstrip("0")
    if m.endswith("."):
        m += "0"
    return f"{sign}{m}E{int(e)}"
