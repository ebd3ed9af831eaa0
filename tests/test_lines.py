"""Validation and typing of quote lines on small hand-made part files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quotewatch.operators import validate

# Made-up part files: two files, each with a header line, including damaged lines.
PART0 = [
    "Date,Open,High,Low,Close,AdjClose,Volume,Stock",
    "2020-01-09T00:00:00.000Z,10,12,9,10,10,100.0,AAA",
    "2020-01-09T00:00:00.000Z,70,100,60,80,80,50.0,BBB",
    "2020-01-10T00:00:00.000Z,10,21,10,20,20,200.0,AAA",
    "2020-01-10T00:00:00.000Z,0,0,0,0,0,0.0,ZRO",
    "2020-01-13T00:00:00.000Z,20,36,18,30,30,300.9,AAA",
]
PART1 = [
    "Date,Open,High,Low,Close,AdjClose,Volume,Stock",
    "2020-01-16T00:00:00.000Z,30,32,28,32,32,400.0,AAA,",
    "2020-01-16T00:00:00.000Z,5,8,4,6,6,2000000000,BIG",
    "2020-01-17T00:00:00.000Z,6,8,5,7,7,2000000000,BIG",
    "2020-01-17T00:00:00.000Z,,2,1,1,1,1,AAA",
    "2020-01-17T00:00:00.000Z,1,2,1,1,1,AAA",
    "2020-01-17T00:00:00.000Z,1,2,1,1,1,1,",
    "2020-01-17T00:00:00.000Z,1,abc,1,1,1,1,AAA",
    "2020-01-17,1,2,1,1,1,1,AAA",
    "2020-02-08T00:00:00.000Z,40,50,40,42,42,500.0,AAA",
]


def part_lines(spark):
    rows = [("p0.csv", i, line) for i, line in enumerate(PART0)] + [("p1.csv", i, line) for i, line in enumerate(PART1)]
    return spark.createDataFrame(rows, "file string, line_no bigint, line string")


def checked(spark, literal=False):
    return validate.check_lines(validate.data_lines(part_lines(spark)), "line", literal=literal)


def test_accepts_nine_and_rejects_five_in_order(spark):
    c = checked(spark)
    accepted = validate.accepted(c, ["file", "line_no"]).collect()
    rejects = validate.rejected(c, ["file", "line_no", "line"]).orderBy("file", "line_no").collect()
    assert len(accepted) == 9
    assert [r.reason for r in rejects] == ["empty_field", "field_count", "field_count", "bad_number", "bad_date"]


def test_trailing_comma_line_types_fully(spark):
    row = validate.accepted(checked(spark), ["file", "line_no"]).filter("file = 'p1.csv' AND line_no = 1").first()
    assert row.stock_id == "AAA"
    assert row.volume == 400
    assert row.date == dt.datetime(2020, 1, 16)


def test_volume_truncates_toward_zero(spark):
    rows = validate.accepted(checked(spark), ["file", "line_no"]).filter("line_no = 5 AND file = 'p0.csv'").first()
    assert rows.volume == 300


@pytest.mark.parametrize(
    "line,reason",
    [
        ("", "field_count"),
        ("   ", "field_count"),
        ("2020-01-09T00:00:00.000Z,1,2,1,1,1,1,A,B", "field_count"),
        ("2020-01-09T00:00:00.000Z,1,2,1,1,1,1,A,,", None),
        ("2020-01-09T00:00:00.000Z,NaN,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,Infinity,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,1e999,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,1 000,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,$12.50,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,12.3.4,2,1,1,1,1,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z,1,2,1,1,1,9.99e19,A", "bad_number"),
        ("2020-01-09T00:00:00.000Z, 1.5 ,2,1,1,1,+300,A", None),
        ("2020-02-30T00:00:00.000Z,1,2,1,1,1,1,A", "bad_date"),
        ("2020-13-01T00:00:00.000Z,1,2,1,1,1,1,A", "bad_date"),
        ("2020-01-09T24:00:00.000Z,1,2,1,1,1,1,A", "bad_date"),
        ("2020-01-09T00:00:00Z,1,2,1,1,1,1,A", "bad_date"),
        ("2020-01-09 00:00:00.000Z,1,2,1,1,1,1,A", "bad_date"),
        ("09/01/2020,1,2,1,1,1,1,A", "bad_date"),
        ("Date,Open,High,Low,Close,AdjClose,Volume,Stock", "bad_number"),
        ('2020-01-09T00:00:00.000Z,1,2,1,1,1,1,"A,B"', "field_count"),
    ],
)
def test_reasons(spark, line, reason):
    df = spark.createDataFrame([(line,)], "line string")
    got = validate.check_lines(df, "line").first().reason
    assert got == reason


def test_symbol_kept_verbatim(spark):
    df = spark.createDataFrame([("2020-01-09T00:00:00.000Z,1,2,1,1,1,1, aaa ",)], "line string")
    assert validate.check_lines(df, "line").first().stock_id == " aaa "


def test_literal_widths(spark):
    lines = [
        ("2020-01-09T00:00:00.000Z,0.1,2,1,1,1,2147483648,A",),
        ("2020-01-09T00:00:00.000Z,1,2,1,1,1,16777217,A",),
        ("2020-01-09T00:00:00.000Z,1e39,2,1,1,1,1,A",),
    ]
    df = spark.createDataFrame(lines, "line string")
    rows = validate.check_lines(df, "line", literal=True).collect()
    assert rows[0].reason is None and rows[0].volume == 2147483647
    assert abs(rows[0].open - 0.1) < 1e-8 and rows[0].open != 0.1
    assert rows[1].volume == 16777216
    assert rows[2].reason == "bad_number"
    assert dict(validate.check_lines(df, "line", literal=True).dtypes)["open"] == "float"


def test_strict_fails_naming_a_line(spark):
    with pytest.raises(validate.BadQuoteValue) as err:
        validate.strict(checked(spark), ["file", "line_no"], ["file", "line_no"])
    assert "p1.csv" in str(err.value)


def test_strict_passes_shape_errors_silently(spark):
    df = part_lines(spark).filter(~F.col("line").contains("abc") & (F.col("line") != "2020-01-17,1,2,1,1,1,1,AAA"))
    c = validate.check_lines(validate.data_lines(df), "line")
    assert validate.strict(c, ["file", "line_no"], ["file", "line_no"]).count() == 9
