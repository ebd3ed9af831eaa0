"""Order-dependent operators against brute-force Python versions."""

import random

import numpy as np
from hypothesis import strategies as st
from pyspark.sql import functions as F
from quotewatch.operators.lateness import late_quotes
from quotewatch.operators.ordering import with_position


def brute_fold(values):
    acc = np.float32(0)
    for v in values:
        acc = np.float32(np.float32(acc + np.float32(v)) / np.float32(2))
    return float(acc)


def test_positions_follow_order_with_skew(spark):
    rnd = random.Random(7)
    # One hot key holds half of the rows.
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randrange(50)}", rnd.randrange(10**9)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "k string, v bigint")
    got = with_position(df, ["k", "v"]).select("k", "v", "pos").collect()
    expected = sorted(rows)
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(len(rows)))
    assert [(r.k, r.v) for r in by_pos] == expected


def _bar_rows(spark, rows):
    """Rows for ``fold_bars`` from symbol, order and close."""
    df = spark.createDataFrame(rows, "stock_id string, seq bigint, close float")
    return df.select(F.lit(0).cast("bigint").alias("window_start"), "stock_id", "seq", "close", F.col("close").alias("low"), F.col("close").alias("high"), F.lit(2**30).alias("volume"))


def test_late_quotes(spark):
    import datetime as dt

    rnd = random.Random(3)
    base = dt.datetime(2000, 1, 1)
    rows = []
    for s in range(3000):
        d = base + dt.timedelta(days=s // 3 - (rnd.randrange(60) if rnd.random() < 0.05 else 0))
        rows.append((s, f"S{s % 7}", d))
    rows.append(rows[10])  # a re-delivery
    df = spark.createDataFrame(rows, "seq bigint, stock_id string, date timestamp")
    late = {r.seq for r in late_quotes(df, 30, 7).collect()}
    expect = set()
    running = None
    for s, _, d in sorted(set(rows)):
        if running is not None:
            limit = running - dt.timedelta(days=1)
            epoch = dt.datetime(1970, 1, 1)
            ms = (d - epoch) // dt.timedelta(milliseconds=1)
            for days in (30, 7):
                w = days * 86_400_000
                if (ms - ms % w + w) <= (limit - epoch) // dt.timedelta(milliseconds=1):
                    expect.add(s)
        running = d if running is None else max(running, d)
    assert late == expect


float32s = st.floats(width=32, allow_nan=False, allow_infinity=False, min_value=-1.0000000150474662e30, max_value=1.0000000150474662e30)
values = st.one_of(float32s, st.sampled_from([0.0, -0.0, 1e-40, 3.5, 3.5000002, -7.25, 16777217.0]))
