"""Stream jobs against the batch results they must reproduce."""

import datetime as dt

from compare import same_rows
from pyspark.sql import functions as F
from quotewatch.functions.windows import window_end_ms, window_start_ms
from quotewatch.operators import bars, ranges
from quotewatch.plans import jobs
from quotewatch.sources.store import BarStore, merge


def _bounds(spark, folder):
    """Per bar: values over the quotes not late for 30-day windows and over all quotes."""
    from quotewatch.operators import bars
    from quotewatch.operators.lateness import late_quotes

    q = spark.read.parquet(f"{folder}/quotes.parquet")
    late = late_quotes(q, 30, 7).filter("late_bar").select("seq")
    on_time = q.join(late, "seq", "left_anti")
    lo = {(r.window_start, r.stock_id): r for r in bars.period_bars(on_time).collect()}
    hi = {(r.window_start, r.stock_id): r for r in bars.period_bars(q).collect()}
    return lo, hi


def closed_alerts(quotes, titles):
    """The alerts of a stream that read ``quotes`` step by step (``step`` from 0).

    A step leaves out quotes whose window ends a day or more before the greatest
    date of the steps up to the last but one.
    """
    day = 86_400_000
    dates = {r.step: r.last for r in quotes.groupBy("step").agg(F.max(F.unix_millis("date")).alias("last")).collect()}
    closed = [(n, max([d for m, d in dates.items() if m < n - 1], default=-(2**60)) - day) for n in dates]
    closed = quotes.sparkSession.createDataFrame(closed, "step int, closed bigint")
    counted = quotes.join(closed, "step").filter(window_end_ms(window_start_ms("date", 7), 7) > F.col("closed"))
    return ranges.anomalies(ranges.price_ranges(counted), titles).filter(F.col("window_end") <= max(dates.values()) - day)


def equal(got, want):
    ok, msg = same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(got.columns).collect()])
    assert ok, msg


def test_results_with_bounds_that_do_not_fit_are_left_out(spark):
    from quotewatch.operators.alerts import alert_results

    texts = ["Result(99999999999999999999,1,ABC,null,1.0,2.0,0.5)", "Result(0,604800000,ABC,null,1.0,2.0,0.5)"]
    rows = spark.createDataFrame([(t,) for t in texts], "msg_value string")
    assert [r.window_end for r in alert_results(rows, []).collect()] == [604800000]


def test_literal_stream_runs_no_python(spark, tmp_path):
    """One quote made up for the test."""
    from quotewatch.operators import bars

    quotes = spark.createDataFrame([(dt.datetime(2020, 1, 1), 1.0, 1.0, 1.0, 1, "A", 1)], "date timestamp, close double, low double, high double, volume bigint, stock_id string, seq bigint")
    stored = spark.createDataFrame([], "window_start bigint, stock_id string, close double, low double, high double, volume bigint")
    plan = bars.period_bars_literal(quotes, ["seq"], stored=stored)._jdf.queryExecution().toString()
    assert "Python" not in plan.replace("PythonRDD", "") and "Pandas" not in plan


def _made_up_parts(spark, folder, files=3, lines=5):
    """Part files with made-up quotes."""
    rows = [(f"part-{f}.csv", n, f"2020-01-{f + 1:02d}T00:00:00.000Z,10,{n + 20},5,10,10,100,S{n}" if n else "Date,...") for f in range(files) for n in range(lines)]
    spark.createDataFrame(rows, "file string, line_no bigint, line string").write.parquet(f"{folder}/quote_lines.parquet")
    spark.createDataFrame([(0, "1,S1,One")], "line_no bigint, line string").write.parquet(f"{folder}/symbol_lines.parquet")
