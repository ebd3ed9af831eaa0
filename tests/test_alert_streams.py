"""Streams around range alerts against plain SQL and row-by-row versions."""

import datetime as dt
import random

import pytest
from compare import duck, same_rows
from pyspark.sql import functions as F

from quotewatch.operators.alerts import LATEST_ALERT, merge_alerts, range_alerts
from quotewatch.plans import jobs, upkeep_sql
from quotewatch.sources.merged import MergedTable
from quotewatch.sources.topic import FileTopic
from quotewatch.streaming import alerts


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(upkeep_sql.BY_STREAM))
def test_matches_sql(spark, data_root, name, scale):
    folder = f"{data_root}/{scale}"
    got = [tuple(r) for r in getattr(alerts, name)(spark, folder, steps=3).collect()]
    ok, msg = same_rows(got, duck(folder).execute(upkeep_sql.BY_STREAM[name]).fetchall())
    assert got and ok, msg


WEEK = 7 * 86_400_000


def first_alerts_one_by_one(quotes):
    """The quote that lifts each range above 0.4, from a plain loop."""
    latest, state, found = None, {}, {}
    for seq, date, symbol, low, high in sorted(set(quotes)):
        ms = (date - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        key = (ms // WEEK * WEEK, symbol)
        if latest is None or key[0] + WEEK + 86_400_000 > latest:
            lo, hi = state.get(key, (low, high))
            lo, hi = state[key] = min(lo, low), max(hi, high)
            if hi != 0 and (hi - lo) / hi > 0.4:
                found.setdefault(key, (seq, lo, hi))
        latest = ms if latest is None else max(latest, ms)
    return found


def test_early_alerts_in_any_batches(spark, tmp_path):
    """Quotes made up for the test: late ones, copies, negative prices and ranges that fall back."""
    rng = random.Random(3)
    start = dt.datetime(1969, 12, 1)
    quotes = []
    for seq in range(600):
        day = seq // 12 - rng.choice([0, 0, 0, 1, 3, 9, 20])
        low = rng.choice([-1.0, 0.0, 5.0, 6.0, 7.0, 8.0, 9.0, 9.0, 9.0])
        quotes.append((seq, start + dt.timedelta(days=day, hours=rng.choice([0, 5])), rng.choice("HHHHab"), low, rng.choice([-2.0, 0.0, 9.0, 9.5, 10.0, 14.0])))
    quotes += quotes[::50]
    want = first_alerts_one_by_one(quotes)
    df = spark.createDataFrame(quotes, "seq bigint, date timestamp, stock_id string, low double, high double")
    side = spark.createDataFrame([("H", "Hot")], "stock_id string, title string")
    for n, cuts in enumerate([[600], [100, 101, 350, 600]]):
        topic = FileTopic(spark, str(tmp_path / f"topic{n}"))
        write = alerts.early_alert_writer(topic, side, str(tmp_path / f"checkpoint{n}"), fold_every=2)
        for batch, (low, high) in enumerate(zip([0, *cuts], cuts)):
            part = df.filter((F.col("seq") >= low) & (F.col("seq") < high))
            write(part, batch)
            if batch == 1:
                write(part, batch)  # The batch again, after a restart.
        got = {(r.window_start, r.stock_id): (r.seq, r.min_low, r.max_high) for r in topic.read(alerts.EARLY_ALERT).collect()}
        assert got == want and len(want) > 5


def test_early_alerts_read_each_batch_twice(spark, tmp_path):
    """Quotes made up for the test.  One pass finds the late ones, one reads all others."""
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    rows = [(n, dt.datetime(2020, 1, 1 + n // 10), f"S{n % 7}", 9.0 - n % 7, 10.0) for n in range(200)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(counted), "seq bigint, date timestamp, stock_id string, low double, high double")
    topic = FileTopic(spark, str(tmp_path / "topic"))
    write = alerts.early_alert_writer(topic, spark.createDataFrame([], "stock_id string, title string"), str(tmp_path / "checkpoint"))
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    write(batch, 0)
    assert reads.value == 2 * len(rows) and topic.read(alerts.EARLY_ALERT).count() > 5
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached


def test_early_alerts_of_odd_batches(spark, tmp_path):
    """Quotes made up for the test: without symbol, date or prices, and a batch without any."""
    day = lambda n: dt.datetime(2020, 1, n)
    batches = [
        [(1, day(3), None, 1.0, 10.0), (2, None, "A", 1.0, 10.0), (3, day(3), "A", None, 10.0), (3, day(3), "A", None, 10.0), (4, day(3), "", 9.0, None)],
        [],
        [(5, day(4), "A", 5.0, None), (6, day(4), "", None, 20.0), (7, day(20), "B", 9.0, 10.0)],
        [(8, day(4), "C", 1.0, 10.0), (9, day(20), "B", 1.0, 1.0)],
    ]
    topic = FileTopic(spark, str(tmp_path / "topic"))
    write = alerts.early_alert_writer(topic, spark.createDataFrame([("A", "One")], "stock_id string, title string"), str(tmp_path / "checkpoint"))
    for n, rows in enumerate(batches):
        write(spark.createDataFrame(rows, "seq bigint, date timestamp, stock_id string, low double, high double"), n)
    got = {(r.stock_id, r.title, r.seq, r.min_low, r.max_high) for r in topic.read(alerts.EARLY_ALERT).collect()}
    assert got == {("A", "One", 5, 5.0, 10.0), ("", None, 6, 9.0, 20.0), ("B", None, 9, 1.0, 10.0)}


def test_every_anomaly_has_an_early_alert_without_late_quotes(spark, data_root, tmp_path):
    quotes = spark.read.parquet(f"{data_root}/sf0.001/quotes.parquet").withColumn("seq", F.unix_micros("date"))
    quotes.write.parquet(str(tmp_path / "quotes.parquet"))
    spark.read.parquet(f"{data_root}/sf0.001/symbol_lines.parquet").write.parquet(str(tmp_path / "symbol_lines.parquet"))
    keys = lambda df: {(r.window_start, r.stock_id) for r in df.collect()}
    assert keys(jobs.anomalies(spark, str(tmp_path))) <= keys(alerts.early_alerts(spark, str(tmp_path), steps=2))


def test_alert_texts_that_are_whole(spark):
    """Alert texts made up for the test."""
    texts = {
        "Result(0,604800000,ABC,A, B, and C,1.0,2.0,0.5)": ("ABC", "A, B, and C", 0.5),
        "Result(-5,1,a ,,1,-2.,5e-1)": ("a ", "", 0.5),
        "Result(0,1,,null,.1,2.0E3,0.5)": ("", None, 0.5),
        "Result(0,1,ABC,two\nlines),1,2,3)": ("ABC", "two\nlines)", 3.0),
    }
    bad = [
        "Result(0,1,ABC,1.0,2.0,0.5)", "Result(0,1,ABC,t,1.0,2.0,NaN)", "Result(0,1,ABC,t,1.0,1e999,0.5)", "Result(0.0,1,ABC,t,1,2,0.5)",
        "Result(99999999999999999999,1,ABC,t,1,2,0.5)", "Result(0,1,ABC,t,1,2,0.5) ", "result(0,1,ABC,t,1,2,0.5)", "Result(0,1,ABC,t,1,2,0.5d)",
        "Result()", "Result(", "", None, "Result(0,1,ABC,t,null,2,0.5)", "Result( 0,1,ABC,t,1,2,0.5)",
    ]
    rows = [(dt.datetime(2026, 1, 1), 0, n, t) for n, t in enumerate([*texts, *bad])]
    df = spark.createDataFrame(rows, "msg_time timestamp, msg_partition int, msg_offset bigint, msg_value string")
    got = {r.latest.msg_offset: (r.stock_id, r.latest.title, r.latest.fluctuation) for r in range_alerts(df).collect()}
    assert got == dict(enumerate(texts.values()))


def test_merged_table_in_batches_and_folds(spark, tmp_path):
    """Alerts made up for the test."""
    rng = random.Random(5)
    rows = [(dt.datetime(2026, 1, 1 + rng.randrange(3)), rng.randrange(2), n, f"Result(0,1,S{rng.randrange(9)},t{n},1,2,{n})") for n in range(90)]
    df = spark.createDataFrame(rows, "msg_time timestamp, msg_partition int, msg_offset bigint, msg_value string")
    alerts_so_far = MergedTable(spark, str(tmp_path / "alerts"), LATEST_ALERT, merge_alerts, fold_every=2)
    for batch in (0, 1, 1, 2, 3, 3, 4):
        alerts_so_far.put(batch, merge_alerts(range_alerts(df.filter(F.col("msg_offset") % 5 == batch))))
    want = sorted(merge_alerts(range_alerts(df)).collect(), key=str)
    assert sorted(alerts_so_far.read().collect(), key=str) == want
    half = merge_alerts(range_alerts(df.filter("msg_offset % 5 < 3")))
    assert sorted(alerts_so_far.read(3).collect(), key=str) == sorted(half.collect(), key=str)
