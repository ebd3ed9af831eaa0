"""Repairs and upkeep of the bar table against plain SQL, and the laws that they keep."""

import datetime as dt
import random

import pytest
from compare import duck, same_rows
from pyspark.sql import functions as F

from quotewatch.operators import outcomes
from quotewatch.operators.lateness import with_lateness
from quotewatch.operators.lookup import attach_titles
from quotewatch.operators.bars import period_bars
from quotewatch.plans import jobs, upkeep, upkeep_sql
from quotewatch.schemas import BAR_COLUMNS
from quotewatch.sources.store import BarStore
from quotewatch.sources.topic import FileTopic


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", sorted(upkeep_sql.BY_QUERY))
def test_matches_sql(spark, folder, name):
    got = [tuple(r) for r in getattr(upkeep, name)(spark, folder).collect()]
    ok, msg = same_rows(got, duck(folder).execute(upkeep_sql.BY_QUERY[name]).fetchall())
    assert ok, msg


def rows(df):
    return sorted(df.select(*BAR_COLUMNS).collect(), key=str)


def close_to(got, want):
    ok, msg = same_rows([tuple(r) for r in got], [tuple(r) for r in want])
    assert ok, msg


def test_repair_brings_the_stream_level_with_a_batch_run(spark, folder, tmp_path):
    q, titles = jobs.quotes(spark, folder), jobs.titles(spark, folder)
    in_time = with_lateness(q, {"late": 30}).filter("NOT late")
    store, topic = BarStore(spark, str(tmp_path / "bars")), FileTopic(spark, str(tmp_path / "alerts"), writer="repair")
    store.upsert(attach_titles(period_bars(in_time), titles))
    found = upkeep.repair_late_quotes(spark, folder, store.path, topic.path)
    close_to([tuple(r) for r in found.drop("text").collect()], duck(folder).execute(upkeep_sql.REPAIR_LATE_QUOTES_SQL).fetchall())
    close_to(rows(store.read()), rows(jobs.titled_bars(spark, folder)))
    texts = {(r.window_start, r.stock_id): r.text for r in jobs.alert_texts(spark, folder).collect()}
    alerts = found.filter("kind = 'alert'").collect()
    assert [r.text for r in alerts] == [texts[r.window_start, r.stock_id] for r in alerts]
    assert sorted(r.msg_value for r in topic.read().collect()) == sorted(r.text for r in alerts)

    before = rows(store.read())
    upkeep.repair_late_quotes(spark, folder, store.path, topic.path)
    assert rows(store.read()) == before
    assert topic.read().count() == len(alerts)


def test_nothing_to_repair_without_late_quotes(spark, tmp_path):
    """Quotes made up for the test."""
    days = [(dt.datetime(2020, 1, 1) + dt.timedelta(days=n), 1.0, 9.0, 5.0, 1, "ABC", n) for n in range(90)]
    spark.createDataFrame(days, "date timestamp, low double, high double, close double, volume bigint, stock_id string, seq bigint").write.parquet(str(tmp_path / "quotes.parquet"))
    spark.createDataFrame([(0, "Traded,Symbol,Name")], "line_no bigint, line string").write.parquet(str(tmp_path / "symbol_lines.parquet"))
    assert upkeep.repair_late_quotes(spark, str(tmp_path)).count() == 0


def test_outcomes_by_search(spark):
    """Quotes made up for the test: equal dates, long gaps, times of day, and a symbol with most of the rows."""
    rng = random.Random(6)
    start = dt.datetime(1969, 11, 1)
    quotes = [
        (rng.choice(["HOT"] * 6 + ["a", "A", "A "]), start + dt.timedelta(days=rng.randrange(200), hours=rng.choice([0, 0, 5, 23])), seq, float(rng.randrange(50)))
        for seq in range(400)
    ]
    quotes += quotes[:40]
    week = 604_800_000
    alerts = [(s, week * k, week * (k + 1), None, 0.5) for s in ["HOT", "a", "A", "A "] for k in range(-9, 22)]
    q = spark.createDataFrame(quotes, "stock_id string, date timestamp, seq bigint, close double")
    found = outcomes.alert_outcomes(spark.createDataFrame(alerts, "stock_id string, window_start bigint, window_end bigint, title string, fluctuation double"), q)

    def before(symbol, ms):
        known = [(d, seq, close) for s, d, seq, close in quotes if s == symbol and (d - dt.datetime(1970, 1, 1)).total_seconds() * 1000 < ms]
        return max(known)[2] if known else None

    got = {(r.stock_id, r.window_start): (r.close_before, r.close_at, r.close_later) for r in found.collect()}
    assert got == {(s, a): (before(s, a), before(s, b), before(s, b + 30 * 86_400_000)) for s, a, b, *_ in alerts}


COLS = "window_start bigint, stock_id string, title string, close double, low double, high double, volume bigint"


def bar(spark, symbol, title, price):
    return spark.createDataFrame([(0, symbol, title, price, price, price, int(price))], COLS)


def test_refreshed_titles_outlast_upserts_and_compactions(spark, tmp_path):
    """Titles made up for the test."""
    store = BarStore(spark, str(tmp_path / "bars"))
    early = store.claim()
    for symbol in ("A", "B", "C"):
        store.upsert(bar(spark, symbol, f"old {symbol}", 1.0))
    names = lambda *pairs: spark.createDataFrame(pairs, "stock_id string, title string")
    store.refresh_titles(names(("A", "new A"), ("B", ""), ("c", "other")))
    store.upsert(bar(spark, "A", "upserted", 2.0))
    expected = [(0, "A", "new A", 2.0), (0, "B", "", 1.0), (0, "C", "old C", 1.0)]
    content = lambda: sorted((r.window_start, r.stock_id, r.title, r.close) for r in store.read().collect())
    assert content() == expected
    store.refresh_titles(names(("A", "new A"), ("B", "")))
    assert content() == expected
    store.compact()
    store.upsert(bar(spark, "B", "upserted", 3.0))
    store.upsert(bar(spark, "A", "claimed early", 9.0), early)
    expected[1] = (0, "B", "", 3.0)
    assert content() == expected
    store.refresh_titles(names(("A", "newest A")))
    assert content()[0] == (0, "A", "newest A", 2.0)


def test_compaction_in_steps_and_beside_an_upsert(spark, data_root, tmp_path):
    versions = spark.read.parquet(f"{data_root}/odd/bar_versions.parquet")
    middle = versions.select(F.percentile_approx("version", 0.5)).first()[0]
    want = rows(upkeep.bar_store_compaction(spark, f"{data_root}/odd"))
    store = BarStore(spark, str(tmp_path / "steps"))
    store.load(versions.filter(F.col("version") <= middle))
    store.compact()
    store.load(versions.filter(F.col("version") > middle))
    assert rows(store.read()) == want
    reader = store.rows()
    slow = store.claim()
    last = store.compact()
    assert store.live_versions() == [last]
    # An upsert that was under way during the compaction counts once it commits.
    store.upsert(bar(spark, "LATE", "t", 1.0), slow)
    assert store.live_versions() == [slow, last]
    assert len(rows(store.read())) == len(want) + 1
    store.compact()
    assert len(rows(store.read())) == len(want) + 1
    # A reader that began before sees the table as it was.
    assert reader.select("window_start", "stock_id").distinct().count() == len(want)


def test_resumed_replay_sends_each_line_once(spark, folder, tmp_path):
    topic = FileTopic(spark, str(tmp_path / "topic"))
    sent = upkeep.resume_replay(spark, folder, topic.path).collect()
    assert sent
    held = topic.read().groupBy("msg_value").agg(F.count("*").alias("held"))
    due = spark.read.parquet(f"{folder}/quote_lines.parquet").filter("line_no > 0").groupBy(F.col("line").alias("msg_value")).agg(F.count("*").alias("due"))
    assert due.join(held, "msg_value", "left").filter("coalesce(held, 0) < due").count() == 0
    assert upkeep.resume_replay(spark, folder, topic.path).count() == 0


def test_resumed_replay_of_a_text_with_most_lines(spark, tmp_path):
    """Lines made up for the test; one text stands on most of them, and half of its copies were sent."""
    lines = [(f"part-{n // 100}", n % 100, "same" if n % 5 else f"line {n}") for n in range(500)]
    spark.createDataFrame(lines, "file string, line_no bigint, line string").write.parquet(str(tmp_path / "quote_lines.parquet"))
    messages = [(0, n, "same", "same") for n in range(200)] + [(0, 200, "x", "line 35"), (0, 201, "x", "other")]
    spark.createDataFrame(messages, "msg_partition int, msg_offset bigint, msg_key string, msg_value string").write.parquet(str(tmp_path / "quote_messages.parquet"))
    due = [l for l in lines if l[1] > 0]
    want = [l for l in due if l[2] not in ("same", "line 35")] + [l for l in due if l[2] == "same"][200:]
    got = upkeep.resume_replay(spark, str(tmp_path)).collect()
    assert sorted((r.file, r.line_no, r.msg_value) for r in got) == sorted(want)


def test_rebuilt_bars_do_not_count_replayed_lines_twice(spark, folder, tmp_path):
    """With an empty topic, and with one that holds every line, the bars are those of the part files."""
    want = [tuple(r) for r in jobs.bars_from_lines(spark, folder).select(*BAR_COLUMNS).collect()]
    lines = spark.read.parquet(f"{folder}/quote_lines.parquet")
    symbols = spark.read.parquet(f"{folder}/symbol_lines.parquet")
    store = BarStore(spark, str(tmp_path / "bars"))
    store.upsert(bar(spark, "GONE", "t", 1.0))
    for name, held in (("empty", "false"), ("all", "line_no > 0")):
        place = str(tmp_path / name)
        lines.write.parquet(f"{place}/quote_lines.parquet")
        symbols.write.parquet(f"{place}/symbol_lines.parquet")
        lines.filter(held).select(F.col("line").alias("msg_value")).write.parquet(f"{place}/quote_messages.parquet")
        close_to(upkeep.rebuild_bars(spark, place, store.path).collect(), want)
