"""The keyed bar table: inserts, updates that keep stored titles, idempotence."""

import uuid

from quotewatch.sources.store import BarStore, merge

COLS = "window_start bigint, stock_id string, title string, close double, low double, high double, volume bigint"


def test_upsert_keeps_first_title_and_replaces_measures(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex}"))
    assert store.read().count() == 0
    stored = spark.createDataFrame([(0, "A", None, 1.0, 1.0, 1.0, 10), (0, "B", "Bee", 2.0, 2.0, 2.0, 20)], COLS)
    fresh = spark.createDataFrame(
        [(0, "A", "Ay", 5.0, 4.0, 6.0, 3_000_000_000), (30, "C", None, 7.0, 7.0, 7.0, 70)], COLS
    )
    store.upsert(stored)
    store.upsert(fresh)
    once = sorted(store.read().collect())
    store.upsert(fresh)
    twice = sorted(store.read().collect())
    assert once == twice
    got = {(r.window_start, r.stock_id): r for r in once}
    assert len(got) == 3
    assert got[(0, "A")].title is None and got[(0, "A")].close == 5.0 and got[(0, "A")].volume == 3_000_000_000
    assert got[(0, "B")].title == "Bee" and got[(0, "B")].volume == 20
    assert got[(30, "C")].title is None
    assert sorted(merge(stored, fresh).collect()) == once


def test_compaction_keeps_content(spark, tmp_path):
    store = BarStore(spark, str(tmp_path / f"store-{uuid.uuid4().hex}"))
    store.upsert(spark.createDataFrame([(0, "A", "t", 1.0, 1.0, 1.0, 1)], COLS))
    store.upsert(spark.createDataFrame([(0, "A", "u", 2.0, 2.0, 2.0, 2)], COLS))
    before = sorted(store.read().collect())
    store.compact()
    assert sorted(store.read().collect()) == before


def test_version_that_commits_after_a_compaction_keeps_its_place(spark, tmp_path):
    plain = BarStore(spark, str(tmp_path / "a"))
    folded = BarStore(spark, str(tmp_path / "b"))
    batches = [
        spark.createDataFrame([(0, "A", "t", 1.0, 1.0, 1.0, 1), (0, "B", None, 2.0, 2.0, 2.0, 2)], COLS),
        spark.createDataFrame([(0, "A", "u", 3.0, 3.0, 3.0, 3), (30, "A", "x", 3.0, 3.0, 3.0, 3)], COLS),
        spark.createDataFrame([(30, "A", "v", 4.0, 4.0, 4.0, 4), (0, "B", "w", 5.0, 5.0, 5.0, 5)], COLS),
    ]
    for df in batches:
        plain.upsert(df)
    claims = [folded.claim() for _ in batches]
    folded.upsert(batches[0], claims[0])
    folded.upsert(batches[2], claims[2])
    last = folded.compact()
    assert folded.live_versions() == [last]
    folded.upsert(batches[1], claims[1])
    assert sorted(plain.read().collect()) == sorted(folded.read().collect())
    folded.compact()
    assert sorted(plain.read().collect()) == sorted(folded.read().collect())


def test_report_reads_only_the_newest_periods(spark, data_root, tmp_path):
    from quotewatch.plans import jobs
    from quotewatch.sources import store as bar_store

    folder = f"{data_root}/sf0.01"
    stored = bar_store.as_rows(spark.read.parquet(f"{folder}/bar_store.parquet"))
    newest = bar_store.newest_periods(stored, 50)
    assert "GreaterThanOrEqual(window_start" in newest._jdf.queryExecution().toString()
    assert 50 <= newest.select("window_start", "stock_id").distinct().count() < stored.count()
    assert bar_store.newest_periods(stored, stored.count() + 1).count() == stored.count()

    merged = bar_store.merge(spark.read.parquet(f"{folder}/bar_store.parquet"), jobs.titled_bars(spark, folder)).collect()
    want = sorted(merged, key=lambda r: (-r.window_start, r.stock_id))[:50]
    got = sorted(jobs.report_after_upsert(spark, folder).collect(), key=lambda r: r.rank)
    assert [(r.rank, r.stock_id, r.window_start, r.title, r.volume) for r in got] == [
        (n, r.stock_id, r.window_start, r.title, r.volume) for n, r in enumerate(want, 1)
    ]
