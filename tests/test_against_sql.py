"""Every batch job against its plain-SQL statement in DuckDB."""

import pytest
from compare import duck, same_rows

from quotewatch.plans import expected_sql, jobs

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", sorted(expected_sql.BY_QUERY))
def test_matches_sql(spark, folder, con, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    want = con.execute(expected_sql.BY_QUERY[name]).fetchall()
    ok, msg = same_rows(got, want)
    assert ok, msg


def test_volume_laws(spark, data_root):
    folder = f"{data_root}/sf0.01"
    bars = jobs.period_bars(spark, folder).groupBy("stock_id").sum("volume").collect()
    totals = {r.stock_id: r.volume for r in jobs.volume_by_symbol(spark, folder).collect()}
    assert {r.stock_id: r["sum(volume)"] for r in bars} == totals


def test_threshold_sweep_is_monotone_and_matches_anomalies(spark, data_root):
    folder = f"{data_root}/sf0.01"
    sweep = sorted(jobs.anomaly_threshold_sweep(spark, folder).collect())
    flagged = [r.flagged for r in sweep]
    assert flagged == sorted(flagged, reverse=True)
    at40 = [r.flagged for r in sweep if r.percent == 40][0]
    assert at40 == jobs.anomalies(spark, folder).count()


def test_accepted_plus_rejected_is_every_data_line(spark, data_root):
    folder = f"{data_root}/sf0.01"
    data = spark.read.parquet(f"{folder}/quote_lines.parquet").filter("line_no > 0").count()
    assert jobs.parse_quote_lines(spark, folder).count() + jobs.reject_quote_lines(spark, folder).count() == data


def test_strict_parse_fails_on_bad_values(spark, data_root):
    from quotewatch.operators.validate import BadQuoteValue

    with pytest.raises(BadQuoteValue):
        jobs.parse_quotes_strict(spark, f"{data_root}/sf0.01").collect()


def test_alert_feed_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    feed = jobs.alert_feed(spark, folder)
    quotes = spark.read.parquet(f"{folder}/quotes.parquet").count()
    assert feed.count() == quotes + jobs.anomalies(spark, folder).count()


def test_reports(spark, data_root):
    folder = f"{data_root}/sf0.01"
    top = jobs.latest_bars_report(spark, folder).orderBy("rank").collect()
    assert [r.rank for r in top] == list(range(1, 51))
    keys = [(-r.window_start, r.stock_id.encode()) for r in top]
    assert keys == sorted(keys)
    lines = jobs.bar_report_lines(spark, folder)
    assert lines.count() == spark.read.parquet(f"{folder}/bar_store.parquet").dropDuplicates(
        ["window_start", "stock_id"]).count()
    assert all(" \t " in r.line and "volume==" in r.line for r in top)


def test_upsert_changes_cover_every_key_of_the_upserted_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    changes = jobs.upsert_changes(spark, folder)
    merged = jobs.upsert_bars(spark, folder)
    assert changes.count() == merged.count()
    keys = ["window_start", "stock_id"]
    inserted = changes.filter("action = 'insert'").select(*keys)
    assert inserted.join(merged.filter("title IS NULL OR title IS NOT NULL"), keys).count() == inserted.count()
