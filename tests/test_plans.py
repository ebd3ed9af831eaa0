"""Physical plans: pushed-down scans, broadcast lookups, no Python evaluation."""

import pytest

from quotewatch.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("name", ["period_bars", "titled_bars", "price_ranges", "anomalies", "parse_quote_lines",
                                  "untitled_symbols", "anomaly_window_sweep", "period_bars_literal"])
def test_no_python_evaluation(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in p and "PythonUDF" not in p and "FlatMapGroupsInPandas" not in p


def test_titles_are_broadcast(spark, folder):
    p = plan(jobs.titled_bars(spark, folder))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_bars_read_only_needed_columns(spark, folder):
    p = plan(jobs.period_bars(spark, folder))
    schema = p.split("ReadSchema: struct<")[1].split(">")[0]
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"date", "low", "high", "close", "volume", "stock_id"}


def test_header_filter_is_pushed_to_the_scan(spark, folder):
    p = plan(jobs.parse_quote_lines(spark, folder))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,0)]" in p


def test_bars_use_partial_aggregation_and_one_shuffle(spark, folder):
    df = jobs.period_bars(spark, folder)
    p = df._jdf.queryExecution().sparkPlan().toString()
    assert "partial_avg" in p and "partial_min" in p
    executed = plan(df)
    assert executed.count("Exchange hashpartitioning") <= 1


def test_titled_literal_bars_shuffle_quotes_once(spark, folder):
    p = plan(jobs.titled_bars_literal(spark, folder))
    quotes, titles = p.split("BroadcastExchange")
    assert quotes.count("Exchange hashpartitioning(window_start") == 1 == quotes.count("Exchange")
    assert "symbol_lines" in titles and "BroadcastHashJoin" in quotes
