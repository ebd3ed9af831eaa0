"""Plain SQL statements of what the upkeep jobs return, for DuckDB."""

from __future__ import annotations

from .expected_sql import PERIOD_BARS_CTE, SYMBOL_ENTRIES_CTE, _checked, _window_end, _window_start

_RANGE = "max_high <> 0 AND (max_high - min_low) / max_high > 0.4"

LATE_CTE = f"""
once AS (SELECT DISTINCT seq, date FROM quotes),
before AS (
  SELECT seq, date, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM once
),
late AS (
  SELECT seq, coalesce({_window_start(30)} + 31 * 86400000::BIGINT <= epoch_ms(latest), false) AS late_bar,
         coalesce({_window_start(7)} + 8 * 86400000::BIGINT <= epoch_ms(latest), false) AS late_range
  FROM before
)"""

# Only kind and key and measures; the text of an alert is left to the alert texts' own statement.
REPAIR_LATE_QUOTES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {PERIOD_BARS_CTE}, {LATE_CTE},
late_keys AS (
  SELECT DISTINCT {_window_start(30)} AS window_start, stock_id FROM quotes JOIN late USING (seq) WHERE late_bar
),
every AS (
  SELECT {_window_start(7)} AS window_start, stock_id, min(low) AS min_low, max(high) AS max_high FROM quotes GROUP BY ALL
),
in_time AS (
  SELECT {_window_start(7, "quotes.date")} AS window_start, stock_id, min(low) AS min_low, max(high) AS max_high
  FROM quotes JOIN late USING (seq) WHERE NOT late_range GROUP BY ALL
)
SELECT 'bar' AS kind, window_start, stock_id, title, close, low, high, volume
FROM bars JOIN late_keys USING (window_start, stock_id) LEFT JOIN symbol_titles USING (stock_id)
UNION ALL
SELECT 'alert', window_start, stock_id, NULL, NULL, NULL, NULL, NULL
FROM (SELECT * FROM every WHERE {_RANGE} EXCEPT SELECT * FROM in_time WHERE {_RANGE})"""

ALERT_OUTCOMES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE},
ranges AS (
  SELECT {_window_start(7)} AS window_start, stock_id, min(low) AS min_low, max(high) AS max_high FROM quotes GROUP BY ALL
),
alerts AS (
  SELECT window_start, {_window_end(7)} AS window_end, stock_id, title, (max_high - min_low) / max_high AS fluctuation
  FROM ranges LEFT JOIN symbol_titles USING (stock_id) WHERE {_RANGE}
),
priced AS (SELECT stock_id, epoch_us(date) / 1000 AS ms, seq, any_value(close) AS close FROM quotes GROUP BY ALL)
SELECT window_start, window_end, stock_id, title, fluctuation,
       arg_max(close, row(ms, seq)) FILTER (ms < window_start) AS close_before,
       arg_max(close, row(ms, seq)) FILTER (ms < window_end) AS close_at,
       arg_max(close, row(ms, seq)) FILTER (ms < window_end + 2592000000) AS close_later
FROM alerts JOIN priced USING (stock_id) GROUP BY ALL"""

REFRESH_BAR_TITLES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}
SELECT b.window_start, b.stock_id, CASE WHEN t.stock_id IS NULL THEN b.title ELSE t.title END AS title, close, low, high, volume
FROM bar_store b LEFT JOIN symbol_titles t USING (stock_id)"""

BAR_STORE_COMPACTION_SQL = """
WITH ends AS (
  SELECT window_start, stock_id, min(version) AS first, max(version) AS last FROM bar_versions GROUP BY ALL
)
SELECT e.window_start, e.stock_id, f.title, l.close, l.low, l.high, l.volume
FROM ends e
JOIN bar_versions f ON f.window_start = e.window_start AND f.stock_id = e.stock_id AND f.version = e.first
JOIN bar_versions l ON l.window_start = e.window_start AND l.stock_id = e.stock_id AND l.version = e.last"""

_TEXTS = """(
  SELECT line, unnest(range(greatest(sum(f), sum(t))::BIGINT)) AS copy
  FROM (SELECT line, 1 AS f, 0 AS t FROM quote_lines WHERE line_no > 0 UNION ALL SELECT msg_value, 0, 1 FROM quote_messages)
  GROUP BY line
)"""

REBUILD_BARS_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {_checked(_TEXTS, "line", "copy")}
SELECT window_start, stock_id, title, close, low, high, volume
FROM (SELECT {_window_start(30)} AS window_start, stock_id, avg(close) AS close, min(low) AS low, max(high) AS high,
             CAST(sum(volume) AS BIGINT) AS volume
      FROM checked WHERE reason IS NULL GROUP BY ALL)
LEFT JOIN symbol_titles USING (stock_id)"""

RESUME_REPLAY_SQL = """
SELECT file, line_no, split_part(line, ',', 1) AS msg_key, line AS msg_value
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY file, line_no) AS nth FROM quote_lines WHERE line_no > 0)
LEFT JOIN (SELECT msg_value AS line, count(*) AS sent FROM quote_messages GROUP BY ALL) USING (line)
WHERE nth > coalesce(sent, 0)"""

EARLY_ALERTS_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {LATE_CTE},
running AS (
  SELECT {_window_start(7, "q.date")} AS window_start, stock_id, seq, q.date AS date,
         min(low) OVER so_far AS min_low, max(high) OVER so_far AS max_high
  FROM (SELECT DISTINCT seq, date, stock_id, low, high FROM quotes) q JOIN late USING (seq) WHERE NOT late_range
  WINDOW so_far AS (PARTITION BY {_window_start(7, "q.date")}, stock_id ORDER BY seq)
)
SELECT window_start, {_window_end(7)} AS window_end, stock_id, title, seq, date, min_low, max_high,
       (max_high - min_low) / max_high AS fluctuation
FROM running LEFT JOIN symbol_titles USING (stock_id) WHERE {_RANGE}
QUALIFY row_number() OVER (PARTITION BY window_start, stock_id ORDER BY seq) = 1"""

ALERT_TABLE_SQL = r"""
WITH cut AS (
  SELECT msg_time, msg_partition, msg_offset, string_split(msg_value[8:-2], ',') AS p
  FROM alert_messages WHERE starts_with(msg_value, 'Result(') AND ends_with(msg_value, ')')
),
typed AS (
  SELECT msg_time, msg_partition, msg_offset, TRY_CAST(p[1] AS BIGINT) AS window_start, TRY_CAST(p[2] AS BIGINT) AS window_end,
         p[3] AS stock_id, nullif(array_to_string(p[4:-4], ','), 'null') AS title,
         TRY_CAST(p[-3] AS DOUBLE) AS min_low, TRY_CAST(p[-2] AS DOUBLE) AS max_high, TRY_CAST(p[-1] AS DOUBLE) AS fluctuation
  FROM cut WHERE len(p) >= 7
)
SELECT window_start, window_end, stock_id, title, min_low, max_high, fluctuation, msg_time AS published,
       count(*) OVER (PARTITION BY window_start, window_end, stock_id) AS messages
FROM typed
WHERE window_start IS NOT NULL AND window_end IS NOT NULL AND isfinite(min_low) AND isfinite(max_high) AND isfinite(fluctuation)
QUALIFY row_number() OVER (PARTITION BY window_start, window_end, stock_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1"""

BY_QUERY = {
    "rebuild_bars": REBUILD_BARS_SQL,
    "resume_replay": RESUME_REPLAY_SQL,
    "alert_outcomes": ALERT_OUTCOMES_SQL,
    "refresh_bar_titles": REFRESH_BAR_TITLES_SQL,
    "bar_store_compaction": BAR_STORE_COMPACTION_SQL,
}

BY_STREAM = {
    "early_alerts": EARLY_ALERTS_SQL,
    "alert_table": ALERT_TABLE_SQL,
}
