"""Plain SQL statements of what the batch jobs return, for DuckDB.

They state each result declaratively over the input tables registered as
views under their table names (``quotes``, ``quote_lines``,
``quote_messages``, ``symbol_lines``, ``bar_store``) and serve as an
independent check of the DataFrame jobs in :mod:`quotewatch.plans.jobs`.
Timestamps are compared as instants; window starts use exact integer
arithmetic on epoch microseconds.
"""

from __future__ import annotations


def _window_start(days: int, col: str = "date") -> str:
    w = days * 86_400_000_000
    return f"((epoch_us({col}) - (((epoch_us({col}) % {w}) + {w}) % {w})) // 1000)"


def _window_end(days: int) -> str:
    return f"(window_start + {days * 86_400_000})"


# Symbol file: header (smallest line_no) skipped, lines trimmed of U+0000..U+0020,
# cut at the first two commas; the last line of a symbol wins.
SYMBOL_ENTRIES_CTE = r"""
symbol_body AS (
  SELECT line_no, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS line
  FROM symbol_lines
  WHERE line_no > (SELECT min(line_no) FROM symbol_lines)
),
symbol_entries AS (
  SELECT line_no,
         regexp_extract(line, '(?s)^[^,]*,([^,]*),(.*)$', 1) AS stock_id,
         regexp_extract(line, '(?s)^[^,]*,([^,]*),(.*)$', 2) AS title
  FROM symbol_body
  WHERE regexp_matches(line, '(?s)^[^,]*,[^,]*,')
),
symbol_titles AS (
  SELECT stock_id, arg_max(title, line_no) AS title FROM symbol_entries GROUP BY stock_id
)"""

SYMBOL_TITLES_SQL = f"WITH {SYMBOL_ENTRIES_CTE} SELECT stock_id, title FROM symbol_titles"

SYMBOL_DUPLICATES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}
SELECT stock_id, count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       arg_max(title, line_no) AS title
FROM symbol_entries GROUP BY stock_id HAVING count(*) >= 2"""

PERIOD_BARS_CTE = f"""
bars AS (
  SELECT {_window_start(30)} AS window_start, stock_id, avg(close) AS close, min(low) AS low,
         max(high) AS high, CAST(sum(volume) AS BIGINT) AS volume
  FROM quotes GROUP BY ALL
)"""

PERIOD_BARS_SQL = f"WITH {PERIOD_BARS_CTE} SELECT * FROM bars"

TITLED_BARS_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {PERIOD_BARS_CTE}
SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
FROM bars b LEFT JOIN symbol_titles t USING (stock_id)"""

LATEST_BARS_FROM_QUOTES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {PERIOD_BARS_CTE},
titled AS (
  SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
  FROM bars b LEFT JOIN symbol_titles t USING (stock_id)
)
SELECT CAST(row_number() OVER (ORDER BY window_start DESC, stock_id ASC) AS INTEGER) AS rank, *
FROM titled ORDER BY window_start DESC, stock_id ASC LIMIT 50"""


def _literal_volume(col: str = "volume") -> str:
    f = f"CAST({col} AS FLOAT)"
    return (
        f"(CASE WHEN {f} >= 2147483648 THEN 2147483647 WHEN {f} <= -2147483648 THEN -2147483648 "
        f"ELSE CAST(trunc({f}) AS INTEGER) END)"
    )


def _wrapped(sum_expr: str) -> str:
    u = f"((({sum_expr}) % 4294967296 + 4294967296) % 4294967296)"
    return f"CAST(CASE WHEN {u} >= 2147483648 THEN {u} - 4294967296 ELSE {u} END AS INTEGER)"


def _literal_bars(source: str, order: str, typed32: bool) -> str:
    c = "close" if typed32 else "CAST(close AS FLOAT)"
    lo = "low" if typed32 else "CAST(low AS FLOAT)"
    hi = "high" if typed32 else "CAST(high AS FLOAT)"
    v = "volume" if typed32 else _literal_volume()
    return f"""
literal_bars AS (
  SELECT {_window_start(30)} AS window_start, stock_id,
         list_reduce(list({c} ORDER BY {order}), lambda a, x: CAST((a + x) / 2 AS FLOAT), CAST(0 AS FLOAT)) AS close,
         least(min({lo}), CAST(0 AS FLOAT)) AS low,
         greatest(max({hi}), CAST(0 AS FLOAT)) AS high,
         {_wrapped(f"sum(CAST({v} AS BIGINT))")} AS volume
  FROM {source} GROUP BY ALL
)"""


PERIOD_BARS_LITERAL_SQL = f"WITH {_literal_bars('quotes', 'seq', False)} SELECT * FROM literal_bars"

TITLED_BARS_LITERAL_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {_literal_bars('quotes', 'seq', False)}
SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
FROM literal_bars b LEFT JOIN symbol_titles t USING (stock_id)"""


def _ranges_cte(source: str = "quotes", days: int = 7, name: str = "ranges") -> str:
    return f"""
{name} AS (
  SELECT window_start, {_window_end(days)} AS window_end, stock_id, min_low, max_high,
         CASE WHEN max_high <> 0 THEN (max_high - min_low) / max_high END AS fluctuation
  FROM (SELECT {_window_start(days)} AS window_start, stock_id, min(low) AS min_low, max(high) AS max_high
        FROM {source} GROUP BY ALL)
)"""


PRICE_RANGES_SQL = f"WITH {_ranges_cte()} SELECT * FROM ranges"


def _anomalies_sql(source: str = "quotes", days: int = 7, percent: float = 40, extra_ctes: str = "") -> str:
    limit = float(percent) / 100.0
    return f"""WITH {extra_ctes}{SYMBOL_ENTRIES_CTE}, {_ranges_cte(source, days)}
SELECT r.window_start, r.window_end, r.stock_id, t.title, r.min_low, r.max_high, r.fluctuation
FROM ranges r LEFT JOIN symbol_titles t USING (stock_id)
WHERE r.fluctuation > {limit!r}"""


ANOMALIES_SQL = _anomalies_sql()
ANOMALIES_CUSTOM_SQL = _anomalies_sql(days=14, percent=12.5)

LITERAL_RANGES_CTE = f"""
literal_ranges AS (
  SELECT window_start, {_window_end(7)} AS window_end, stock_id, min_low, max_high,
         CASE WHEN max_high <> 0 THEN CAST(CAST(max_high - min_low AS FLOAT) / max_high AS FLOAT)
              WHEN min_low < 0 THEN CAST('inf' AS FLOAT)
              ELSE CAST('nan' AS FLOAT) END AS fluctuation
  FROM (SELECT {_window_start(7)} AS window_start, stock_id,
               least(min(CAST(low AS FLOAT)), CAST(0 AS FLOAT)) AS min_low,
               greatest(max(CAST(high AS FLOAT)), CAST(0 AS FLOAT)) AS max_high
        FROM quotes GROUP BY ALL)
)"""

PRICE_RANGES_LITERAL_SQL = f"WITH {LITERAL_RANGES_CTE} SELECT * FROM literal_ranges"

ANOMALIES_LITERAL_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {LITERAL_RANGES_CTE}
SELECT r.window_start, r.window_end, r.stock_id, t.title, r.min_low, r.max_high, r.fluctuation
FROM literal_ranges r LEFT JOIN symbol_titles t USING (stock_id)
WHERE NOT isnan(r.fluctuation) AND r.fluctuation > CAST(0.4 AS FLOAT)"""

ANOMALY_THRESHOLD_SWEEP_SQL = f"""WITH {_ranges_cte()}
SELECT CAST(p AS INTEGER) AS percent,
       (SELECT count(*) FROM ranges) AS windows,
       (SELECT count(*) FROM ranges WHERE fluctuation > p / 100.0) AS flagged
FROM range(10, 100, 10) AS t(p)"""

ANOMALY_WINDOW_SWEEP_SQL = " UNION ALL ".join(
    f"""(WITH {_ranges_cte(days=d)} SELECT CAST({d} AS INTEGER) AS days, count(*) AS windows,
        count(*) FILTER (WHERE fluctuation > 0.4) AS flagged FROM ranges)"""
    for d in (1, 2, 5, 7, 14, 30)
)

ANOMALY_COUNTS_PER_SYMBOL_SQL = f"""WITH {_ranges_cte()}
SELECT stock_id, count(*) AS windows, count(*) FILTER (WHERE fluctuation > 0.4) AS flagged,
       max(fluctuation) AS max_fluctuation,
       min(window_start) FILTER (WHERE fluctuation > 0.4) AS first_flagged_start
FROM ranges GROUP BY stock_id"""

VOLUME_BY_SYMBOL_SQL = """
SELECT stock_id, count(*) AS quotes, CAST(sum(volume) AS BIGINT) AS volume,
       min(date) AS first_date, max(date) AS last_date
FROM quotes GROUP BY stock_id"""

UNTITLED_SYMBOLS_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}
SELECT stock_id, count(*) AS quotes, min(date) AS first_date, max(date) AS last_date
FROM quotes WHERE stock_id NOT IN (SELECT stock_id FROM symbol_titles)
GROUP BY stock_id"""

UPSERT_BARS_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {PERIOD_BARS_CTE},
fresh AS (
  SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
  FROM bars b LEFT JOIN symbol_titles t USING (stock_id)
),
stored AS (SELECT DISTINCT * FROM bar_store)
SELECT coalesce(s.window_start, f.window_start) AS window_start,
       coalesce(s.stock_id, f.stock_id) AS stock_id,
       CASE WHEN s.stock_id IS NOT NULL THEN s.title ELSE f.title END AS title,
       CASE WHEN f.stock_id IS NOT NULL THEN f.close ELSE s.close END AS close,
       CASE WHEN f.stock_id IS NOT NULL THEN f.low ELSE s.low END AS low,
       CASE WHEN f.stock_id IS NOT NULL THEN f.high ELSE s.high END AS high,
       CASE WHEN f.stock_id IS NOT NULL THEN f.volume ELSE s.volume END AS volume
FROM stored s FULL OUTER JOIN fresh f
  ON s.window_start = f.window_start AND s.stock_id = f.stock_id"""

UPSERT_CHANGES_SQL = f"""WITH {SYMBOL_ENTRIES_CTE}, {PERIOD_BARS_CTE},
stored AS (SELECT DISTINCT window_start, stock_id, close, low, high, volume FROM bar_store)
SELECT coalesce(s.window_start, b.window_start) AS window_start,
       coalesce(s.stock_id, b.stock_id) AS stock_id,
       CASE WHEN s.stock_id IS NULL THEN 'insert'
            WHEN b.stock_id IS NULL THEN 'keep'
            WHEN s.close IS NOT DISTINCT FROM b.close AND s.low IS NOT DISTINCT FROM b.low
                 AND s.high IS NOT DISTINCT FROM b.high AND s.volume IS NOT DISTINCT FROM b.volume THEN 'same'
            ELSE 'update' END AS action,
       s.close AS stored_close, b.close AS fresh_close, s.volume AS stored_volume, b.volume AS fresh_volume
FROM stored s FULL OUTER JOIN bars b ON s.window_start = b.window_start AND s.stock_id = b.stock_id"""

LATE_QUOTES_SQL = f"""
WITH once AS (SELECT seq, any_value(stock_id) AS stock_id, any_value(date) AS date FROM quotes GROUP BY seq),
seen AS (
  SELECT *, max(date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m FROM once
),
flags AS (
  SELECT seq, stock_id, date,
         coalesce(({_window_start(30)} + {30 * 86_400_000}) * 1000 <= epoch_us(m) - 86400000000, false) AS late_bar,
         coalesce(({_window_start(7)} + {7 * 86_400_000}) * 1000 <= epoch_us(m) - 86400000000, false) AS late_range
  FROM seen
)
SELECT * FROM flags WHERE late_bar OR late_range"""

REPLAY_PARTS_SQL = """
SELECT row_number() OVER (ORDER BY file, line_no) AS pos, file, line_no,
       split_part(line, ',', 1) AS msg_key, line AS msg_value
FROM quote_lines WHERE line_no > 0"""


def _checked(source: str, line: str, keys: str, literal: bool = False) -> str:
    """Typed fields and reject reason of each line (see the validation rules)."""
    num = r"'^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$'"

    def dbl(i: int) -> str:
        d = f"TRY_CAST(trim(t[{i}], ' \t\n\r\f' || chr(11)) AS DOUBLE)"
        return f"(CASE WHEN regexp_matches(t[{i}], {num}) AND abs({d}) <= 1.7976931348623157e308 THEN {d} END)"

    def flt(i: int) -> str:
        f = f"TRY_CAST(trim(t[{i}], ' \t\n\r\f' || chr(11)) AS FLOAT)"
        return f"(CASE WHEN {dbl(i)} IS NOT NULL AND abs({f}) <= CAST(3.4028234663852886e38 AS FLOAT) THEN {f} END)"

    vol_long = f"TRY_CAST(trunc({dbl(7)}) AS BIGINT)"
    vol_f = f"TRY_CAST(trim(t[7], ' \t\n\r\f' || chr(11)) AS FLOAT)"
    if literal:
        prices = ", ".join(f"{flt(i)} AS {n}" for i, n in enumerate(["open", "high", "low", "close", "adjusted_close"], 2))
        volume = (
            f"(CASE WHEN {vol_long} IS NULL THEN NULL WHEN {vol_f} >= 2147483648 THEN 2147483647 "
            f"WHEN {vol_f} <= -2147483648 THEN -2147483648 ELSE CAST(trunc({vol_f}) AS INTEGER) END)"
        )
    else:
        prices = ", ".join(f"{dbl(i)} AS {n}" for i, n in enumerate(["open", "high", "low", "close", "adjusted_close"], 2))
        volume = vol_long
    date = (
        "(CASE WHEN regexp_matches(t[1], '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z$') "
        "THEN timezone('UTC', try_strptime(t[1], '%Y-%m-%dT%H:%M:%S.%gZ')) END)"
    )
    return f"""
tokens AS (
  SELECT {keys}, {line} AS src_line, string_split(regexp_replace({line}, ',+$', ''), ',') AS t FROM {source}
),
typed AS (
  SELECT {keys}, src_line, t, {date} AS date, {prices}, {volume} AS volume, t[8] AS stock_id FROM tokens
),
checked AS (
  SELECT *, CASE WHEN len(t) <> 8 THEN 'field_count'
                 WHEN list_contains(t, '') THEN 'empty_field'
                 WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
                      OR adjusted_close IS NULL OR volume IS NULL THEN 'bad_number'
                 WHEN date IS NULL THEN 'bad_date' END AS reason
  FROM typed
)"""


_QUOTE_COLS = "date, open, high, low, close, adjusted_close, volume, stock_id"
_LINES = "(SELECT * FROM quote_lines WHERE line_no > 0)"

PARSE_QUOTE_LINES_SQL = (
    f"WITH {_checked(_LINES, 'line', 'file, line_no')} SELECT file, line_no, {_QUOTE_COLS} FROM checked WHERE reason IS NULL"
)
PARSE_QUOTE_LINES_LITERAL_SQL = (
    f"WITH {_checked(_LINES, 'line', 'file, line_no', literal=True)} "
    f"SELECT file, line_no, {_QUOTE_COLS} FROM checked WHERE reason IS NULL"
)
REJECT_QUOTE_LINES_SQL = (
    f"WITH {_checked(_LINES, 'line', 'file, line_no')} "
    "SELECT file, line_no, src_line AS line, reason FROM checked WHERE reason IS NOT NULL"
)
PARSE_QUOTE_MESSAGES_SQL = (
    f"WITH {_checked('quote_messages', 'msg_value', 'msg_partition, msg_offset')} "
    f"SELECT msg_partition, msg_offset, {_QUOTE_COLS} FROM checked WHERE reason IS NULL"
)
REJECT_QUOTE_MESSAGES_SQL = (
    f"WITH {_checked('quote_messages', 'msg_value', 'msg_partition, msg_offset')} "
    "SELECT msg_partition, msg_offset, src_line AS msg_value, reason FROM checked WHERE reason IS NOT NULL"
)
QUOTE_VALIDATION_SUMMARY_SQL = f"""WITH {_checked('quote_lines', 'line', 'file, line_no')}
SELECT file, count(*) AS lines, count(*) FILTER (WHERE line_no > 0) AS data_lines,
       count(*) FILTER (WHERE line_no > 0 AND reason IS NULL) AS accepted,
       count(*) FILTER (WHERE line_no > 0 AND reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE line_no > 0 AND reason = 'empty_field') AS empty_field,
       count(*) FILTER (WHERE line_no > 0 AND reason = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE line_no > 0 AND reason = 'bad_date') AS bad_date
FROM checked GROUP BY file"""


def _bars_from(checked_cte: str) -> str:
    return f"""WITH {checked_cte}, {SYMBOL_ENTRIES_CTE},
accepted AS (SELECT {_QUOTE_COLS} FROM checked WHERE reason IS NULL),
bars AS (
  SELECT {_window_start(30)} AS window_start, stock_id, avg(close) AS close, min(low) AS low,
         max(high) AS high, CAST(sum(volume) AS BIGINT) AS volume
  FROM accepted GROUP BY ALL
)
SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
FROM bars b LEFT JOIN symbol_titles t USING (stock_id)"""


BARS_FROM_LINES_SQL = _bars_from(_checked(_LINES, "line", "file, line_no"))
BARS_FROM_MESSAGES_SQL = _bars_from(_checked("quote_messages", "msg_value", "msg_partition, msg_offset"))

ANOMALIES_FROM_LINES_SQL = _anomalies_sql(
    source="(SELECT * FROM checked WHERE reason IS NULL)",
    extra_ctes=_checked(_LINES, "line", "file, line_no") + ",",
)
ANOMALIES_FROM_MESSAGES_SQL = _anomalies_sql(
    source="(SELECT * FROM checked WHERE reason IS NULL)",
    extra_ctes=_checked("quote_messages", "msg_value", "msg_partition, msg_offset") + ",",
)

BARS_FROM_LINES_LITERAL_SQL = f"""WITH {_checked(_LINES, 'line', 'file, line_no', literal=True)}, {SYMBOL_ENTRIES_CTE},
{_literal_bars('(SELECT * FROM checked WHERE reason IS NULL)', 'file, line_no', True)}
SELECT b.window_start, b.stock_id, t.title, b.close, b.low, b.high, b.volume
FROM literal_bars b LEFT JOIN symbol_titles t USING (stock_id)"""

_RESULT = r"'^Result\((-?[0-9]+),(-?[0-9]+),([^,]*),(.*),([^,]*),([^,]*),([^,]*)\)$'"
_QUOTE = (
    r"'^StockPrice\([A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2}) (\S+) (-?[0-9]+),"
    r"([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),([^,]*),(.*)\)$'"
)


def _g(pattern: str, i: int) -> str:
    return f"regexp_extract(msg_value, {pattern}, {i})"


def _nn(expr: str) -> str:
    return f"CASE WHEN {expr} <> 'null' THEN {expr} END"


PARSE_ALERT_RESULTS_SQL = f"""
SELECT msg_partition, msg_offset,
       CAST({_g(_RESULT, 1)} AS BIGINT) AS window_start,
       CAST({_g(_RESULT, 2)} AS BIGINT) AS window_end,
       {_g(_RESULT, 3)} AS stock_id,
       {_nn(_g(_RESULT, 4))} AS title,
       TRY_CAST({_nn(_g(_RESULT, 5))} AS DOUBLE) AS min_low,
       TRY_CAST({_nn(_g(_RESULT, 6))} AS DOUBLE) AS max_high,
       TRY_CAST({_nn(_g(_RESULT, 7))} AS DOUBLE) AS fluctuation
FROM alert_messages WHERE regexp_matches(msg_value, {_RESULT})"""

_QUOTE_PARTS = "['mon', 'day', 'hms', 'zone', 'yr', 'o', 'h', 'l', 'c', 'a', 'v', 'sym']"


def _np(field: str, kind: str) -> str:
    return f"TRY_CAST(CASE WHEN p.{field} <> 'null' THEN p.{field} END AS {kind})"


PARSE_ALERT_QUOTES_SQL = f"""
SELECT msg_partition, msg_offset,
       timezone('UTC', strptime(p.yr || ' ' || p.mon || ' ' || p.day || ' ' || p.hms, '%Y %b %d %H:%M:%S')) AS date,
       {_np('o', 'DOUBLE')} AS open, {_np('h', 'DOUBLE')} AS high, {_np('l', 'DOUBLE')} AS low,
       {_np('c', 'DOUBLE')} AS close, {_np('a', 'DOUBLE')} AS adjusted_close, {_np('v', 'BIGINT')} AS volume,
       p.sym AS stock_id
FROM (SELECT msg_partition, msg_offset, regexp_extract(msg_value, {_QUOTE}, {_QUOTE_PARTS}) AS p
      FROM alert_messages WHERE regexp_matches(msg_value, {_QUOTE}))"""

# Query name -> statement of its result.
BY_QUERY = {
    "symbol_titles": SYMBOL_TITLES_SQL,
    "symbol_duplicates": SYMBOL_DUPLICATES_SQL,
    "period_bars": PERIOD_BARS_SQL,
    "period_bars_literal": PERIOD_BARS_LITERAL_SQL,
    "titled_bars": TITLED_BARS_SQL,
    "titled_bars_literal": TITLED_BARS_LITERAL_SQL,
    "latest_bars_from_quotes": LATEST_BARS_FROM_QUOTES_SQL,
    "price_ranges": PRICE_RANGES_SQL,
    "price_ranges_literal": PRICE_RANGES_LITERAL_SQL,
    "anomalies": ANOMALIES_SQL,
    "anomalies_custom": ANOMALIES_CUSTOM_SQL,
    "anomalies_literal": ANOMALIES_LITERAL_SQL,
    "anomaly_threshold_sweep": ANOMALY_THRESHOLD_SWEEP_SQL,
    "anomaly_window_sweep": ANOMALY_WINDOW_SWEEP_SQL,
    "anomaly_counts_per_symbol": ANOMALY_COUNTS_PER_SYMBOL_SQL,
    "volume_by_symbol": VOLUME_BY_SYMBOL_SQL,
    "untitled_symbols": UNTITLED_SYMBOLS_SQL,
    "upsert_bars": UPSERT_BARS_SQL,
    "upsert_changes": UPSERT_CHANGES_SQL,
    "late_quotes": LATE_QUOTES_SQL,
    "replay_parts": REPLAY_PARTS_SQL,
    "parse_quote_lines": PARSE_QUOTE_LINES_SQL,
    "parse_quote_lines_literal": PARSE_QUOTE_LINES_LITERAL_SQL,
    "reject_quote_lines": REJECT_QUOTE_LINES_SQL,
    "parse_quote_messages": PARSE_QUOTE_MESSAGES_SQL,
    "reject_quote_messages": REJECT_QUOTE_MESSAGES_SQL,
    "quote_validation_summary": QUOTE_VALIDATION_SUMMARY_SQL,
    "bars_from_lines": BARS_FROM_LINES_SQL,
    "bars_from_messages": BARS_FROM_MESSAGES_SQL,
    "bars_from_lines_literal": BARS_FROM_LINES_LITERAL_SQL,
    "anomalies_from_lines": ANOMALIES_FROM_LINES_SQL,
    "anomalies_from_messages": ANOMALIES_FROM_MESSAGES_SQL,
    "parse_alert_results": PARSE_ALERT_RESULTS_SQL,
    "parse_alert_quotes": PARSE_ALERT_QUOTES_SQL,
}
