"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant computes the result of the job of the same name from the landed
tables, registered as views under their own names.  Tests run them in DuckDB
and compare with the Spark jobs.  The SQL follows the definitions directly:
window frames, QUALIFY for the newest delivery, plain joins for the request
slices; it makes no attempt at being fast.

Rounding follows the definitions: ``round`` on a DOUBLE scales, rounds halves
away from zero and scales back; half-even rounding is written as
``round_even(x * 10^n, 0) / 10^n``.  Moving means sum their frame in row order
(``list_reduce``), as the Spark window does, so rounding ties agree.
"""

from __future__ import annotations

from candela import schemas


def _isnan(c: str) -> str:
    """NaN test on the value itself; DuckDB may fold ``isnan`` from file statistics that omit NaN."""
    return f"(CAST({c} AS VARCHAR) IN ('nan', '-nan'))"


def _num(c: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN {_isnan(c)} THEN NULL ELSE {c} END"


def _ra(x: str, n: int) -> str:
    return f"(round({x}, {n}) + 0.0)"


def _re(x: str, n: int) -> str:
    s = 10**n
    return f"(round_even(({x}) * {s}, 0) / {s} + 0.0)"


def _whole(x: str) -> str:
    return f"CAST(round({_num(x)}) AS BIGINT)"


# Landed bars with NaN read as NULL.
LANDED_CLEAN = f"""
SELECT run_id, ticker, date, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('close')} AS close, {_num('adj_close')} AS adj_close, {_num('volume')} AS volume, fetched_at
FROM landed_bars
"""

LOAD_PRICE_HISTORY = f"""
SELECT run_id, ticker, date, open, high, low, close, adj_close, volume, fetched_at
FROM landed_bars
WHERE ticker IN ({", ".join(f"'{t}'" for t in schemas.WATCHLIST)})
  AND date >= DATE '2018-01-01' AND date < DATE '2027-01-01'
"""

ADJUST_OHLC = f"""
SELECT run_id, ticker, date,
       open * (adj_close / NULLIF(close, 0)) AS open,
       high * (adj_close / NULLIF(close, 0)) AS high,
       low * (adj_close / NULLIF(close, 0)) AS low,
       adj_close AS close, volume
FROM ({LANDED_CLEAN})
"""

CONFORM_PRICES = f"""
SELECT date, ticker, {_num('open')} AS open, {_num('high')} AS high, {_num('low')} AS low,
       {_num('close')} AS close, {_whole('volume')} AS volume
FROM landed_bars
"""

# Bronze without the load clock: newest delivery per ticker-day, adjusted.
BRONZE_ROWS = f"""
SELECT date, ticker,
       open * (adj_close / NULLIF(close, 0)) AS open,
       high * (adj_close / NULLIF(close, 0)) AS high,
       low * (adj_close / NULLIF(close, 0)) AS low,
       adj_close AS close,
       CAST(round(volume) AS BIGINT) AS volume
FROM ({LANDED_CLEAN})
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, run_id DESC) = 1
"""

# Silver without the recurrences: windows over the rows that have a close.
SILVER_WINDOWS = f"""
SELECT date, ticker, open, high, low, close, volume,
       {_ra('(close - lag(close) OVER w) / NULLIF(lag(close) OVER w, 0) * 100', 4)} AS daily_return_pct,
       {_ra('high - low', 4)} AS daily_range,
       {_ra('avg(volume) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)', 2)} AS avg_volume_20d,
       {_ra('list_reduce(list(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), lambda a, b: a + b)'
            ' / len(list(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))', 4)} AS sma_20,
       {_ra('list_reduce(list(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW), lambda a, b: a + b)'
            ' / len(list(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW))', 4)} AS sma_50
FROM ({BRONZE_ROWS})
WHERE close IS NOT NULL
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

GAIN_LOSS = f"""
SELECT ticker, date, change,
       CASE WHEN change > 0 THEN change WHEN change IS NOT NULL THEN 0.0 END AS gain,
       CASE WHEN change < 0 THEN -change WHEN change IS NOT NULL THEN 0.0 END AS loss
FROM (SELECT ticker, date, close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS change
      FROM ({BRONZE_ROWS}))
"""

MOVING_AVERAGES_CUSTOM = f"""
SELECT ticker, date, sma_10, sma_200, avg_volume_50,
       CASE WHEN close > sma_10 THEN 1 ELSE 0 END AS above_sma_10,
       CASE WHEN close > sma_200 THEN 1 ELSE 0 END AS above_sma_200,
       {_ra('(close - sma_10) / NULLIF(sma_10, 0) * 100', 4)} AS dist_sma_10_pct,
       {_ra('(close - sma_200) / NULLIF(sma_200, 0) * 100', 4)} AS dist_sma_200_pct
FROM (
  SELECT ticker, date, close,
         {_ra('list_reduce(list(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), lambda a, b: a + b)'
              ' / len(list(close) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW))', 4)} AS sma_10,
         {_ra('list_reduce(list(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW), lambda a, b: a + b)'
              ' / len(list(close) OVER (w ROWS BETWEEN 199 PRECEDING AND CURRENT ROW))', 4)} AS sma_200,
         {_ra('avg(volume) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)', 2)} AS avg_volume_50
  FROM ({BRONZE_ROWS})
  WHERE close IS NOT NULL
  WINDOW w AS (PARTITION BY ticker ORDER BY date))
"""

NEXT_DAY_LABEL_UNKNOWN_NULL = f"""
SELECT ticker, date, close,
       CASE WHEN lead(close) OVER w IS NULL THEN NULL
            WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS target_up_tomorrow
FROM ({SILVER_WINDOWS})
WINDOW w AS (PARTITION BY ticker ORDER BY date)
"""

GOLD_TICKER_SUMMARY = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS total_days,
       {_ra('min(close)', 2)} AS min_price, {_ra('max(close)', 2)} AS max_price,
       {_ra('avg(close)', 2)} AS avg_price,
       {_ra('avg(daily_return_pct)', 4)} AS avg_daily_return,
       {_ra('stddev_samp(daily_return_pct)', 4)} AS volatility,
       {_ra('CAST(sum(volume) AS DOUBLE) / count(*)', 0)} AS avg_daily_volume
FROM ({SILVER_WINDOWS})
WHERE daily_return_pct IS NOT NULL
GROUP BY ticker
"""

GOLD_ML_FEATURES = f"""
SELECT date, ticker, close, daily_return_pct, daily_range, avg_volume_20d, sma_20, sma_50,
       CASE WHEN close > sma_20 THEN 1 ELSE 0 END AS above_sma20,
       CASE WHEN close > sma_50 THEN 1 ELSE 0 END AS above_sma50,
       {_ra('(close - sma_20) / NULLIF(sma_20, 0) * 100', 4)} AS dist_sma20_pct,
       {_ra('(close - sma_50) / NULLIF(sma_50, 0) * 100', 4)} AS dist_sma50_pct,
       CASE WHEN lead(close) OVER (PARTITION BY ticker ORDER BY date) > close THEN 1 ELSE 0 END
         AS target_up_tomorrow
FROM ({SILVER_WINDOWS})
"""

RETURN_VS_VOLATILITY = f"SELECT ticker, avg_daily_return, volatility FROM ({GOLD_TICKER_SUMMARY})"

LIST_TICKERS = f"SELECT DISTINCT ticker FROM ({SILVER_WINDOWS}) ORDER BY ticker"

DATE_BOUNDS = f"SELECT min(date) AS first_date, max(date) AS last_date FROM ({SILVER_WINDOWS})"

FULL_HISTORY_KPIS = f"""
SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS bars,
       arg_max(close, date) AS latest_close,
       (round_even((arg_max(close, date) - arg_min(close, date)) / NULLIF(arg_min(close, date), 0) * 100 * 100, 0) / 100)
         AS period_return,
       stddev_samp(daily_return_pct) AS volatility,
       avg(volume) AS avg_volume
FROM ({SILVER_WINDOWS})
GROUP BY ticker
"""

# Typed tickers are trimmed of Unicode white space at both ends and compared
# ignoring case; RE2's \s is ASCII only, so separators are added explicitly.
_EDGE_SPACE = r"^[\s\pZ\x0B\x{85}]+|[\s\pZ\x0B\x{85}]+$"

REQUESTS_RESOLVED = f"""
SELECT r.request_id,
       NULLIF(lower(regexp_replace(r.ticker, '{_EDGE_SPACE}', '', 'g')), '') AS key,
       coalesce(r.start_date, b.first_date) AS start_date,
       coalesce(r.end_date, b.last_date) AS end_date
FROM (SELECT DISTINCT ON (request_id) * FROM report_requests) AS r,
     (SELECT min(date) AS first_date, max(date) AS last_date FROM silver) AS b
"""

REQUEST_SLICE = f"""
WITH silver AS ({SILVER_WINDOWS}),
req AS ({REQUESTS_RESOLVED}),
tick AS (SELECT DISTINCT ticker FROM silver)
SELECT req.request_id, s.ticker, req.start_date, req.end_date, s.*
FROM req JOIN tick ON lower(tick.ticker) = req.key
JOIN silver AS s ON s.ticker = tick.ticker AND s.date BETWEEN req.start_date AND req.end_date
"""

PERIOD_KPIS = f"""
SELECT request_id, ticker, start_date, end_date,
       arg_max(close, date) AS latest_close,
       (round_even((arg_max(close, date) - arg_min(close, date)) / NULLIF(arg_min(close, date), 0) * 100 * 100, 0) / 100)
         AS period_return,
       stddev_samp(daily_return_pct) AS volatility,
       avg(volume) AS avg_volume
FROM ({REQUEST_SLICE})
GROUP BY request_id, ticker, start_date, end_date
"""

LATEST_CLOSE = f"""
SELECT request_id, ticker, max(date) AS last_date, arg_max(close, date) AS latest_close
FROM ({REQUEST_SLICE}) GROUP BY request_id, ticker
"""

PERIOD_RETURN = f"SELECT request_id, ticker, period_return FROM ({PERIOD_KPIS})"
PERIOD_VOLATILITY = f"SELECT request_id, ticker, volatility FROM ({PERIOD_KPIS})"
PERIOD_AVG_VOLUME = f"SELECT request_id, ticker, avg_volume FROM ({PERIOD_KPIS})"

PERIOD_ENDPOINTS = f"""
SELECT request_id, ticker, min(date) AS first_date, arg_min(close, date) AS first_close,
       max(date) AS last_date, arg_max(close, date) AS last_close
FROM ({REQUEST_SLICE}) GROUP BY request_id, ticker
"""

PRICE_SMA_SERIES = f"SELECT request_id, ticker, date, close, sma_20, sma_50 FROM ({REQUEST_SLICE})"

REQUEST_REJECTIONS = f"""
WITH silver AS ({SILVER_WINDOWS}),
req AS ({REQUESTS_RESOLVED}),
keys AS (SELECT DISTINCT lower(ticker) AS key FROM silver),
answered AS (SELECT DISTINCT request_id FROM ({PERIOD_KPIS}))
SELECT req.request_id,
       CASE WHEN req.key IS NULL THEN 'no_ticker'
            WHEN keys.key IS NULL THEN 'unknown_ticker'
            WHEN req.start_date > req.end_date THEN 'reversed_period'
            ELSE 'no_bars' END AS reason
FROM req LEFT JOIN keys ON keys.key = req.key
WHERE req.request_id NOT IN (SELECT request_id FROM answered)
"""

LANDING_QUALITY = f"""
SELECT run_id, count(*) AS rows, count(DISTINCT ticker) AS tickers,
       count(*) - count(DISTINCT (ticker, date)) AS duplicate_rows,
       count(*) FILTER (WHERE close IS NULL OR {_isnan('close')}) AS missing_close,
       count(*) FILTER (WHERE volume IS NULL OR {_isnan('volume')}) AS missing_volume,
       count(*) FILTER (WHERE NOT {_isnan('volume')} AND volume <> floor(volume)) AS fractional_volume,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       count(*) FILTER (WHERE NOT {_isnan('high')} AND NOT {_isnan('low')} AND high < low) AS inverted_range,
       min(date) AS first_date, max(date) AS last_date
FROM landed_bars GROUP BY run_id
"""

_PANEL_SLOTS = " UNION ALL ".join(
    f"SELECT run_id, date, '{t}' AS ticker, open_{t} AS open, high_{t} AS high, low_{t} AS low, "
    f"close_{t} AS close, volume_{t} AS volume FROM panel_downloads"
    for t in schemas.WATCHLIST
)

UNPIVOT_PRICES_KEEP_EMPTY = f"SELECT * FROM ({_PANEL_SLOTS})"

UNPIVOT_PRICES = f"""
SELECT * FROM ({_PANEL_SLOTS})
WHERE NOT ((open IS NULL OR {_isnan('open')}) AND (high IS NULL OR {_isnan('high')}) AND (low IS NULL OR {_isnan('low')})
           AND (close IS NULL OR {_isnan('close')}) AND (volume IS NULL OR {_isnan('volume')}))
"""

_CELLS = [f"{f}_{t}" for t in schemas.WATCHLIST for f in schemas.PANEL_FIELDS]
_MISSING_CELLS = " + ".join(f"CAST({c} IS NULL OR {_isnan(c)} AS INTEGER)" for c in _CELLS)

PANEL_QUALITY = f"""
SELECT run_id, count(*) AS rows, count(*) - count(DISTINCT date) AS duplicate_rows,
       count(*) FILTER (WHERE ({_MISSING_CELLS}) = {len(_CELLS)}) AS empty_rows,
       sum({_MISSING_CELLS}) AS missing_cells,
       CAST((SELECT count(DISTINCT u.ticker) FROM ({UNPIVOT_PRICES}) u WHERE u.run_id = p.run_id) AS INTEGER)
         AS tickers_present,
       min(date) AS first_date, max(date) AS last_date
FROM panel_downloads p GROUP BY run_id
"""

RUN_AUDIT = f"""
WITH got AS (
  SELECT run_id, 'bars' AS feed, list(DISTINCT ticker) AS delivered, count(*) AS rows
  FROM landed_bars GROUP BY run_id
  UNION ALL
  SELECT p.run_id, 'panel', (SELECT list(DISTINCT u.ticker) FROM ({UNPIVOT_PRICES}) u WHERE u.run_id = p.run_id),
         count(*)
  FROM panel_downloads p GROUP BY p.run_id
)
SELECT r.run_id, r.feed, r.status,
       CAST(len(list_distinct(r.tickers)) AS INTEGER) AS requested,
       CAST(len(coalesce(g.delivered, [])) AS INTEGER) AS delivered,
       list_sort(list_filter(list_distinct(r.tickers), lambda x: NOT list_contains(coalesce(g.delivered, []), x)))
         AS missing,
       coalesce(g.rows, 0) AS rows,
       coalesce(
         (r.status = 'failed' AND coalesce(g.rows, 0) = 0)
         OR (r.status = 'partial'
             AND len(list_filter(list_distinct(r.tickers), lambda x: NOT list_contains(coalesce(g.delivered, []), x))) > 0)
         OR (r.status = 'ok'
             AND len(list_filter(list_distinct(r.tickers), lambda x: NOT list_contains(coalesce(g.delivered, []), x))) = 0
             AND coalesce(g.rows, 0) > 0), false) AS consistent
FROM download_runs r LEFT JOIN got g ON g.run_id = r.run_id AND g.feed = r.feed
"""

REVISED_BARS = f"""
SELECT ticker, date, count(DISTINCT run_id) AS runs,
       count(DISTINCT (open, high, low, close, adj_close, volume)) AS versions,
       min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
       count(DISTINCT close) + max(CAST(close IS NULL AS INTEGER)) > 1 AS close_changed
FROM ({LANDED_CLEAN})
GROUP BY ticker, date
HAVING count(DISTINCT (open, high, low, close, adj_close, volume)) >= 2
"""

LATE_ROWS = """
WITH per_run AS (SELECT ticker, run_id, min(fetched_at) AS fetched_at FROM landed_bars GROUP BY ticker, run_id),
cover AS (
  SELECT p.ticker, p.run_id,
         (SELECT max(l.date) FROM landed_bars l WHERE l.ticker = p.ticker AND l.fetched_at < p.fetched_at) AS h
  FROM per_run p)
SELECT l.run_id, l.ticker, count(*) AS rows,
       count(*) FILTER (WHERE c.h IS NOT NULL AND l.date <= c.h) AS late_rows,
       CAST(max(CASE WHEN c.h IS NOT NULL AND l.date <= c.h THEN c.h - l.date END) AS INTEGER) AS max_lag_days
FROM landed_bars l JOIN cover c ON c.ticker = l.ticker AND c.run_id = l.run_id
GROUP BY l.run_id, l.ticker
"""


# --- Exact exponential recurrences -------------------------------------------
#
# A recursive CTE steps through each ticker's Bronze rows in date order.  Each
# mean carries its value y and a weight w (1 after a value): a missing input
# keeps y and multiplies w by (1 - a); a value x gives
# (w (1 - a) y + a x) / (w (1 - a) + a) and resets w to 1; the first value
# seeds y.  An unchanged value keeps y exactly.  The anchor row fixes the
# column types of a recursive CTE, so every weight is written as a DOUBLE.


def _alpha(span=None, com=None) -> str:
    com = (span - 1) / 2.0 if span is not None else com
    return f"CAST('{1.0 / (1.0 + com)!r}' AS DOUBLE)"


def _ema_step(y: str, w: str, x: str, a: str) -> tuple[str, str]:
    d = f"({w} * (CAST(1 AS DOUBLE) - {a}))"
    value = (
        f"CASE WHEN {y} IS NULL THEN {x} WHEN {x} IS NULL THEN {y} WHEN {y} = {x} THEN {y} "
        f"ELSE ({d} * {y} + {a} * {x}) / ({d} + {a}) END"
    )
    weight = f"CASE WHEN {y} IS NULL OR {x} IS NOT NULL THEN CAST(1 AS DOUBLE) ELSE {d} END"
    return value, weight


def _recurrences_sql(means: dict[str, tuple[str, str]], source: str) -> str:
    """Rows of ``source`` (ticker, date, inputs) with one exponential mean per entry.

    ``means`` maps an output name to (input column, alpha literal).
    """
    inputs = sorted({col for col, _ in means.values()})
    anchor = ", ".join([f"{means[m][0]} AS {m}, CAST(1 AS DOUBLE) AS w_{m}" for m in means])
    steps = []
    for m, (col, a) in means.items():
        value, weight = _ema_step(f"r.{m}", f"r.w_{m}", f"b.{col}", a)
        steps.append(f"{value} AS {m}, {weight} AS w_{m}")
    cols = ", ".join(inputs)
    bcols = ", ".join(f"b.{c}" for c in inputs)
    return f"""
WITH RECURSIVE b AS (
  SELECT ticker, date, {cols}, row_number() OVER (PARTITION BY ticker ORDER BY date) AS rn FROM ({source})),
r AS (
  SELECT ticker, rn, date, {cols}, {anchor} FROM b WHERE rn = 1
  UNION ALL
  SELECT b.ticker, b.rn, b.date, {bcols}, {", ".join(steps)}
  FROM r JOIN b ON b.ticker = r.ticker AND b.rn = r.rn + 1)
SELECT * FROM r
"""


BRONZE_CHANGES = f"""
SELECT ticker, date, close,
       close - lag(close) OVER (PARTITION BY ticker ORDER BY date) AS chg
FROM ({BRONZE_ROWS})
"""

GAINS_LOSSES = f"""
SELECT ticker, date, close,
       CASE WHEN chg > 0 THEN chg WHEN chg IS NOT NULL THEN 0.0 END AS gain,
       CASE WHEN chg < 0 THEN -chg WHEN chg IS NOT NULL THEN 0.0 END AS loss
FROM ({BRONZE_CHANGES})
"""


def _rsi(g: str, lo: str) -> str:
    raw = (
        f"CASE WHEN {g} IS NULL OR {lo} IS NULL OR ({g} = 0 AND {lo} = 0) THEN NULL "
        f"WHEN {lo} = 0 THEN 100.0 ELSE 100 - 100 / (1 + {g} / {lo}) END"
    )
    return _re(raw, 4)


def indicators_sql(rsi_period: int = 14, fast: int = 12, slow: int = 26, signal: int = 9) -> str:
    """ticker, date, rsi, macd, macd_signal, macd_hist over every Bronze row."""
    a_rsi = _alpha(com=rsi_period - 1)
    first = _recurrences_sql(
        {"g": ("gain", a_rsi), "l": ("loss", a_rsi), "f": ("close", _alpha(span=fast)), "s": ("close", _alpha(span=slow))},
        GAINS_LOSSES,
    )
    lines = f"SELECT ticker, date, g, l, {_re('f - s', 4)} AS line FROM ({first})"
    second = _recurrences_sql({"sig": ("line", _alpha(span=signal))}, lines)
    return f"""
SELECT q.ticker, q.date, {_rsi('q.g', 'q.l')} AS rsi, q.line AS macd,
       {_re('z.sig', 4)} AS macd_signal, {_re('q.line - ' + _re('z.sig', 4), 4)} AS macd_hist
FROM ({lines}) q JOIN ({second}) z ON z.ticker = q.ticker AND z.date = q.date
"""


EMA_SERIES = f"""
SELECT ticker, date, f AS ema
FROM ({_recurrences_sql({"f": ("close", _alpha(span=10))}, BRONZE_CHANGES)})
"""

RSI_CUSTOM = f"SELECT ticker, date, rsi FROM ({indicators_sql(7)})"

MACD_CUSTOM = f"SELECT ticker, date, macd, macd_signal, macd_hist FROM ({indicators_sql(14, 8, 17, 9)})"

SILVER_PRICES = f"""
SELECT w.date, w.ticker, w.open, w.high, w.low, w.close, w.volume, w.daily_return_pct, w.daily_range,
       w.avg_volume_20d, w.sma_20, w.sma_50, i.rsi AS rsi_14, i.macd, i.macd_signal, i.macd_hist
FROM ({SILVER_WINDOWS}) w JOIN ({indicators_sql()}) i ON i.ticker = w.ticker AND i.date = w.date
"""

LATEST_SNAPSHOT = f"""
SELECT ticker, date, close, daily_return_pct, sma_20, sma_50, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS rsi_zone,
       macd_hist,
       CASE WHEN close > sma_20 THEN 1 ELSE 0 END AS above_sma20,
       CASE WHEN close > sma_50 THEN 1 ELSE 0 END AS above_sma50
FROM ({SILVER_PRICES})
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC) = 1
"""

RSI_ZONE_DAYS = f"""
SELECT ticker, count(*) FILTER (WHERE rsi_14 > 70) AS overbought, count(*) FILTER (WHERE rsi_14 < 30) AS oversold,
       count(*) FILTER (WHERE rsi_14 BETWEEN 30 AND 70) AS neutral, count(*) FILTER (WHERE rsi_14 IS NULL) AS no_rsi
FROM ({SILVER_PRICES}) GROUP BY ticker
"""

TRAINING_SET = f"""
SELECT f.date, f.ticker, f.daily_return_pct, f.daily_range, f.avg_volume_20d, f.dist_sma20_pct, f.dist_sma50_pct,
       f.above_sma20, f.above_sma50, f.target_up_tomorrow, s.rsi_14, s.macd, s.macd_signal, s.macd_hist
FROM ({GOLD_ML_FEATURES}) f JOIN ({SILVER_PRICES}) s ON s.ticker = f.ticker AND s.date = f.date
WHERE f.daily_return_pct IS NOT NULL AND f.daily_range IS NOT NULL AND f.avg_volume_20d IS NOT NULL
  AND f.dist_sma20_pct IS NOT NULL AND f.dist_sma50_pct IS NOT NULL AND s.rsi_14 IS NOT NULL
  AND s.macd IS NOT NULL AND s.macd_signal IS NOT NULL AND s.macd_hist IS NOT NULL
"""

FEATURE_MATRIX = f"""
SELECT ticker, date,
       [daily_return_pct, daily_range, avg_volume_20d, dist_sma20_pct, dist_sma50_pct,
        CAST(above_sma20 AS DOUBLE), CAST(above_sma50 AS DOUBLE), rsi_14, macd, macd_signal, macd_hist] AS features,
       target_up_tomorrow AS label
FROM ({TRAINING_SET})
"""


def _split_sql(order: str) -> str:
    return f"""
SELECT ticker, date, position,
       CASE WHEN position > n - CAST(ceil(0.2 * n) AS BIGINT) THEN 'test' ELSE 'train' END AS split
FROM (SELECT ticker, date, row_number() OVER (ORDER BY {order}) AS position, count(*) OVER () AS n
      FROM ({TRAINING_SET}))
"""


ORDERED_SPLIT = _split_sql("ticker, date")
CHRONOLOGICAL_SPLIT = _split_sql("date, ticker")

_SPLIT_ROWS = f"""
SELECT t.*, s.split FROM ({TRAINING_SET}) t JOIN ({ORDERED_SPLIT}) s ON s.ticker = t.ticker AND s.date = t.date
"""

CLASS_BALANCE = f"""
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       count(*) FILTER (WHERE split = 'train' AND target_up_tomorrow = 0) AS negatives,
       count(*) FILTER (WHERE split = 'train' AND target_up_tomorrow = 1) AS positives,
       {_re("CAST(count(*) FILTER (WHERE split = 'train' AND target_up_tomorrow = 0) AS DOUBLE) / "
            "NULLIF(count(*) FILTER (WHERE split = 'train' AND target_up_tomorrow = 1), 0)", 2)} AS scale_pos_weight
FROM ({_SPLIT_ROWS})
"""

BASELINE_DIRECTION_REPORT = f"""
WITH c AS (
  SELECT count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
  FROM (SELECT target_up_tomorrow AS y, above_sma20 AS p FROM ({_SPLIT_ROWS}) WHERE split = 'test')),
m AS (
  SELECT *, coalesce(tn / NULLIF(tn + fn, 0), 0.0) AS p0, coalesce(tn / NULLIF(tn + fp, 0), 0.0) AS r0,
         coalesce(tp / NULLIF(tp + fp, 0), 0.0) AS p1, coalesce(tp / NULLIF(tp + fn, 0), 0.0) AS r1,
         tn + fp AS s0, tp + fn AS s1, tn + fp + fn + tp AS n
  FROM (SELECT CAST(tn AS DOUBLE) AS tn, CAST(fp AS DOUBLE) AS fp, CAST(fn AS DOUBLE) AS fn, CAST(tp AS DOUBLE) AS tp
        FROM c)),
f AS (SELECT *, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0.0) AS f1
      FROM m)
SELECT 'down' AS row_label, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'up', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce((tn + tp) / NULLIF(n, 0), 0.0), CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / NULLIF(n, 0), (r0 * s0 + r1 * s1) / NULLIF(n, 0),
                 (f0 * s0 + f1 * s1) / NULLIF(n, 0), CAST(n AS BIGINT) FROM f
"""

_FULL_SLICE = f"""
WITH silver AS ({SILVER_PRICES}),
req AS ({REQUESTS_RESOLVED}),
tick AS (SELECT DISTINCT ticker FROM silver)
SELECT req.request_id, req.start_date AS start_date, req.end_date AS end_date, s.*
FROM req JOIN tick ON lower(tick.ticker) = req.key
JOIN silver AS s ON s.ticker = tick.ticker AND s.date BETWEEN req.start_date AND req.end_date
"""

RSI_ZONES = f"""
SELECT request_id, ticker, date, rsi_14,
       CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold'
            WHEN rsi_14 IS NOT NULL THEN 'neutral' END AS zone
FROM ({_FULL_SLICE})
"""

MACD_SERIES = f"SELECT request_id, ticker, date, macd, macd_signal, macd_hist FROM ({_FULL_SLICE})"

TICKER_PERIOD_SLICE = f"""
SELECT request_id, date, ticker, open, high, low, close, volume, daily_return_pct, daily_range, avg_volume_20d,
       sma_20, sma_50, rsi_14, macd, macd_signal, macd_hist
FROM ({_FULL_SLICE})
"""

ADJUSTMENT_EVENTS = f"""
WITH bars AS (
  SELECT run_id, ticker, date, max(fetched_at) AS fetched_at, max(adj_close / close) AS ratio
  FROM ({LANDED_CLEAN})
  WHERE close IS NOT NULL AND adj_close IS NOT NULL AND close <> 0
  GROUP BY run_id, ticker, date),
jumps AS (
  SELECT run_id, ticker, date, fetched_at,
         ratio / lag(ratio) OVER (PARTITION BY run_id, ticker ORDER BY date) AS factor
  FROM bars),
events AS (
  SELECT ticker, date, arg_max(factor, (fetched_at, run_id)) AS factor, count(*) AS runs,
         min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at
  FROM jumps WHERE abs(factor - 1) > 1e-6 GROUP BY ticker, date)
SELECT ticker, date, factor,
       CASE WHEN factor >= 1.25 THEN 'split' WHEN factor <= 1 / 1.25 THEN 'reverse_split' ELSE 'dividend' END AS kind,
       runs, first_fetched_at, last_fetched_at
FROM events
"""

TICKER_CALENDAR_GAPS = f"""
WITH bronze AS ({BRONZE_ROWS}),
kept AS (SELECT ticker, date FROM bronze WHERE close IS NOT NULL),
spans AS (SELECT ticker, min(date) AS lo, max(date) AS hi FROM kept GROUP BY ticker),
trading AS (
  SELECT ticker, CAST(d AS DATE) AS date,
         row_number() OVER (PARTITION BY ticker ORDER BY d) AS t
  FROM spans, generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
  WHERE isodow(d) <= 5 AND NOT (month(d) = 1 AND day(d) = 1) AND NOT (month(d) = 12 AND day(d) = 25)),
missing AS (
  SELECT t.ticker, t.date, t.t - row_number() OVER (PARTITION BY t.ticker ORDER BY t.date) AS run,
         CASE WHEN b.ticker IS NOT NULL THEN 1 END AS null_close
  FROM trading t
  LEFT JOIN bronze b ON b.ticker = t.ticker AND b.date = t.date AND b.close IS NULL
  WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.ticker = t.ticker AND k.date = t.date))
SELECT ticker, min(date) AS gap_start, max(date) AS gap_end, count(*) AS missing_days,
       count(null_close) AS null_close_days
FROM missing GROUP BY ticker, run
"""

PANEL_BRONZE_ROWS = f"""
SELECT u.date, u.ticker, {_num('u.open')} AS open, {_num('u.high')} AS high, {_num('u.low')} AS low,
       {_num('u.close')} AS close, {_whole('u.volume')} AS volume
FROM ({UNPIVOT_PRICES}) u LEFT JOIN download_runs r ON r.run_id = u.run_id
QUALIFY row_number() OVER (PARTITION BY u.ticker, u.date ORDER BY r.requested_at DESC, u.run_id DESC) = 1
"""

FEED_RECONCILIATION = f"""
SELECT a.ticker, a.date, a.close AS bars_close, b.close AS panel_close, b.close - a.close AS close_diff,
       a.volume AS bars_volume, b.volume AS panel_volume,
       CASE WHEN a.close IS NULL AND b.close IS NULL THEN true
            WHEN a.close IS NULL OR b.close IS NULL THEN false
            ELSE abs(b.close - a.close) <= 1e-6 * greatest(abs(a.close), abs(b.close)) END AS agrees
FROM ({BRONZE_ROWS}) a JOIN ({PANEL_BRONZE_ROWS}) b ON a.ticker = b.ticker AND a.date = b.date
"""

_COUNTING_ROWS = f"SELECT DISTINCT * FROM ({LANDED_CLEAN}) WHERE close > 0 AND adj_close > 0"

REBASED_PRICES = f"""
WITH counting AS ({_COUNTING_ROWS}),
kept AS (SELECT * FROM counting QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, run_id DESC) = 1),
days AS (SELECT *, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS previous FROM kept),
links AS (
  SELECT d.ticker, d.date, (p.adj_close / p.close) / (n.adj_close / n.close) AS step
  FROM days d JOIN counting n ON n.ticker = d.ticker AND n.date = d.date
  JOIN counting p ON p.ticker = d.ticker AND p.date = d.previous AND p.run_id = n.run_id
  QUALIFY row_number() OVER (PARTITION BY d.ticker, d.date ORDER BY n.fetched_at DESC, n.run_id DESC) = 1),
scaled AS (
  SELECT d.*, previous IS NOT NULL AND step IS NULL AS unlinked,
         coalesce(product(coalesce(step, 1)) OVER (PARTITION BY d.ticker ORDER BY d.date
                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor
  FROM days d LEFT JOIN links l ON l.ticker = d.ticker AND l.date = d.date)
SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low, close * factor AS close,
       CAST(round(volume) AS BIGINT) AS volume, factor, unlinked
FROM scaled
"""

CALENDAR_BARS = f"""
WITH periods AS (
  SELECT *, 'week' AS unit, CAST(date_trunc('week', date) AS DATE) AS start_date FROM ({REBASED_PRICES})
  UNION ALL SELECT *, 'month', CAST(date_trunc('month', date) AS DATE) FROM ({REBASED_PRICES})),
bars AS (
  SELECT ticker, unit, start_date, count(*) AS days, arg_min(open, date) FILTER (open IS NOT NULL) AS open,
         max(high) AS high, min(low) AS low, arg_max(close, date) AS close, CAST(sum(volume) AS DECIMAL(38, 0)) AS volume
  FROM periods GROUP BY ALL)
SELECT *, {_ra("(close - lag(close) OVER w) / lag(close) OVER w * 100", 4)} AS return_pct
FROM bars WINDOW w AS (PARTITION BY ticker, unit ORDER BY start_date)
"""

SIGNAL_BACKTEST = f"""
WITH days AS (
  SELECT ticker, lead(close) OVER w / close AS growth,
         close > avg(close) OVER (w ROWS 19 PRECEDING) * (1 + 1e-9) AS on_20,
         close > avg(close) OVER (w ROWS 49 PRECEDING) * (1 + 1e-9) AS on_50
  FROM ({REBASED_PRICES}) WINDOW w AS (PARTITION BY ticker ORDER BY date)),
signals AS (SELECT ticker, 'sma_20' AS signal, growth, on_20 AS held FROM days
            UNION ALL SELECT ticker, 'sma_50', growth, on_50 FROM days)
SELECT ticker, signal, count(*) AS days, count(*) FILTER (held) AS days_in,
       count(*) FILTER (held AND growth > 1 + 1e-9) AS wins,
       coalesce(product(growth) FILTER (held), 1) AS signal_growth, product(growth) AS hold_growth
FROM signals WHERE growth IS NOT NULL GROUP BY ALL
"""

TICKER_RISK_REPORT = f"""
WITH prices AS MATERIALIZED (SELECT ticker, date, close FROM ({REBASED_PRICES})),
peaks AS (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM prices),
falls AS (SELECT *, (peak - close) / peak * 100 AS fall FROM peaks),
worst AS (SELECT ticker, max(fall) AS fall FROM falls GROUP BY ticker),
trough AS (SELECT f.ticker, min(f.date) AS date, arg_min(f.peak, f.date) AS peak FROM falls f JOIN worst w USING (ticker)
           WHERE w.fall > 1e-9 AND f.fall >= w.fall - 1e-9 GROUP BY f.ticker),
moves AS (SELECT ticker, date, lag(date) OVER w AS previous, close / lag(close) OVER w - 1 AS r
          FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date)),
common AS (SELECT a.ticker, a.r AS own, b.r AS market FROM moves a JOIN moves b USING (date, previous) WHERE b.ticker = 'QXTM'),
market AS (SELECT ticker, count(*) AS n, covar_samp(own, market) / nullif(var_samp(market), 0) AS beta,
                  corr(own, market) AS correlation, max(market) - min(market) > 1e-9 AS varies,
                  max(own) - min(own) > 1e-9 AS own_varies
           FROM common GROUP BY ticker)
SELECT w.ticker, CASE WHEN t.date IS NULL THEN 0.0 ELSE w.fall END AS max_fall_pct,
       (SELECT min(p.date) FROM prices p WHERE p.ticker = w.ticker AND p.close >= t.peak * (1 - 1e-9)) AS peak_date,
       t.date AS trough_date,
       (SELECT min(p.date) FROM prices p WHERE p.ticker = w.ticker AND p.date > t.date AND p.close >= t.peak * (1 - 1e-9))
         AS recovery_date,
       coalesce(m.n, 0) AS common_days, CASE WHEN m.n >= 2 AND varies THEN beta END AS beta,
       CASE WHEN m.n >= 2 AND varies AND own_varies THEN correlation END AS correlation
FROM worst w LEFT JOIN trough t USING (ticker) LEFT JOIN market m USING (ticker)
"""

SIGNAL_EVENTS = f"""
WITH lines AS (
  SELECT ticker, date, unnest([
    {{'line': 'sma_20', 'value': close, 'level': sma_20}}, {{'line': 'sma_50', 'value': close, 'level': sma_50}},
    {{'line': 'macd_signal', 'value': macd, 'level': macd_signal}}, {{'line': 'rsi_30', 'value': rsi_14, 'level': 30.0}},
    {{'line': 'rsi_70', 'value': rsi_14, 'level': 70.0}}], recursive := true)
  FROM ({SILVER_PRICES})),
sides AS (SELECT *, value > level AS above FROM lines WHERE value != level)
SELECT ticker, date, line, CASE WHEN above THEN 'up' ELSE 'down' END AS direction, value, level
FROM sides QUALIFY above != lag(above) OVER (PARTITION BY ticker, line ORDER BY date)
"""

BAR_REPAIRS = f"""
WITH judged AS (
  SELECT *, list_filter([
    CASE WHEN high < low THEN 'inverted_range' END,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR adj_close IS NULL THEN 'missing_price' END,
    CASE WHEN volume IS NULL THEN 'missing_volume' END,
    CASE WHEN least(open, high, low, close, adj_close) <= 0 THEN 'zero_price' END], lambda x: x IS NOT NULL) AS faults
  FROM ({LANDED_CLEAN})),
newest AS (SELECT * FROM judged
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, run_id DESC) = 1),
sound AS (SELECT * FROM judged WHERE len(faults) = 0
  QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY fetched_at DESC, run_id DESC) = 1)
SELECT n.ticker, n.date, n.run_id, n.faults, s.run_id AS repair_run_id, s.close AS repair_close
FROM newest n LEFT JOIN sound s USING (ticker, date) WHERE len(n.faults) > 0
"""

_DAILY_RETURNS = f"""
SELECT ticker, date, previous, own, above FROM (
  SELECT ticker, date, unlinked, lag(date) OVER w AS previous, close / lag(close) OVER w - 1 AS own,
         close > avg(close) OVER (w ROWS 49 PRECEDING) * (1 + 1e-9) AS above
  FROM ({REBASED_PRICES}) WINDOW w AS (PARTITION BY ticker ORDER BY date))
WHERE own IS NOT NULL AND NOT unlinked
"""

MARKET_OVERVIEW = f"""
WITH calendar AS (SELECT date, lag(date) OVER (ORDER BY date) AS previous FROM (SELECT DISTINCT date FROM ({REBASED_PRICES}))),
members AS (SELECT ticker, date, above, CASE WHEN abs(own) <= 1e-9 THEN 0 ELSE own END AS own
            FROM ({_DAILY_RETURNS}) JOIN calendar USING (date, previous)),
days AS (SELECT date, count(*) AS members, count(*) FILTER (own > 0) AS rising, count(*) FILTER (own < 0) AS falling,
                count(*) FILTER (above) AS above_sma50, avg(own) AS mean_return, max(own) FILTER (ticker = 'QXTM') AS benchmark
         FROM members GROUP BY date)
SELECT * EXCLUDE (benchmark), 100 * product(1 + mean_return) OVER w AS index_level,
       100 * product(1 + coalesce(benchmark, 0)) OVER w AS benchmark_level
FROM days WINDOW w AS (ORDER BY date)
"""

CLOSEST_PEERS = f"""
WITH moves AS MATERIALIZED ({_DAILY_RETURNS}),
pairs AS (SELECT a.ticker, b.ticker AS peer, corr(a.own, b.own) AS correlation, count(*) AS common_days
          FROM moves a JOIN moves b ON a.date = b.date AND a.previous = b.previous AND a.ticker != b.ticker
          GROUP BY ALL HAVING count(*) >= 50 AND max(a.own) - min(a.own) > 1e-9 AND max(b.own) - min(b.own) > 1e-9)
SELECT ticker, CAST(row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, peer) AS INTEGER) AS rank,
       peer, correlation, common_days
FROM pairs QUALIFY rank <= 5
"""

REQUEST_FOLLOW_UP = f"""
WITH prices AS MATERIALIZED (SELECT ticker, date, close FROM ({REBASED_PRICES})),
asked AS (SELECT DISTINCT request_id, CAST(requested_at AS DATE) AS day,
                 nullif(lower(regexp_replace(ticker, '{_EDGE_SPACE}', '', 'g')), '') AS key FROM report_requests),
found AS (SELECT a.request_id, p.ticker, max(p.date) FILTER (p.date < a.day) AS asked_date,
                 arg_max(p.close, p.date) FILTER (p.date < a.day) AS asked_close,
                 max(p.date) AS latest_date, arg_max(p.close, p.date) AS latest_close
          FROM asked a JOIN prices p ON lower(p.ticker) = a.key GROUP BY a.request_id, p.ticker)
SELECT *, {_re("(latest_close - asked_close) / asked_close * 100", 2)} AS return_since FROM found WHERE asked_date IS NOT NULL
"""

REQUEST_REPLAY = f"""
WITH answered AS MATERIALIZED (SELECT k.*, r.requested_at FROM (
    SELECT request_id, ticker, start_date, end_date, max(date) AS now_date, arg_max(close, date) AS now_close,
           arg_min(close, date) AS first_close FROM ({REQUEST_SLICE}) GROUP BY ALL) k
  JOIN (SELECT DISTINCT request_id, requested_at FROM report_requests) r USING (request_id)),
seen AS (SELECT a.request_id, a.ticker, l.date, l.adj_close AS close
         FROM answered a JOIN ({LANDED_CLEAN}) l ON l.ticker = a.ticker AND l.fetched_at <= a.requested_at
           AND l.date BETWEEN a.start_date AND a.end_date
         QUALIFY row_number() OVER (PARTITION BY a.request_id, a.ticker, l.date ORDER BY l.fetched_at DESC, l.run_id DESC) = 1),
past AS (SELECT request_id, ticker, max(date) AS then_date, arg_max(close, date) AS then_close, arg_min(close, date) AS first_then
         FROM seen WHERE close IS NOT NULL GROUP BY ALL),
both_times AS (SELECT request_id, ticker, now_date, now_close, {_re("(now_close - first_close) / nullif(first_close, 0) * 100", 2)} AS now_return,
         then_date, then_close, {_re("(then_close - first_then) / nullif(first_then, 0) * 100", 2)} AS then_return
         FROM answered LEFT JOIN past USING (request_id, ticker))
SELECT *, (now_date, now_close, now_return) IS DISTINCT FROM (then_date, then_close, then_return) AS changed FROM both_times
"""

REFERENCE_SQL = {
    "market_overview": MARKET_OVERVIEW,
    "closest_peers": CLOSEST_PEERS,
    "request_follow_up": REQUEST_FOLLOW_UP,
    "request_replay": REQUEST_REPLAY,
    "rebased_prices": REBASED_PRICES,
    "calendar_bars": CALENDAR_BARS,
    "signal_backtest": SIGNAL_BACKTEST,
    "ticker_risk_report": TICKER_RISK_REPORT,
    "signal_events": SIGNAL_EVENTS,
    "bar_repairs": BAR_REPAIRS,
    "load_price_history": LOAD_PRICE_HISTORY,
    "adjust_ohlc": ADJUST_OHLC,
    "conform_prices": CONFORM_PRICES,
    "unpivot_prices": UNPIVOT_PRICES,
    "unpivot_prices_keep_empty": UNPIVOT_PRICES_KEEP_EMPTY,
    "gain_loss": GAIN_LOSS,
    "moving_averages_custom": MOVING_AVERAGES_CUSTOM,
    "next_day_label_unknown_null": NEXT_DAY_LABEL_UNKNOWN_NULL,
    "gold_ticker_summary": GOLD_TICKER_SUMMARY,
    "gold_ml_features": GOLD_ML_FEATURES,
    "return_vs_volatility": RETURN_VS_VOLATILITY,
    "list_tickers": LIST_TICKERS,
    "date_bounds": DATE_BOUNDS,
    "full_history_kpis": FULL_HISTORY_KPIS,
    "period_kpis": PERIOD_KPIS,
    "latest_close": LATEST_CLOSE,
    "period_return": PERIOD_RETURN,
    "period_volatility": PERIOD_VOLATILITY,
    "period_avg_volume": PERIOD_AVG_VOLUME,
    "period_endpoints": PERIOD_ENDPOINTS,
    "price_sma_series": PRICE_SMA_SERIES,
    "request_rejections": REQUEST_REJECTIONS,
    "landing_quality": LANDING_QUALITY,
    "panel_quality": PANEL_QUALITY,
    "run_audit": RUN_AUDIT,
    "revised_bars": REVISED_BARS,
    "late_rows": LATE_ROWS,
    "ema_series": EMA_SERIES,
    "rsi_custom": RSI_CUSTOM,
    "macd_custom": MACD_CUSTOM,
    "silver_prices": SILVER_PRICES,
    "latest_snapshot": LATEST_SNAPSHOT,
    "rsi_zone_days": RSI_ZONE_DAYS,
    "rsi_zones": RSI_ZONES,
    "macd_series": MACD_SERIES,
    "ticker_period_slice": TICKER_PERIOD_SLICE,
    "adjustment_events": ADJUSTMENT_EVENTS,
    "ticker_calendar_gaps": TICKER_CALENDAR_GAPS,
    "feed_reconciliation": FEED_RECONCILIATION,
}
