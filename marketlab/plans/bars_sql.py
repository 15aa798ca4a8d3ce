"""Plain-SQL statements of the daily-bar jobs (DuckDB dialect), for cross-engine tests."""

# Clean bars: distinct rows, leaving out (symbol, date) pairs restated with other values.
CLEAN_BARS_CTE = r"""
distinct_bars AS (SELECT DISTINCT symbol, date, close, adj_close, volume FROM daily_bars),
clean AS (
  SELECT * FROM distinct_bars
  WHERE (symbol, date) IN (SELECT (symbol, date) FROM distinct_bars GROUP BY symbol, date HAVING count(*) = 1)
)"""

# x / previous - 1 with x / 0 = +-Infinity by the sign of x and 0 / 0 = null.
RETURNS_CTE = CLEAN_BARS_CTE + r""",
lagged AS (
  SELECT *, lag(close) OVER w AS p_close, lag(adj_close) OVER w AS p_adj, lag(volume) OVER w AS p_vol
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
returns AS (
  SELECT symbol, date, close, adj_close, volume,
    CASE WHEN close IS NULL OR p_close IS NULL THEN NULL WHEN p_close <> 0 THEN close / p_close - 1
         WHEN close > 0 THEN 'inf'::DOUBLE WHEN close < 0 THEN '-inf'::DOUBLE END AS ret,
    CASE WHEN adj_close IS NULL OR p_adj IS NULL THEN NULL WHEN p_adj <> 0 THEN adj_close / p_adj - 1
         WHEN adj_close > 0 THEN 'inf'::DOUBLE WHEN adj_close < 0 THEN '-inf'::DOUBLE END AS adj_ret,
    CASE WHEN volume IS NULL OR p_vol IS NULL THEN NULL WHEN p_vol <> 0 THEN volume / p_vol - 1
         WHEN volume > 0 THEN 'inf'::DOUBLE WHEN volume < 0 THEN '-inf'::DOUBLE END AS volume_change
  FROM lagged
),
panic AS (
  SELECT symbol, date, ret, volume_change,
         CASE WHEN ret < -0.02 AND volume_change > 0.10 THEN 1 ELSE 0 END AS panic_day
  FROM returns
  WHERE close IS NOT NULL AND volume IS NOT NULL AND ret IS NOT NULL AND volume_change IS NOT NULL
)"""

LOAD_DAILY_BARS_SQL = "WITH " + CLEAN_BARS_CTE + "\nSELECT symbol, date, close, adj_close, volume FROM clean"

DAILY_RETURNS_SQL = "WITH " + RETURNS_CTE + r"""
SELECT symbol, date, close, volume, ret, adj_ret, volume_change FROM returns"""

PANIC_DAYS_SQL = "WITH " + RETURNS_CTE + "\nSELECT * FROM panic"

PANIC_DAY_COUNTS_SQL = "WITH " + RETURNS_CTE + r"""
SELECT symbol, CAST(year(date) AS INTEGER) AS year, count(*)::BIGINT AS n_days, sum(panic_day)::BIGINT AS n_panic,
       sum(panic_day) / count(*) AS panic_share
FROM panic GROUP BY 1, 2"""

PRICE_HISTORY_SQL = "WITH " + CLEAN_BARS_CTE + r""",
top AS (SELECT symbol FROM clean GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
r AS (
  SELECT symbol, date, adj_close, volume,
         adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS adj_ret
  FROM clean WHERE symbol IN (SELECT symbol FROM top)
)
SELECT * FROM r WHERE date >= DATE '2028-01-01' AND date < DATE '2032-01-01'"""

# The streamed panic-day table ends equal to the batch panic-day table.
PANIC_DAYS_STREAM_SQL = PANIC_DAYS_SQL
