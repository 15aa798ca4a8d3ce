"""Plain-SQL statements of the order-book jobs (DuckDB dialect), for cross-engine tests."""

_LEVEL_COLUMNS = [f"{side}_{field}_{i}" for i in range(1, 11)
                  for side, field in (("ask", "price"), ("ask", "size"), ("bid", "price"), ("bid", "size"))]
_EVENT_COLUMNS = ["time_s", "event_type", "order_id", "size", "price", "direction", "recv_ts"]
_ALL_PRESENT = " AND ".join(f"{c} IS NOT NULL" for c in _EVENT_COLUMNS + _LEVEL_COLUMNS)

# Distinct events with a distinct snapshot at the same position, and the rolling
# count of full cancellations over each aligned row and the 49 before it.
COUNTED_CTE = r"""
events AS (SELECT DISTINCT * FROM order_messages),
snaps AS (SELECT DISTINCT * FROM book_snapshots),
aligned AS (SELECT * FROM events JOIN snaps USING (symbol, session_date, seq)),
counted AS (
  SELECT *, CASE WHEN event_type = 3 THEN 1 ELSE 0 END AS is_cancellation,
         sum(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) OVER (
           PARTITION BY symbol, session_date ORDER BY seq ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)::BIGINT
           AS cancellation_count
  FROM aligned
),
thresholds AS (
  SELECT symbol, session_date, count(*)::BIGINT AS n_events,
         quantile_cont(cancellation_count, 0.95) AS threshold
  FROM counted GROUP BY symbol, session_date
)"""

SPOOFING_SUMMARY_SQL = "WITH " + COUNTED_CTE + r"""
SELECT t.symbol, t.session_date, t.n_events, t.threshold,
       count(*) FILTER (WHERE c.cancellation_count > t.threshold)::BIGINT AS n_flagged
FROM thresholds t JOIN counted c USING (symbol, session_date)
GROUP BY t.symbol, t.session_date, t.n_events, t.threshold"""

SPOOFING_SCREEN_SQL = "WITH " + COUNTED_CTE + r"""
SELECT symbol, session_date, seq, event_type, is_cancellation, cancellation_count,
       threshold AS spoofing_threshold,
       CASE WHEN cancellation_count > threshold THEN 1 ELSE 0 END AS potential_spoofing
FROM counted JOIN thresholds USING (symbol, session_date)"""

SPOOFING_EPISODES_SQL = "WITH " + COUNTED_CTE + r""",
numbered AS (
  SELECT c.*, row_number() OVER (PARTITION BY symbol, session_date ORDER BY seq) AS position,
         c.cancellation_count > t.threshold AS flagged
  FROM counted c JOIN thresholds t USING (symbol, session_date)
),
runs AS (
  SELECT *, position - row_number() OVER (PARTITION BY symbol, session_date ORDER BY seq) AS run,
         CASE WHEN abs(ask_price_1) <> 9999999999 AND abs(bid_price_1) <> 9999999999
              THEN (ask_price_1 + bid_price_1) / 2 END AS mid
  FROM numbered WHERE flagged
)
SELECT symbol, session_date, row_number() OVER (PARTITION BY symbol, session_date ORDER BY min(seq))::INT AS episode,
       min(seq) AS first_seq, max(seq) AS last_seq, arg_min(time_s, seq) AS start_time_s,
       arg_max(time_s, seq) AS end_time_s, count(*) AS n_events,
       count(*) FILTER (WHERE is_cancellation = 1 AND direction = 1) AS n_buy_cancels,
       count(*) FILTER (WHERE is_cancellation = 1 AND direction = -1) AS n_sell_cancels,
       arg_max_null(mid, seq) - arg_min_null(mid, seq) AS mid_change
FROM runs GROUP BY symbol, session_date, run"""

ORDER_OUTCOMES_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM order_messages WHERE event_type IN (1, 2, 3, 4)),
orders AS (
  SELECT symbol, session_date, order_id,
         coalesce(sum(size) FILTER (WHERE event_type = 1), 0)::BIGINT AS entered_size,
         coalesce(sum(size) FILTER (WHERE event_type IN (2, 3)), 0)::BIGINT AS cancelled_size,
         coalesce(sum(size) FILTER (WHERE event_type = 4), 0)::BIGINT AS executed_size,
         arg_min(time_s, seq) FILTER (WHERE event_type = 1) AS entry_time_s,
         arg_max(time_s, seq) AS last_time_s,
         CASE WHEN bool_or(event_type = 4) THEN 'executed' WHEN bool_or(event_type = 3) THEN 'cancelled'
              ELSE 'open' END AS outcome
  FROM events GROUP BY ALL
)
SELECT symbol, session_date, order_id, entered_size, cancelled_size, executed_size, entry_time_s,
       last_time_s - entry_time_s AS lifetime_s, outcome
FROM orders"""

ORDER_WITHDRAWALS_SQL = r"""
WITH events AS (SELECT DISTINCT * FROM order_messages),
withdrawn AS (
  SELECT symbol, session_date, order_id, max(seq) FILTER (WHERE event_type = 3) AS withdrawn_seq,
         arg_max(direction, seq) FILTER (WHERE event_type = 3) AS direction,
         arg_max(time_s, seq) FILTER (WHERE event_type = 3) AS withdrawn_s,
         min(seq) FILTER (WHERE event_type = 1) AS entry_seq
  FROM events WHERE event_type IN (1, 2, 3, 4) GROUP BY ALL
  HAVING bool_or(event_type = 3) AND NOT bool_or(event_type = 4)
),
trades AS (SELECT symbol, session_date, seq, time_s, -direction AS other_side FROM events WHERE event_type IN (4, 5))
SELECT w.symbol, w.session_date, w.order_id, w.direction, w.withdrawn_seq,
       CASE WHEN w.entry_seq IS NULL OR t.seq > w.entry_seq THEN t.seq END AS trade_seq,
       CASE WHEN w.entry_seq IS NULL OR t.seq > w.entry_seq THEN w.withdrawn_s - t.time_s END AS since_trade_s
FROM withdrawn w ASOF LEFT JOIN trades t
  ON w.symbol = t.symbol AND w.session_date = t.session_date AND w.direction = t.other_side AND w.withdrawn_seq > t.seq"""

LARGE_PRICE_MOVES_SQL = "WITH " + COUNTED_CTE + r""",
kept AS (SELECT * FROM aligned WHERE """ + _ALL_PRESENT + r"""),
moved AS (
  SELECT symbol, session_date, seq, bid_price_1,
         bid_price_1 - lag(bid_price_1) OVER (PARTITION BY symbol, session_date ORDER BY seq) AS bid_change,
         stddev_samp(bid_price_1) OVER (PARTITION BY symbol, session_date) AS bid_sd
  FROM kept
)
SELECT *, CASE WHEN abs(bid_change) > 2 * bid_sd THEN 1 ELSE 0 END AS large_price_movement FROM moved"""

BOOK_FEATURE_CORRELATION_SQL = "WITH " + COUNTED_CTE + r""",
kept AS (
  SELECT symbol, session_date, bid_price_1::DOUBLE AS bid_price_1, ask_price_1::DOUBLE AS ask_price_1,
         bid_size_1::DOUBLE AS bid_size_1, ask_size_1::DOUBLE AS ask_size_1,
         cancellation_count::DOUBLE AS cancellation_count
  FROM counted WHERE """ + _ALL_PRESENT + r"""
),
names AS (SELECT * FROM (VALUES ('bid_price_1'), ('ask_price_1'), ('bid_size_1'), ('ask_size_1'),
                                ('cancellation_count')) t(name)),
pairs AS (
  SELECT k.symbol, k.session_date, a.name AS col_a, b.name AS col_b,
         CASE a.name WHEN 'bid_price_1' THEN bid_price_1 WHEN 'ask_price_1' THEN ask_price_1
                     WHEN 'bid_size_1' THEN bid_size_1 WHEN 'ask_size_1' THEN ask_size_1
                     ELSE cancellation_count END AS x,
         CASE b.name WHEN 'bid_price_1' THEN bid_price_1 WHEN 'ask_price_1' THEN ask_price_1
                     WHEN 'bid_size_1' THEN bid_size_1 WHEN 'ask_size_1' THEN ask_size_1
                     ELSE cancellation_count END AS y
  FROM kept k, names a, names b
)
SELECT symbol, session_date, col_a, col_b,
       regr_sxy(y, x) / NULLIF(sqrt(regr_sxx(y, x) * regr_syy(y, x)), 0) AS r
FROM pairs GROUP BY ALL"""

LOAD_ORDER_MESSAGES_SQL = r"""
SELECT DISTINCT * FROM order_messages
WHERE event_type BETWEEN 1 AND 7 AND direction IN (1, -1) AND size IS NOT NULL AND size > 0
  AND price IS NOT NULL AND (price > 0 OR (event_type = 7 AND price = -1))"""

LOAD_BOOK_SNAPSHOTS_SQL = r"""
SELECT DISTINCT symbol, session_date, seq, ask_price_1, ask_size_1, bid_price_1, bid_size_1
FROM (SELECT DISTINCT * FROM book_snapshots)"""

# The streamed per-session summary ends equal to the batch summary.
SPOOFING_STREAM_SQL = SPOOFING_SUMMARY_SQL
