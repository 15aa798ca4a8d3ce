"""Plain-SQL statements of the filing jobs, over tables named as the inputs.

They restate each job in standard SQL (DuckDB dialect) so that tests can check
the Spark jobs against an independent engine on the same tables.
"""

# Parsed, deduplicated candidate submissions: path layout, filed date, form line, EPS.
PARSED_SUBMISSIONS_CTE = r"""
docs AS (
  SELECT DISTINCT path, replace(content, chr(65533), '') AS c FROM filing_docs
),
parts AS (
  SELECT path, c, string_split(path, '/') AS p FROM docs
),
candidates AS (
  SELECT p[-4] AS symbol, p[-2] AS accession_no,
         CAST(try_strptime(NULLIF(regexp_extract(c, '(?i)FILED AS OF DATE:\s*(\d{8})', 1), ''), '%Y%m%d') AS DATE)
           AS filing_date,
         CASE WHEN regexp_matches(c, '(?i)FORM TYPE:\s*10-Q') THEN '10-Q' END AS form_type,
         TRY_CAST(NULLIF(regexp_extract(c,
           '(?i)<us-gaap:EarningsPerShareDiluted\s[^>]*?\bid\s*=\s*(?:"[^"]*"|''[^'']*'')[^>]*>(-?\d+\.\d+)</us-gaap:EarningsPerShareDiluted>',
           1), '') AS DOUBLE) AS eps
  FROM parts
  WHERE len(p) >= 4 AND p[-3] = '10-Q' AND p[-1] = 'full-submission.txt'
),
kept AS (
  SELECT symbol, accession_no, filing_date, form_type, eps FROM candidates
  WHERE filing_date IS NOT NULL AND form_type IS NOT NULL
)"""

CLEAN_BARS_CTE = r"""
distinct_bars AS (SELECT DISTINCT symbol, date, close, adj_close, volume FROM daily_bars),
clean AS (
  SELECT * FROM distinct_bars
  WHERE (symbol, date) IN (SELECT (symbol, date) FROM distinct_bars GROUP BY symbol, date HAVING count(*) = 1)
)"""

FILING_METADATA_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + "\nSELECT * FROM kept"

FILING_QUALITY_REPORT_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + r"""
SELECT symbol, count(*)::BIGINT AS n_files,
       count(*) FILTER (WHERE filing_date IS NULL)::BIGINT AS n_no_date,
       count(*) FILTER (WHERE form_type IS NULL)::BIGINT AS n_no_form,
       count(*) FILTER (WHERE filing_date IS NOT NULL AND form_type IS NOT NULL)::BIGINT AS n_kept,
       count(*) FILTER (WHERE filing_date IS NOT NULL AND form_type IS NOT NULL AND eps IS NOT NULL)::BIGINT AS n_eps
FROM candidates GROUP BY symbol"""

LATEST_FILINGS_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + r"""
SELECT symbol, rank, accession_no, filing_date, eps FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol ORDER BY filing_date DESC, accession_no) AS INTEGER) AS rank
  FROM kept) WHERE rank <= 5"""

PRE_EVENT_STATISTICS_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + "," + CLEAN_BARS_CTE + r""",
returns AS (
  SELECT *, adj_close / NULLIF(lag(adj_close) OVER (PARTITION BY symbol ORDER BY date), 0) - 1 AS adj_ret FROM clean
),
win AS (
  SELECT k.symbol, k.accession_no, k.filing_date, r.date, r.adj_close, r.adj_ret, r.volume,
         row_number() OVER (PARTITION BY k.symbol, k.accession_no ORDER BY r.date) AS up,
         row_number() OVER (PARTITION BY k.symbol, k.accession_no ORDER BY r.date DESC) AS down
  FROM kept k JOIN returns r ON r.symbol = k.symbol
   AND r.date BETWEEN k.filing_date - INTERVAL 14 DAY AND k.filing_date - INTERVAL 1 DAY
)
SELECT symbol, accession_no, filing_date,
       CAST(filing_date - INTERVAL 14 DAY AS DATE) AS pre_window_start,
       CAST(filing_date - INTERVAL 1 DAY AS DATE) AS pre_window_end,
       count(*)::BIGINT AS days_in_window,
       round_even(100 * (max(adj_close) FILTER (WHERE down = 1) / NULLIF(max(adj_close) FILTER (WHERE up = 1), 0) - 1), 2)
         AS cumulative_return_pct,
       round_even(100 * avg(adj_ret), 2) AS avg_daily_return_pct,
       round_even(avg(volume), 2) AS avg_volume
FROM win GROUP BY symbol, accession_no, filing_date"""

PRE_EVENT_MOVE_BODY = "WITH " + PARSED_SUBMISSIONS_CTE + "," + CLEAN_BARS_CTE + r""",
win AS (
  SELECT k.symbol, k.accession_no, k.filing_date, k.eps, c.date, c.adj_close,
         row_number() OVER (PARTITION BY k.symbol, k.accession_no ORDER BY c.date) AS up,
         row_number() OVER (PARTITION BY k.symbol, k.accession_no ORDER BY c.date DESC) AS down
  FROM kept k LEFT JOIN clean c ON c.symbol = k.symbol
   AND c.date BETWEEN k.filing_date - INTERVAL 15 DAY AND k.filing_date - INTERVAL 1 DAY
),
agg AS (
  SELECT symbol, accession_no, filing_date, any_value(eps) AS eps, count(date)::BIGINT AS days_in_window,
         max(adj_close) FILTER (WHERE down = 1 AND date IS NOT NULL)
           / NULLIF(max(adj_close) FILTER (WHERE up = 1 AND date IS NOT NULL), 0) - 1 AS m
  FROM win GROUP BY symbol, accession_no, filing_date
),
moves AS (
  SELECT symbol, accession_no, filing_date,
         CAST(filing_date - INTERVAL 15 DAY AS DATE) AS start_date,
         CAST(filing_date - INTERVAL 1 DAY AS DATE) AS end_date,
         days_in_window, round_even(100 * m, 2) AS net_move_pct,
         CASE WHEN m < 0 THEN 'down' WHEN m >= 0 THEN 'up' END AS direction,
         eps AS eps_diluted
  FROM agg
)"""

PRE_EVENT_MOVE_SQL = PRE_EVENT_MOVE_BODY + "\nSELECT * FROM moves ORDER BY filing_date DESC, symbol, accession_no"

PRE_MOVE_SUMMARY_SQL = PRE_EVENT_MOVE_BODY + r"""
SELECT symbol,
       CASE WHEN eps_diluted < 0 THEN 'negative' WHEN eps_diluted >= 0 THEN 'nonnegative' ELSE 'unknown' END
         AS eps_sign,
       count(*)::BIGINT AS n_filings,
       count(*) FILTER (WHERE direction = 'up')::BIGINT AS n_up,
       count(*) FILTER (WHERE direction = 'down')::BIGINT AS n_down,
       count(*) FILTER (WHERE days_in_window = 0)::BIGINT AS n_empty,
       avg(net_move_pct) AS mean_move_pct
FROM moves GROUP BY 1, 2"""

EPS_CHANGE_AFTER_MOVE_SQL = PRE_EVENT_MOVE_BODY + r""",
following AS (
  SELECT *, lag(eps_diluted) OVER (PARTITION BY symbol ORDER BY filing_date, accession_no) AS previous_eps
  FROM moves WHERE eps_diluted IS NOT NULL
)
SELECT symbol, accession_no, filing_date, eps_diluted AS eps, previous_eps, eps_diluted - previous_eps AS eps_change,
       net_move_pct, direction,
       CASE WHEN direction IS NULL OR eps_diluted = previous_eps THEN NULL
            WHEN direction = 'up' AND eps_diluted > previous_eps THEN 1
            WHEN direction = 'down' AND eps_diluted < previous_eps THEN 1 ELSE 0 END AS foreseen
FROM following WHERE previous_eps IS NOT NULL"""

FILING_EVENT_STUDY_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + "," + CLEAN_BARS_CTE + r""",
returns AS (
  SELECT symbol, date, row_number() OVER w AS nth, adj_close / NULLIF(lag(adj_close) OVER w, 0) - 1 AS r
  FROM clean WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
finite AS (SELECT symbol, date, nth, CASE WHEN isfinite(r) THEN r END AS r FROM returns),
abnormal AS (SELECT symbol, date, nth, r - avg(r) OVER (PARTITION BY date) AS a FROM finite),
starts AS (
  SELECT CASE WHEN eps < 0 THEN 'negative' WHEN eps >= 0 THEN 'nonnegative' ELSE 'unknown' END AS eps_sign, symbol,
         (SELECT min(nth) FROM abnormal b WHERE b.symbol = kept.symbol AND b.date >= kept.filing_date) AS day_0
  FROM kept
),
days AS (
  SELECT eps_sign, CAST(nth - day_0 AS INTEGER) AS day, count(*) AS n_filings, avg(a) AS mean_abnormal, stddev_samp(a) AS sd
  FROM starts JOIN abnormal USING (symbol) WHERE abs(nth - day_0) <= 15 AND a IS NOT NULL GROUP BY 1, 2
)
SELECT eps_sign, day, n_filings, mean_abnormal, sum(mean_abnormal) OVER (PARTITION BY eps_sign ORDER BY day) AS cum_abnormal,
       CASE WHEN sd > 0 THEN mean_abnormal / (sd / sqrt(n_filings)) END AS t_stat
FROM days"""

FILINGS_WITHOUT_PRICES_SQL = "WITH " + PARSED_SUBMISSIONS_CTE + "," + CLEAN_BARS_CTE + r"""
SELECT k.symbol, k.accession_no, k.filing_date,
       EXISTS (SELECT 1 FROM clean c WHERE c.symbol = k.symbol) AS has_any_bars
FROM kept k
WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.symbol = k.symbol
                  AND c.date BETWEEN k.filing_date - INTERVAL 15 DAY AND k.filing_date - INTERVAL 1 DAY)"""

# The streamed filing table ends equal to the batch filing table.
FILING_STREAM_SQL = FILING_METADATA_SQL
