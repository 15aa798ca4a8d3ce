"""Plain-SQL statements of the workbook-series jobs (DuckDB dialect), for cross-engine tests."""

# Distinct cells, NaN as null, the three sheets full-outer-joined on (workbook, date).
ALIGNED_CTE = r"""
cells AS (
  SELECT DISTINCT workbook, sheet, date, CASE WHEN isnan(value) THEN NULL ELSE value END AS value
  FROM workbook_rows
),
oni AS (SELECT workbook, date, value AS oni_change FROM cells WHERE sheet = 'ONI'),
cons AS (SELECT workbook, date, value AS cons FROM cells WHERE sheet = 'CONSUMPTION'),
prices AS (SELECT workbook, date, value AS price FROM cells WHERE sheet = 'PRICES'),
aligned AS (
  SELECT workbook, date, oni_change, cons, price
  FROM oni FULL JOIN cons USING (workbook, date) FULL JOIN prices USING (workbook, date)
),
complete AS (
  SELECT * FROM aligned
  WHERE date IS NOT NULL AND oni_change IS NOT NULL AND cons IS NOT NULL AND price IS NOT NULL
),
long AS (
  SELECT workbook, date, 'oni_change' AS column_name, oni_change AS value FROM complete
  UNION ALL SELECT workbook, date, 'cons', cons FROM complete
  UNION ALL SELECT workbook, date, 'price', price FROM complete
)"""

LOAD_WORKBOOKS_SQL = r"""
SELECT DISTINCT workbook, sheet, date, value FROM workbook_rows
WHERE sheet IN ('ONI', 'CONSUMPTION', 'PRICES') AND date IS NOT NULL AND value IS NOT NULL AND isfinite(value)"""

SERIES_ALIGNMENT_SQL = "WITH " + ALIGNED_CTE + "\nSELECT * FROM aligned ORDER BY workbook, date NULLS LAST"

SERIES_MISSING_COUNTS_SQL = "WITH " + ALIGNED_CTE + r"""
SELECT workbook, column_name, n_rows, n_missing FROM (
  SELECT workbook, count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE date IS NULL)::BIGINT AS m_date,
         count(*) FILTER (WHERE oni_change IS NULL)::BIGINT AS m_oni,
         count(*) FILTER (WHERE cons IS NULL)::BIGINT AS m_cons,
         count(*) FILTER (WHERE price IS NULL)::BIGINT AS m_price
  FROM aligned GROUP BY workbook
) CROSS JOIN LATERAL (VALUES ('date', m_date), ('oni_change', m_oni), ('cons', m_cons), ('price', m_price))
  t(column_name, n_missing)"""

SERIES_SUMMARY_SQL = "WITH " + ALIGNED_CTE + r"""
SELECT workbook, column_name, count(*)::BIGINT AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY workbook, column_name"""

# Pearson r as centred sums of squares: null for fewer than two rows or a constant column.
SERIES_CORRELATION_SQL = "WITH " + ALIGNED_CTE + r""",
w AS (SELECT workbook, unnest([
  {'a': 'oni_change', 'b': 'oni_change', 'x': oni_change, 'y': oni_change},
  {'a': 'oni_change', 'b': 'cons', 'x': oni_change, 'y': cons},
  {'a': 'oni_change', 'b': 'price', 'x': oni_change, 'y': price},
  {'a': 'cons', 'b': 'oni_change', 'x': cons, 'y': oni_change},
  {'a': 'cons', 'b': 'cons', 'x': cons, 'y': cons},
  {'a': 'cons', 'b': 'price', 'x': cons, 'y': price},
  {'a': 'price', 'b': 'oni_change', 'x': price, 'y': oni_change},
  {'a': 'price', 'b': 'cons', 'x': price, 'y': cons},
  {'a': 'price', 'b': 'price', 'x': price, 'y': price}]) AS p FROM complete)
SELECT workbook, p.a AS col_a, p.b AS col_b,
       regr_sxy(p.y, p.x) / NULLIF(sqrt(regr_sxx(p.y, p.x) * regr_syy(p.y, p.x)), 0) AS r
FROM w GROUP BY workbook, p.a, p.b"""

SERIES_LEAD_LAG_SQL = r"""
WITH cells AS (SELECT DISTINCT workbook, sheet, date, value, year(date) * 12 + month(date) AS m
               FROM workbook_rows WHERE date IS NOT NULL AND isfinite(value)),
r AS (
  SELECT a.workbook, CASE b.sheet WHEN 'PRICES' THEN 'price' ELSE 'cons' END AS column_name, (b.m - a.m)::INT AS lag, count(*)::BIGINT AS n,
         regr_sxy(b.value, a.value) / NULLIF(sqrt(regr_sxx(b.value, a.value) * regr_syy(b.value, a.value)), 0) AS r
  FROM cells a JOIN cells b ON a.workbook = b.workbook AND b.m BETWEEN a.m AND a.m + 12
  WHERE a.sheet = 'ONI' AND b.sheet IN ('PRICES', 'CONSUMPTION') GROUP BY ALL),
t AS (SELECT *, max(abs(r)) OVER (PARTITION BY workbook, column_name) AS top FROM r)
SELECT workbook, column_name, lag, n, r,
       coalesce(lag = min(CASE WHEN abs(r) >= top - 1e-9 THEN lag END) OVER (PARTITION BY workbook, column_name), false)::INT AS peak
FROM t"""

SERIES_PROFILE_SQL = "WITH " + ALIGNED_CTE + r""",
c AS (
  SELECT workbook, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS n_complete,
         regr_sxy(price, oni_change) / NULLIF(sqrt(regr_sxx(price, oni_change) * regr_syy(price, oni_change)), 0)
           AS r_oni_price,
         regr_sxy(price, cons) / NULLIF(sqrt(regr_sxx(price, cons) * regr_syy(price, cons)), 0) AS r_cons_price,
         regr_sxy(cons, oni_change) / NULLIF(sqrt(regr_sxx(cons, oni_change) * regr_syy(cons, oni_change)), 0)
           AS r_oni_cons
  FROM complete GROUP BY workbook
)
SELECT a.workbook, a.n_aligned, COALESCE(c.n_complete, 0)::BIGINT AS n_complete, c.first_date, c.last_date,
       c.r_oni_price, c.r_cons_price, c.r_oni_cons
FROM (SELECT workbook, count(*)::BIGINT AS n_aligned FROM aligned GROUP BY workbook) a
LEFT JOIN c USING (workbook)"""

SERIES_DENSITY_SQL = "WITH " + ALIGNED_CTE + r""",
s AS (
  SELECT workbook, column_name, count(*) AS n, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
         stddev_samp(value) * pow(count(*), -0.2) AS h
  FROM long GROUP BY ALL HAVING count(*) >= 2 AND stddev_samp(value) > 0
),
g AS (
  SELECT workbook, column_name, n, h, gi AS grid_index,
         (lo - 3 * h) + ((hi + 3 * h) - (lo - 3 * h)) * gi / 199.0 AS grid_value
  FROM s, range(0, 200) t(gi)
)
SELECT g.workbook, g.column_name, CAST(g.grid_index AS INTEGER) AS grid_index, g.grid_value,
       avg(exp(-((g.grid_value - l.value) / g.h) * ((g.grid_value - l.value) / g.h) / 2)) / (g.h * sqrt(2 * pi()))
         AS density
FROM g JOIN long l USING (workbook, column_name)
GROUP BY g.workbook, g.column_name, g.grid_index, g.grid_value, g.h"""

SERIES_PAIR_DISTRIBUTION_SQL = "WITH " + ALIGNED_CTE + r""",
s AS (
  SELECT workbook, min(oni_change) AS lo_o, max(oni_change) AS hi_o, min(cons) AS lo_c, max(cons) AS hi_c,
         min(price) AS lo_p, max(price) AS hi_p
  FROM complete GROUP BY workbook
),
b AS (
  SELECT c.workbook,
         CASE WHEN hi_o = lo_o THEN 0 ELSE least(floor(10 * (oni_change - lo_o) / (hi_o - lo_o)), 9) END AS bo,
         CASE WHEN hi_c = lo_c THEN 0 ELSE least(floor(10 * (cons - lo_c) / (hi_c - lo_c)), 9) END AS bc,
         CASE WHEN hi_p = lo_p THEN 0 ELSE least(floor(10 * (price - lo_p) / (hi_p - lo_p)), 9) END AS bp
  FROM complete c JOIN s USING (workbook)
),
pairs AS (
  SELECT workbook, 'oni_change' AS col_x, 'price' AS col_y, bo AS bin_x, bp AS bin_y FROM b
  UNION ALL SELECT workbook, 'cons', 'price', bc, bp FROM b
  UNION ALL SELECT workbook, 'oni_change', 'cons', bo, bc FROM b
)
SELECT workbook, col_x, col_y, CAST(bin_x AS INTEGER) AS bin_x, CAST(bin_y AS INTEGER) AS bin_y,
       count(*)::BIGINT AS n
FROM pairs GROUP BY ALL"""

SERIES_TIMELINE_SQL = "WITH " + ALIGNED_CTE + r"""
SELECT date, column_name, count(DISTINCT workbook)::BIGINT AS n_workbooks, count(*)::BIGINT AS n_rows,
       avg(value) AS mean_value
FROM long GROUP BY date, column_name"""
