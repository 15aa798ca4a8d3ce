"""Plain-SQL statements of the portfolio jobs (DuckDB dialect), for cross-engine tests."""

# Problems whose asset indices are 0..n-1 and whose covariance cells are complete,
# unique, in range and symmetric; then the cost cells q = cov - diag(mu).
VALIDATION_CTE = r"""
a AS (
  SELECT problem_id, count(*) AS n_assets, count(DISTINCT i) AS nd, min(i) AS mi, max(i) AS ma
  FROM portfolio_assets GROUP BY problem_id
),
cells AS (
  SELECT problem_id, i, j, count(*) AS copies, min(cov) AS cov FROM asset_covariance GROUP BY ALL
),
checked AS (
  SELECT c.problem_id, c.i, c.j, c.copies, c.cov, t.cov AS cov_t,
         (c.i >= 0 AND c.j >= 0 AND c.i < a.n_assets AND c.j < a.n_assets) AS in_range
  FROM cells c LEFT JOIN a USING (problem_id)
  LEFT JOIN cells t ON t.problem_id = c.problem_id AND t.i = c.j AND t.j = c.i
),
cstat AS (
  SELECT problem_id,
         count(*) FILTER (WHERE in_range) AS n_in_range,
         count(*) FILTER (WHERE in_range IS NOT TRUE OR copies > 1) AS n_extra,
         count(*) FILTER (WHERE in_range AND (cov_t IS NULL OR cov_t <> cov)) AS n_asym
  FROM checked GROUP BY problem_id
),
status AS (
  SELECT COALESCE(a.problem_id, cstat.problem_id) AS problem_id,
         COALESCE(a.n_assets, 0)::BIGINT AS n_assets,
         CASE WHEN NOT COALESCE(a.n_assets >= 1 AND a.nd = a.n_assets AND a.mi = 0 AND a.ma = a.n_assets - 1, FALSE)
                THEN 'bad_assets'
              WHEN COALESCE(n_in_range, 0) < COALESCE(a.n_assets, 0) * COALESCE(a.n_assets, 0) THEN 'missing_cell'
              WHEN COALESCE(n_extra, 0) > 0 THEN 'extra_cell'
              WHEN COALESCE(n_asym, 0) > 0 THEN 'asymmetric'
              ELSE 'ok' END AS status
  FROM a FULL JOIN cstat ON a.problem_id = cstat.problem_id
),
valid AS (SELECT problem_id, n_assets AS n FROM status WHERE status = 'ok'),
q AS (
  SELECT c.problem_id, c.i, c.j, c.cov - CASE WHEN c.i = c.j THEN m.mu ELSE 0 END AS q
  FROM asset_covariance c JOIN valid v USING (problem_id)
  JOIN portfolio_assets m ON m.problem_id = c.problem_id AND m.i = c.i
)"""

# Every mask of every valid problem with its cost x'Qx, by brute force over all cells.
SCORED_CTE = VALIDATION_CTE + r""",
masks AS (SELECT problem_id, n, unnest(range(0, (1::BIGINT << n))) AS mask FROM valid),
scored AS (
  SELECT m.problem_id, m.n, m.mask,
         COALESCE(sum(q.q) FILTER (WHERE ((m.mask >> q.i) & 1) = 1 AND ((m.mask >> q.j) & 1) = 1), 0) AS cost
  FROM masks m LEFT JOIN q ON q.problem_id = m.problem_id
  GROUP BY m.problem_id, m.n, m.mask
),
named AS (
  SELECT problem_id, n, mask, cost,
         (SELECT string_agg(CASE WHEN ((mask >> k) & 1) = 1 THEN '1' ELSE '0' END, '' ORDER BY k)
          FROM range(0, n) t(k)) AS bits
  FROM scored
)"""

VALIDATE_PORTFOLIOS_SQL = "WITH " + VALIDATION_CTE + "\nSELECT problem_id, n_assets, status FROM status"

PORTFOLIO_COST_MATRIX_SQL = "WITH " + VALIDATION_CTE + "\nSELECT problem_id, i, j, q FROM q"

SPARSE_COST_TERMS_SQL = "WITH " + VALIDATION_CTE + "\nSELECT problem_id, i, j, q FROM q WHERE j >= i AND abs(q) > 1e-9"

SCORE_PORTFOLIOS_SQL = "WITH " + SCORED_CTE + "\nSELECT problem_id, mask, bits, cost FROM named"

BEST_PORTFOLIOS_SQL = "WITH " + SCORED_CTE + r"""
SELECT problem_id, rank, mask, bits, cost FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY problem_id ORDER BY cost, mask) AS INTEGER) AS rank FROM named)
WHERE rank <= 3"""

PORTFOLIO_SELECTION_SQL = "WITH " + SCORED_CTE + r"""
SELECT problem_id, mask, bits, cost, CAST(bit_count(mask) AS INTEGER) AS n_chosen FROM (
  SELECT *, row_number() OVER (PARTITION BY problem_id ORDER BY cost, mask) AS rank FROM named)
WHERE rank = 1"""

VALID_SAMPLES_CTE = r"""
samples AS (
  SELECT sample_id, problem_id, spins FROM portfolio_samples
  WHERE spins IS NOT NULL
    AND len(list_filter(spins, lambda x: x IS NULL OR x NOT IN (1, -1))) = 0
),
sbits AS (
  SELECT sample_id, problem_id,
         array_to_string(list_transform(spins, lambda x: CASE WHEN x = -1 THEN '1' ELSE '0' END), '') AS bits
  FROM samples
)"""

OUTCOME_FREQUENCIES_SQL = "WITH " + VALID_SAMPLES_CTE + r"""
SELECT problem_id, bits, n, n / sum(n) OVER (PARTITION BY problem_id) AS share,
       CAST(row_number() OVER (PARTITION BY problem_id ORDER BY bits) AS INTEGER) AS rank
FROM (SELECT problem_id, bits, count(*)::BIGINT AS n FROM sbits GROUP BY ALL)"""

SAMPLE_QUALITY_SQL = "WITH " + SCORED_CTE + "," + VALID_SAMPLES_CTE + r""",
costed AS (
  SELECT s.problem_id, s.bits, nm.cost FROM sbits s JOIN named nm ON nm.problem_id = s.problem_id AND nm.bits = s.bits
),
best AS (SELECT problem_id, min(cost) AS best_cost FROM named GROUP BY problem_id),
freq AS (SELECT problem_id, bits, cost, count(*) AS n FROM costed GROUP BY ALL),
top AS (
  SELECT problem_id, bits AS top_bits, cost AS top_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY problem_id ORDER BY n DESC, bits) AS r FROM freq) WHERE r = 1
)
SELECT t.problem_id, (SELECT count(*) FROM costed c WHERE c.problem_id = t.problem_id)::BIGINT AS n_samples,
       top_bits, top_cost, b.best_cost, top_cost - b.best_cost AS gap,
       (SELECT count(*) FILTER (WHERE abs(c.cost - b.best_cost) <= 1e-12) / count(*)
        FROM costed c WHERE c.problem_id = t.problem_id) AS p_optimal
FROM top t JOIN best b USING (problem_id)"""
