"""Plain-SQL statements of the labelled-point jobs (DuckDB dialect), for cross-engine tests."""

TRAINING_CTE = r"""
training AS (
  SELECT DISTINCT row_id, x0, x1, x2, x3, label FROM labelled_points
  WHERE x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL AND x3 IS NOT NULL AND label IN (0, 1)
)"""

LOAD_LABELLED_POINTS_SQL = "WITH " + TRAINING_CTE + "\nSELECT * FROM training"

STANDARDIZE_FEATURES_SQL = "WITH " + TRAINING_CTE + r""",
s AS (SELECT avg(x0) m0, avg(x1) m1, avg(x2) m2, avg(x3) m3,
             COALESCE(NULLIF(stddev_pop(x0), 0), 1) d0, COALESCE(NULLIF(stddev_pop(x1), 0), 1) d1,
             COALESCE(NULLIF(stddev_pop(x2), 0), 1) d2, COALESCE(NULLIF(stddev_pop(x3), 0), 1) d3 FROM training)
SELECT row_id, (x0 - m0) / d0 AS z0, (x1 - m1) / d1 AS z1, (x2 - m2) / d2 AS z2, (x3 - m3) / d3 AS z3, label
FROM training, s"""

RULE_CLASSIFICATION_REPORT_SQL = "WITH " + TRAINING_CTE + r""",
p AS (SELECT label, CASE WHEN x0 > 0.0 THEN 1 ELSE 0 END AS pred FROM training),
c AS (
  SELECT k AS cls,
         COALESCE(count(*) FILTER (WHERE label = k AND pred = k) / NULLIF(count(*) FILTER (WHERE pred = k), 0), 0) AS pr,
         COALESCE(count(*) FILTER (WHERE label = k AND pred = k) / NULLIF(count(*) FILTER (WHERE label = k), 0), 0) AS re,
         count(*) FILTER (WHERE label = k) AS support
  FROM p, (VALUES (0), (1)) t(k) GROUP BY k
),
f AS (SELECT *, COALESCE(2 * pr * re / NULLIF(pr + re, 0), 0) AS f1 FROM c),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = pred) AS correct FROM p)
SELECT CAST(cls AS VARCHAR) AS metric_row, pr AS precision, re AS recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, correct / n, n::BIGINT FROM n
UNION ALL SELECT 'macro avg', avg(pr), avg(re), avg(f1), (SELECT n FROM n)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', sum(pr * support) / (SELECT n FROM n), sum(re * support) / (SELECT n FROM n),
                 sum(f1 * support) / (SELECT n FROM n), (SELECT n FROM n)::BIGINT FROM f"""
