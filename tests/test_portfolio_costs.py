"""Costs of asset subsets, on small made-up problems."""

import random

from marketlab.plans import portfolio

ASSETS, CELLS = "problem_id long, i int, mu double", "problem_id long, i int, j int, cov double"


def test_costs_are_sums_in_the_order_of_the_cells(spark):
    rng, mu, cov = random.Random(7), {}, {}
    for problem, n in enumerate((1, 3, 5, 7, 4)):
        for i in range(n):
            # The last problem has no term at all.
            mu[problem, i] = rng.random() if problem < 4 else 0.0
            for j in range(i, n):
                cov[problem, i, j] = cov[problem, j, i] = rng.choice((0.0, rng.uniform(-1, 1))) if problem < 4 else 0.0
    tables = (spark.createDataFrame([(*key, v) for key, v in mu.items()], ASSETS),
              spark.createDataFrame([(*key, v) for key, v in cov.items()], CELLS))
    scored = portfolio.scored_masks(*tables)

    def cost(problem, n, mask):
        total = 0.0
        for i in range(n):
            for j in range(i, n):
                if mask >> i & mask >> j & 1:
                    total += cov[problem, i, i] - mu[problem, i] if i == j else 2.0 * cov[problem, i, j]
        return total

    # Equal to the last bit, as the cheapest of nearly equal subsets depends on it.
    assert ({(r.problem_id, r.mask): r.cost for r in scored.collect()}
            == {(p, m): cost(p, n, m) for p, n in enumerate((1, 3, 5, 7, 4)) for m in range(2 ** n)})
    assert scored.count() == 2 + 8 + 32 + 128 + 16
    # Spark interprets lambdas, which is slow for every subset.
    assert "lambda" not in scored._jdf.queryExecution().executedPlan().toString()

    ranked = lambda rows, k: sorted((r.problem_id, r["rank"], r.mask, r.cost) for r in portfolio.top_masks(rows, k).collect())
    for k in (1, 3, 40):
        assert ranked(portfolio.scored_masks(*tables, best=k), k) == ranked(scored, k)


def test_a_selection_checks_its_problems_once(spark, out_dir, monkeypatch):
    spark.createDataFrame([(1, 0, 0.5), (2, 1, 0.5)], ASSETS).write.parquet(f"{out_dir}/portfolio_assets.parquet")
    spark.createDataFrame([(1, 0, 0, 0.1)], CELLS).write.parquet(f"{out_dir}/asset_covariance.parquet")
    checks, check = [], portfolio.problem_status
    monkeypatch.setattr(portfolio, "problem_status", lambda *tables: checks.append(1) or check(*tables))
    assert [(r.problem_id, r.bits) for r in portfolio.portfolio_selection(spark, out_dir, out_dir).collect()] == [(1, "1")]
    assert [r.problem_id for r in spark.read.parquet(f"{out_dir}/portfolio_quarantine").collect()] == [2]
    assert len(checks) == 1
