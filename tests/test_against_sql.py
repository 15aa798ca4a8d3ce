"""Every job with a plain-SQL statement gives the same rows as DuckDB, on the sf0.01 tables and on
the small tables with nulls, repeated rows and repeated keys."""

import pytest

from compare import diff, duck, spark_rows, sql_rows
from marketlab.plans import (bars, bars_sql, filings, filings_sql, labelled, labelled_sql, news, news_sql,
                             orderbook, orderbook_sql, portfolio, portfolio_sql, series, series_sql)

CASES = [
    (bars.load_daily_bars, bars_sql.LOAD_DAILY_BARS_SQL),
    (bars.daily_returns, bars_sql.DAILY_RETURNS_SQL),
    (bars.panic_days, bars_sql.PANIC_DAYS_SQL),
    (bars.panic_day_counts, bars_sql.PANIC_DAY_COUNTS_SQL),
    (bars.price_history, bars_sql.PRICE_HISTORY_SQL),
    (news.news_headlines, news_sql.NEWS_HEADLINES_SQL),
    (news.news_search, news_sql.NEWS_SEARCH_SQL),
    (news.news_volume_by_day, news_sql.NEWS_VOLUME_BY_DAY_SQL),
    (labelled.load_labelled_points, labelled_sql.LOAD_LABELLED_POINTS_SQL),
    (labelled.standardize_features, labelled_sql.STANDARDIZE_FEATURES_SQL),
    (labelled.rule_classification_report, labelled_sql.RULE_CLASSIFICATION_REPORT_SQL),
    (news.panic_search_words, news_sql.PANIC_SEARCH_WORDS_SQL),
    (series.load_workbooks, series_sql.LOAD_WORKBOOKS_SQL),
    (series.series_alignment, series_sql.SERIES_ALIGNMENT_SQL),
    (series.series_missing_counts, series_sql.SERIES_MISSING_COUNTS_SQL),
    (series.series_summary, series_sql.SERIES_SUMMARY_SQL),
    (series.series_correlation, series_sql.SERIES_CORRELATION_SQL),
    (series.series_lead_lag, series_sql.SERIES_LEAD_LAG_SQL),
    (series.series_profile, series_sql.SERIES_PROFILE_SQL),
    (series.series_density, series_sql.SERIES_DENSITY_SQL),
    (series.series_pair_distribution, series_sql.SERIES_PAIR_DISTRIBUTION_SQL),
    (series.series_timeline, series_sql.SERIES_TIMELINE_SQL),
    (filings.filing_metadata, filings_sql.FILING_METADATA_SQL),
    (filings.latest_filings, filings_sql.LATEST_FILINGS_SQL),
    (filings.pre_event_statistics, filings_sql.PRE_EVENT_STATISTICS_SQL),
    (filings.pre_event_move, filings_sql.PRE_EVENT_MOVE_SQL),
    (filings.pre_move_summary, filings_sql.PRE_MOVE_SUMMARY_SQL),
    (filings.eps_change_after_move, filings_sql.EPS_CHANGE_AFTER_MOVE_SQL),
    (filings.filing_event_study, filings_sql.FILING_EVENT_STUDY_SQL),
    (filings.filings_without_prices, filings_sql.FILINGS_WITHOUT_PRICES_SQL),
    (filings.filing_quality_report, filings_sql.FILING_QUALITY_REPORT_SQL),
    (orderbook.spoofing_screen, orderbook_sql.SPOOFING_SCREEN_SQL),
    (orderbook.spoofing_summary, orderbook_sql.SPOOFING_SUMMARY_SQL),
    (orderbook.spoofing_episodes, orderbook_sql.SPOOFING_EPISODES_SQL),
    (orderbook.order_outcomes, orderbook_sql.ORDER_OUTCOMES_SQL),
    (orderbook.order_withdrawals, orderbook_sql.ORDER_WITHDRAWALS_SQL),
    (orderbook.large_price_moves, orderbook_sql.LARGE_PRICE_MOVES_SQL),
    (orderbook.book_feature_correlation, orderbook_sql.BOOK_FEATURE_CORRELATION_SQL),
    (orderbook.load_order_messages, orderbook_sql.LOAD_ORDER_MESSAGES_SQL),
    (orderbook.load_book_snapshots, orderbook_sql.LOAD_BOOK_SNAPSHOTS_SQL),
    (portfolio.validate_portfolios, portfolio_sql.VALIDATE_PORTFOLIOS_SQL),
    (portfolio.portfolio_cost_matrix, portfolio_sql.PORTFOLIO_COST_MATRIX_SQL),
    (portfolio.sparse_cost_terms, portfolio_sql.SPARSE_COST_TERMS_SQL),
    (portfolio.score_portfolios, portfolio_sql.SCORE_PORTFOLIOS_SQL),
    (portfolio.best_portfolios, portfolio_sql.BEST_PORTFOLIOS_SQL),
    (portfolio.portfolio_selection, portfolio_sql.PORTFOLIO_SELECTION_SQL),
    (portfolio.outcome_frequencies, portfolio_sql.OUTCOME_FREQUENCIES_SQL),
    (portfolio.sample_quality, portfolio_sql.SAMPLE_QUALITY_SQL),
]

WRITES = {"load_daily_bars", "panic_days", "news_headlines", "load_labelled_points", "load_workbooks",
          "series_profile", "filing_metadata", "spoofing_screen",
          "spoofing_episodes", "order_outcomes", "load_order_messages", "load_book_snapshots",
          "validate_portfolios", "portfolio_selection"}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sf001, con, out_dir, job, sql):
    df = job(spark, sf001, out_dir=out_dir) if job.__name__ in WRITES else job(spark, sf001)
    problem = diff(spark_rows(df), sql_rows(con, sql))
    assert not problem, problem


@pytest.fixture(scope="module")
def odd_con(odd):
    return duck(odd)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, odd_con, out_dir, job, sql):
    df = job(spark, odd, out_dir=out_dir) if job.__name__ in WRITES else job(spark, odd)
    problem = diff(spark_rows(df), sql_rows(odd_con, sql))
    assert not problem, problem
