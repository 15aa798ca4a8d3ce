"""Plain-SQL statements of the news jobs (DuckDB dialect), for cross-engine tests."""

from marketlab.plans.bars_sql import PANIC_DAYS_SQL

# Headline rows of usable payloads: status 200, body a JSON object, article with a well-formed seendate.
HEADLINES_CTE = r"""
payloads AS (SELECT DISTINCT ON (payload_id) * FROM news_payloads ORDER BY payload_id),
usable AS (
  SELECT payload_id, query,
         from_json(body, '{"articles": [{"title": "VARCHAR", "seendate": "VARCHAR"}]}') AS j
  FROM payloads WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
),
arts AS (
  SELECT payload_id, query, unnest(j.articles) AS art, generate_subscripts(j.articles, 1) - 1 AS article_index
  FROM usable WHERE j.articles IS NOT NULL
),
heads AS (
  SELECT payload_id, CAST(article_index AS INTEGER) AS article_index, query,
         CAST(strptime(substr(art.seendate, 1, 8), '%Y%m%d') AS DATE) AS date,
         COALESCE(art.title, '') AS headline
  FROM arts WHERE art.seendate IS NOT NULL AND regexp_full_match(art.seendate, '\d{8}T\d{6}Z')
)"""

NEWS_HEADLINES_SQL = "WITH " + HEADLINES_CTE + "\nSELECT payload_id, article_index, query, date, headline FROM heads"

NEWS_SEARCH_SQL = "WITH " + HEADLINES_CTE + r"""
SELECT payload_id, article_index, date, headline FROM heads
WHERE date BETWEEN DATE '2028-01-01' AND DATE '2031-12-31' AND contains(lower(headline), 'market')"""

NEWS_VOLUME_BY_DAY_SQL = "WITH " + HEADLINES_CTE + r"""
SELECT query, date, count(*)::BIGINT AS n_headlines, count(DISTINCT payload_id)::BIGINT AS n_payloads,
       count(*) FILTER (WHERE regexp_replace(headline, '^\s+|\s+$', '', 'g') = '')::BIGINT AS n_empty
FROM heads GROUP BY query, date"""

# The streamed headline table ends equal to the batch headline table.
NEWS_STREAM_HEADLINES_SQL = "WITH " + HEADLINES_CTE + "\nSELECT payload_id, article_index, date, headline FROM heads"

PANIC_SEARCH_WORDS_SQL = f"""
WITH headlines AS ({NEWS_HEADLINES_SQL}), flagged AS ({PANIC_DAYS_SQL}),
share AS (SELECT date, avg(panic_day) AS share FROM flagged GROUP BY date),
dated AS (SELECT date, share, list_distinct([lower(w) FOR w IN regexp_extract_all(headline, '\\p{{L}}+')]) AS words
          FROM headlines JOIN share USING (date)),
usual AS (SELECT avg(share) AS usual FROM (SELECT DISTINCT date, share FROM dated)),
per_day AS (SELECT word, date, count(*) AS n, any_value(share) AS share FROM (SELECT date, share, unnest(words) AS word FROM dated) GROUP BY ALL)
SELECT word, sum(n)::BIGINT AS n_headlines, count(*)::BIGINT AS n_days, avg(share) AS panic_share, avg(share) / NULLIF(any_value(usual), 0) AS lift
FROM per_day, usual GROUP BY word"""
