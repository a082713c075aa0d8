-- uses: silver_news, silver_companies
SELECT article_id, ticker, title, description,
    ticker || ' | ' || title || ' | ' || coalesce(description, '') AS search_text,
    publisher_name, sentiment, published_utc, published_ts, article_age_days, has_sentiment
FROM silver_news
UNION ALL
SELECT 'company_' || ticker, ticker, name, description,
    ticker || coalesce(' | ' || name, '') || ' | ' || description,
    'Company Profile', 'neutral', '2025-03-05', TIMESTAMPTZ '2025-03-05 00:00:00+00', 0, false
FROM silver_companies
WHERE description IS NOT NULL
