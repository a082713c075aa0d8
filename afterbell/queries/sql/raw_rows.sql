-- The rows of the three raw tables, with the key column other than the ticker as text.
SELECT 'raw_companies' AS table_name, ticker, run_date::VARCHAR AS key_part, batch_id, ingested_at, raw_json, run_date
FROM raw_companies
UNION ALL
SELECT 'raw_price_snapshots', ticker, snapshot_date::VARCHAR, batch_id, ingested_at, raw_json, run_date
FROM raw_price_snapshots
UNION ALL
SELECT 'raw_news_articles', ticker, article_id, batch_id, ingested_at, raw_json, run_date
FROM raw_news_articles
