-- The rows of every table that hangs on a company, and of the companies themselves.
SELECT 'raw_companies' AS table_name, ticker, run_date::VARCHAR AS row_key FROM raw_companies
UNION ALL SELECT 'raw_price_snapshots', ticker, snapshot_date::VARCHAR FROM raw_price_snapshots
UNION ALL SELECT 'raw_news_articles', ticker, article_id FROM raw_news_articles
UNION ALL SELECT 'research_notes', ticker, id FROM research_notes
UNION ALL SELECT 'analysis_reports', ticker, id FROM analysis_reports
