-- uses: silver_companies, silver_prices, silver_news
-- Each row for the relational model, with the first kind of rule that it breaks by itself.
SELECT * EXCLUDE (missing, too_long, too_large),
    CASE WHEN missing THEN 'not_null'
        WHEN too_long OR length(ticker) > 10 OR length(user_email) > 255 THEN 'max_length'
        WHEN too_large THEN 'decimal_range' END AS broken
FROM (
    SELECT 'companies' AS table_name, ticker AS row_key, ticker, name IS NULL AS missing,
        length(name) > 255 OR length(exchange) > 20 OR length(sic_description) > 180 AS too_long,
        abs(market_cap) >= 1e18 AS too_large
    FROM silver_companies
    UNION ALL BY NAME
    SELECT 'price_snapshots' AS table_name, snapshot_date::VARCHAR AS row_key, ticker,
        greatest(abs(open), abs(high), abs(low), abs(close)) >= 1e8 AS too_large
    FROM silver_prices
    UNION ALL BY NAME
    SELECT 'news_articles' AS table_name, article_id AS row_key, ticker, published_ts IS NULL AS missing,
        length(title) > 512 OR length(publisher_name) > 120 AS too_long
    FROM silver_news
    UNION ALL BY NAME
    SELECT 'watchlist_tickers' AS table_name, id AS row_key, ticker, user_email, watchlist, added_at,
        watchlist IS NULL AS missing, length(watchlist) > 120 AS too_long
    FROM watchlists
    UNION ALL BY NAME
    SELECT 'research_notes' AS table_name, id AS row_key, ticker, user_email, note IS NULL AS missing
    FROM research_notes
    UNION ALL BY NAME
    SELECT 'analysis_reports' AS table_name, id AS row_key, ticker, user_email, report_text IS NULL AS missing,
        length(agent_model) > 80 AS too_long
    FROM analysis_reports
)
