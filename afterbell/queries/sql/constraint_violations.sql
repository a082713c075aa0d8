-- uses: silver_companies, silver_prices, silver_news
SELECT table_name, result[1] AS rule, result[2] AS column_name, result[3] AS violations
FROM (
    SELECT 'companies' AS table_name, unnest([
        ('not_null', 'name', count(*) FILTER (name IS NULL)),
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('max_length', 'name', count(*) FILTER (length(name) > 255)),
        ('max_length', 'exchange', count(*) FILTER (length(exchange) > 20)),
        ('max_length', 'sic_description', count(*) FILTER (length(sic_description) > 180)),
        ('decimal_range', 'market_cap', count(*) FILTER (abs(market_cap) >= 1e18))
    ]) AS result FROM silver_companies
    UNION ALL SELECT 'price_snapshots', unnest([
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('decimal_range', 'open', count(*) FILTER (abs(open) >= 1e8)),
        ('decimal_range', 'high', count(*) FILTER (abs(high) >= 1e8)),
        ('decimal_range', 'low', count(*) FILTER (abs(low) >= 1e8)),
        ('decimal_range', 'close', count(*) FILTER (abs(close) >= 1e8))
    ]) FROM silver_prices
    UNION ALL SELECT 'news_articles', unnest([
        ('not_null', 'published_ts', count(*) FILTER (published_ts IS NULL)),
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('max_length', 'title', count(*) FILTER (length(title) > 512)),
        ('max_length', 'publisher_name', count(*) FILTER (length(publisher_name) > 120))
    ]) FROM silver_news
    UNION ALL SELECT 'watchlists', unnest([
        ('not_null', 'watchlist', count(*) FILTER (watchlist IS NULL)),
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('max_length', 'user_email', count(*) FILTER (length(user_email) > 255)),
        ('max_length', 'watchlist', count(*) FILTER (length(watchlist) > 120)),
        ('unique', 'ticker',
            count(watchlist) - count(DISTINCT (user_email, watchlist, ticker)) FILTER (watchlist IS NOT NULL))
    ]) FROM watchlists
    UNION ALL SELECT 'research_notes', unnest([
        ('not_null', 'note', count(*) FILTER (note IS NULL)),
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('max_length', 'user_email', count(*) FILTER (length(user_email) > 255))
    ]) FROM research_notes
    UNION ALL SELECT 'analysis_reports', unnest([
        ('not_null', 'report_text', count(*) FILTER (report_text IS NULL)),
        ('max_length', 'ticker', count(*) FILTER (length(ticker) > 10)),
        ('max_length', 'user_email', count(*) FILTER (length(user_email) > 255)),
        ('max_length', 'agent_model', count(*) FILTER (length(agent_model) > 80))
    ]) FROM analysis_reports
)
