-- uses: silver_companies, silver_prices, silver_news
-- The events that start a log, apart from their ids.
SELECT source_table, 'INSERT' AS operation, ticker, record_key, snapshot_date, snapshot::VARCHAR AS record_snapshot,
    0::BIGINT AS commit_version, TIMESTAMPTZ '2025-03-05 00:00:00+00' AS commit_ts
FROM (
    SELECT 'companies' AS source_table, ticker, ticker AS record_key, NULL::DATE AS snapshot_date,
        to_json(struct_pack(ticker, name, exchange_name, market_cap_billions)) AS snapshot
    FROM silver_companies
    UNION ALL
    SELECT 'price_snapshots', ticker, ticker, snapshot_date,
        to_json(struct_pack(ticker, snapshot_date, open, close, daily_return_pct))
    FROM silver_prices
    UNION ALL
    SELECT 'news_articles', ticker, article_id, NULL, to_json(struct_pack(ticker, title, sentiment, article_age_days))
    FROM silver_news
)
