-- uses: bronze_ingest_companies, bronze_ingest_prices, bronze_ingest_news
SELECT 'raw_companies' AS table_name, ticker, run_date::VARCHAR AS key_part, batch_id, ingested_at,
    market_cap, NULL::DOUBLE AS close, NULL::VARCHAR AS title
FROM bronze_ingest_companies
UNION ALL
SELECT 'raw_price_snapshots', ticker, snapshot_date::VARCHAR, batch_id, ingested_at, NULL, close, NULL
FROM bronze_ingest_prices
UNION ALL
SELECT 'raw_news_articles', ticker, article_id, batch_id, ingested_at, NULL, NULL, title
FROM bronze_ingest_news
