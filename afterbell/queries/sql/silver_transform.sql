-- uses: silver_companies, silver_prices, silver_news
SELECT 'companies' AS table_name, (SELECT count(*) FROM raw_companies) AS source_rows,
    count(*) AS row_count, count(DISTINCT ticker) AS ticker_count
FROM silver_companies
UNION ALL
SELECT 'price_snapshots', (SELECT count(*) FROM raw_price_snapshots), count(*), count(DISTINCT ticker)
FROM silver_prices
UNION ALL
SELECT 'news_articles', (SELECT count(*) FROM raw_news_articles), count(*), count(DISTINCT ticker)
FROM silver_news
