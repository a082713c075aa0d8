-- uses: raw_rows
SELECT table_name,
    count(ticker) AS row_count,
    count(DISTINCT (ticker, key_part)) FILTER (ticker IS NOT NULL) AS distinct_keys,
    row_count - distinct_keys AS surplus_rows
FROM (VALUES ('raw_companies'), ('raw_price_snapshots'), ('raw_news_articles')) t (table_name)
LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
