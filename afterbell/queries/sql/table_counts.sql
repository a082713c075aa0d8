-- uses: raw_rows
SELECT table_name,
    count(batch_id) AS row_count,
    count(batch_id) FILTER (
        batch_id = (SELECT batch_id FROM raw_rows ORDER BY ingested_at DESC, batch_id DESC LIMIT 1)
    ) AS batch_rows
FROM (VALUES ('raw_companies'), ('raw_price_snapshots'), ('raw_news_articles')) raw_tables(table_name)
LEFT JOIN raw_rows USING (table_name)
GROUP BY table_name
