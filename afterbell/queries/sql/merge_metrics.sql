-- uses: raw_rows, parsed_profiles, parsed_bars, parsed_articles
WITH batch AS (
    SELECT 'raw_companies' AS table_name, ticker, run_date::VARCHAR AS key_part, wins FROM parsed_profiles
    UNION ALL SELECT 'raw_price_snapshots', ticker, snapshot_date::VARCHAR, wins FROM parsed_bars
    UNION ALL SELECT 'raw_news_articles', ticker, article_id, wins FROM parsed_articles
), matched AS (
    SELECT table_name, wins, (
        SELECT count(*) FROM raw_rows r
        WHERE r.table_name = b.table_name AND r.ticker = b.ticker AND r.key_part IS NOT DISTINCT FROM b.key_part
    ) AS copies
    FROM batch b
)
SELECT t.table_name,
    count(wins) AS source_rows,
    count(*) FILTER (NOT wins) AS collapsed_rows,
    coalesce(sum(copies) FILTER (wins AND t.table_name != 'raw_news_articles'), 0)::BIGINT AS updated_rows,
    count(*) FILTER (wins AND copies = 0) AS inserted_rows,
    inserted_rows + (SELECT count(*) FROM raw_rows r WHERE r.table_name = t.table_name) AS rows_after
FROM (VALUES ('raw_companies'), ('raw_price_snapshots'), ('raw_news_articles')) t (table_name)
LEFT JOIN matched USING (table_name)
GROUP BY t.table_name
