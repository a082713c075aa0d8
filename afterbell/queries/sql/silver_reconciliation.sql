SELECT table_name, batch_id,
    count(*) AS raw_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    count(*) FILTER (fate = 'invalid') AS invalid_rows,
    count(*) FILTER (fate = 'superseded') AS superseded_rows
FROM (
    SELECT 'raw_companies' AS table_name, batch_id, CASE
        WHEN row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, run_date DESC) = 1 THEN 'kept'
        ELSE 'superseded' END AS fate
    FROM raw_companies
    UNION ALL
    SELECT 'raw_price_snapshots', batch_id, CASE
        WHEN row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at DESC) > 1 THEN 'superseded'
        WHEN close > 0 THEN 'kept'
        ELSE 'invalid' END
    FROM raw_price_snapshots
    UNION ALL
    SELECT 'raw_news_articles', batch_id, CASE
        WHEN article_id IS NULL OR title IS NULL THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY article_id ORDER BY title IS NULL, ingested_at DESC, ticker) = 1
            THEN 'kept'
        ELSE 'superseded' END
    FROM raw_news_articles
)
GROUP BY ALL
