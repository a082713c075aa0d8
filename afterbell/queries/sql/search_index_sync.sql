-- uses: search_corpus
SELECT article_id,
    CASE WHEN e.article_id IS NULL THEN 'ADDED' WHEN c.article_id IS NULL THEN 'REMOVED'
        WHEN e.earlier_text = c.search_text THEN 'KEPT' ELSE 'REEMBEDDED' END AS sync_action,
    ticker, sentiment, search_text
FROM search_corpus c
FULL JOIN (
    SELECT article_id, concat_ws(' | ', ticker, title, coalesce(description, '')) AS earlier_text
    FROM raw_news_articles
    WHERE ingested_at < TIMESTAMPTZ '2025-02-22 00:00:00+00' AND article_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC, ticker) = 1
    UNION ALL
    SELECT 'company_' || ticker, concat_ws(' | ', ticker, name, description)
    FROM raw_companies
    WHERE ingested_at < TIMESTAMPTZ '2025-02-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, run_date DESC) = 1
        AND description IS NOT NULL
) e USING (article_id)
