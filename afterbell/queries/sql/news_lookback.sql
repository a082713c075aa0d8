-- uses: timed_articles
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY published_ts DESC, article_id)::INTEGER AS position,
    article_id, title, published_ts
FROM (
    SELECT * FROM timed_articles WHERE article_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id, ticker ORDER BY ingested_at) = 1
)
WHERE published_ts AT TIME ZONE 'UTC' >= (SELECT max(run_date) - 7 FROM raw_news_articles)
QUALIFY position <= 10
