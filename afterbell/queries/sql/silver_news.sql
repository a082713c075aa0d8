-- uses: timed_articles
SELECT * EXCLUDE (batch_id, raw_json) REPLACE (lower(sentiment) AS sentiment),
    CASE WHEN published_ts IS NOT NULL
        THEN DATE '2025-03-05' - try_cast(left(trim(published_utc), 10) AS DATE)
    END::INTEGER AS article_age_days,
    length(description)::INTEGER AS description_length,
    sentiment IS NOT NULL AS has_sentiment
FROM timed_articles
WHERE article_id IS NOT NULL AND title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY ingested_at DESC, ticker) = 1
