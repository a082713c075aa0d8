-- uses: search_requests, silver_news
SELECT call_id,
    row_number() OVER (PARTITION BY call_id ORDER BY published_ts DESC NULLS LAST, article_id)::INTEGER AS position,
    article_id, ticker, title, description, sentiment, published_utc
FROM search_requests
JOIN silver_news ON contains(lower(title), text) OR contains(lower(description), text)
QUALIFY position <= k
