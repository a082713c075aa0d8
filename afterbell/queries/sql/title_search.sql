-- uses: search_requests, silver_news
SELECT call_id,
    row_number() OVER (PARTITION BY call_id ORDER BY published_ts DESC NULLS LAST, article_id)::INTEGER AS position,
    article_id, ticker, title, sentiment
FROM search_requests
JOIN silver_news ON lower(title) LIKE '%' || replace(text, '\', '\\') || '%' ESCAPE '\'
QUALIFY position <= k
