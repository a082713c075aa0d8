-- uses: scored_documents
SELECT call_id, position, article_id, score, ticker, title, description, sentiment, published_utc
FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY score DESC, article_id)::INTEGER AS position
    FROM scored_documents
    QUALIFY position <= k
)
JOIN search_corpus USING (article_id)
