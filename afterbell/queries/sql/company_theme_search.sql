-- uses: scored_documents, sentiment_summary
SELECT call_id, row_number() OVER (PARTITION BY call_id ORDER BY score DESC, article_id)::INTEGER AS position,
    ticker, title AS name, score, close, daily_return_pct, sentiment_signal
FROM scored_documents
JOIN search_corpus USING (article_id)
LEFT JOIN sentiment_summary USING (ticker)
WHERE starts_with(article_id, 'company_')
QUALIFY position <= k
