-- uses: distinct_calls, sentiment_summary
SELECT call_id, c.ticker, s.ticker IS NOT NULL AS found, s.* EXCLUDE (ticker)
FROM distinct_calls c
LEFT JOIN sentiment_summary s USING (ticker)
WHERE tool = 'get_sentiment'
