-- uses: move_requests, sentiment_summary
SELECT call_id, threshold, ticker, name, close, coalesce(s.daily_return_pct, 0) AS daily_return_pct,
    CASE sign(s.daily_return_pct) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS direction,
    sentiment_signal, abs(coalesce(s.daily_return_pct, 0)) >= threshold AS flagged
FROM move_requests
JOIN sentiment_summary s USING (ticker)
