-- uses: move_requests, sentiment_summary
SELECT call_id,
    row_number() OVER (PARTITION BY call_id ORDER BY abs(daily_return_pct) DESC, s.ticker)::INTEGER AS position,
    threshold, s.ticker, name, close, daily_return_pct,
    CASE sign(daily_return_pct) WHEN 1 THEN 'UP' WHEN -1 THEN 'DOWN' ELSE 'FLAT' END AS direction,
    sentiment_signal
FROM move_requests r
JOIN sentiment_summary s ON abs(daily_return_pct) >= threshold
WHERE r.ticker IS NULL
QUALIFY position <= 10
