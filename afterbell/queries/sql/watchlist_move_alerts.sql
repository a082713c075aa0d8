-- uses: ticker_daily_summary, sentiment_summary
SELECT DISTINCT user_email, ticker, snapshot_date, t.close, t.daily_return_pct,
    if(t.daily_return_pct > 0, 'UP', 'DOWN') AS direction, sentiment_signal
FROM watchlists
JOIN ticker_daily_summary t USING (ticker)
JOIN sentiment_summary USING (ticker)
WHERE abs(t.daily_return_pct) >= 2
