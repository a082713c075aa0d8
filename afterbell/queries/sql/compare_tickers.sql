-- uses: ticker_daily_summary
SELECT call_id,
    row_number() OVER (PARTITION BY call_id ORDER BY daily_return_pct DESC NULLS LAST, ticker)::INTEGER AS position,
    ticker, name, close, daily_return_pct, market_cap_billions, avg_sentiment_score, news_count, is_up_day
FROM (SELECT DISTINCT call_id, upper(unnest(tickers)) AS ticker FROM tool_calls WHERE tool = 'compare_tickers')
JOIN ticker_daily_summary USING (ticker)
WHERE ticker != ''
