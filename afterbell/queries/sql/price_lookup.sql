-- uses: distinct_calls, ticker_daily_summary
SELECT call_id, c.ticker, s.ticker IS NOT NULL AS found, name, open, high, low, close, volume,
    daily_return_pct, price_range, is_up_day, market_cap_billions, sector
FROM distinct_calls c
LEFT JOIN ticker_daily_summary s USING (ticker)
WHERE tool = 'get_price_data'
