-- uses: latest_price
SELECT ticker, snapshot_date, close, daily_return_pct, is_up_day, coalesce(abs(daily_return_pct) >= 2, false) AS flagged
FROM latest_price
