-- uses: latest_price
SELECT row_number() OVER (ORDER BY daily_return_pct DESC NULLS LAST, ticker)::INTEGER AS position,
    ticker, close,
    coalesce(round(daily_return_pct::VARCHAR::DECIMAL(18, 4), 2), 0)::DOUBLE AS return_pct,
    coalesce(is_up_day, false) AS is_up_day
FROM latest_price
