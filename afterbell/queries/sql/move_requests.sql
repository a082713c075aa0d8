-- uses: distinct_calls
SELECT call_id, nullif(ticker, '') AS ticker,
    if(isfinite(try_cast(threshold_pct AS DOUBLE)), abs(try_cast(threshold_pct AS DOUBLE)), 2) AS threshold
FROM distinct_calls
WHERE tool = 'flag_price_moves'
