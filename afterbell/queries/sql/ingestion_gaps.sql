-- uses: silver_prices
SELECT ticker, snapshot_date, if(fetched, 'INVALID', 'MISSING') AS reason
FROM (SELECT ticker, (min(added_at) AT TIME ZONE 'UTC')::DATE AS since FROM ticker_config WHERE active GROUP BY ticker)
JOIN (SELECT DISTINCT snapshot_date FROM raw_price_snapshots) ON since IS NULL OR snapshot_date >= since
LEFT JOIN (SELECT DISTINCT ticker, snapshot_date, true AS fetched FROM raw_price_snapshots)
    USING (ticker, snapshot_date)
ANTI JOIN silver_prices USING (ticker, snapshot_date)
