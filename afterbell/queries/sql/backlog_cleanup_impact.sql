-- uses: measured_bars, silver_prices
SELECT ticker, snapshot_date,
    CASE WHEN a.ticker IS NULL THEN 'LOST' WHEN b.ticker IS NULL THEN 'GAINED' ELSE 'CHANGED' END AS effect,
    b.close AS close_before, a.close AS close_after,
    b.daily_return_pct AS return_before, a.daily_return_pct AS return_after
FROM silver_prices b
FULL JOIN (
    SELECT * FROM measured_bars
    QUALIFY row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at) = 1 AND valid
) a USING (ticker, snapshot_date)
WHERE a.close IS DISTINCT FROM b.close OR a.daily_return_pct IS DISTINCT FROM b.daily_return_pct
