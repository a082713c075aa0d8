-- uses: silver_prices
SELECT * FROM silver_prices
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY ticker)
