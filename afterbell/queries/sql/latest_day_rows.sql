SELECT ticker, snapshot_date, batch_id, open, close, volume, ingested_at
FROM raw_price_snapshots
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY ticker)
