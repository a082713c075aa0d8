-- uses: measured_bars
SELECT * EXCLUDE (batch_id, valid)
FROM measured_bars
QUALIFY row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at DESC) = 1 AND valid
