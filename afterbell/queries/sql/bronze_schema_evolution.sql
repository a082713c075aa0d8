-- uses: merged_bars
SELECT batch_id, ticker, snapshot_date, close, ingested_at, otc FROM merged_bars
