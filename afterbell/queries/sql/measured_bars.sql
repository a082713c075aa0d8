-- Every raw bar with its measures. Going through text rounds the shortest decimal form of a double.
SELECT b.batch_id, b.run_date, b.ticker, b.snapshot_date,
    round(b.open::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS open,
    round(b.high::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS high,
    round(b.low::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS low,
    round(b.close::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS close,
    b.volume,
    round(b.vwap::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS vwap,
    b.transactions, b.ingested_at,
    round(((b.close - b.open) / nullif(b.open, 0) * 100)::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE
        AS daily_return_pct,
    round((b.high - b.low)::VARCHAR::DECIMAL(38, 22), 4)::VARCHAR::DOUBLE AS price_range,
    b.close >= b.open AS is_up_day,
    coalesce(b.close > 0, false) AS valid
FROM raw_price_snapshots b
