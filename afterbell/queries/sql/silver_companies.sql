SELECT * EXCLUDE (batch_id, raw_json),
    CASE exchange
        WHEN 'XNAS' THEN 'NASDAQ' WHEN 'XNYS' THEN 'NYSE' WHEN 'XASE' THEN 'AMEX' WHEN 'ARCX' THEN 'NYSE Arca'
        ELSE exchange
    END AS exchange_name,
    round((market_cap / 1e9)::VARCHAR::DECIMAL(38, 22), 2)::DECIMAL(18, 2)::DOUBLE AS market_cap_billions
FROM raw_companies
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, run_date DESC) = 1
