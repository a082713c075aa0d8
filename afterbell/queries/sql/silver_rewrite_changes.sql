-- uses: silver_companies
SELECT _change_type, 15::BIGINT AS _commit_version, TIMESTAMPTZ '2025-03-05 00:00:00+00' AS _commit_timestamp,
    * EXCLUDE (_change_type)
FROM (
    SELECT 'insert' AS _change_type, ticker, name, exchange_name, market_cap_billions, ingested_at
    FROM silver_companies
    UNION ALL
    SELECT 'delete', ticker, name,
        coalesce(MAP {'XNAS': 'NASDAQ', 'XNYS': 'NYSE', 'XASE': 'AMEX', 'ARCX': 'NYSE Arca'}[exchange], exchange),
        round((market_cap / 1e9)::VARCHAR::DECIMAL(38, 22), 2)::DECIMAL(18, 2)::DOUBLE, ingested_at
    FROM raw_companies
    WHERE ingested_at < TIMESTAMPTZ '2025-02-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY ingested_at DESC, run_date DESC) = 1
)
