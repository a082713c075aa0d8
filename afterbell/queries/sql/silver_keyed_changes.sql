-- uses: measured_bars, silver_prices
WITH earlier AS (
    SELECT * EXCLUDE (batch_id, valid)
    FROM measured_bars
    WHERE ingested_at < TIMESTAMPTZ '2025-02-22 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY ingested_at DESC) = 1 AND valid
), differing AS (
    SELECT true AS is_new, * FROM (FROM silver_prices EXCEPT FROM earlier)
    UNION ALL
    SELECT false, * FROM (FROM earlier EXCEPT FROM silver_prices)
)
SELECT CASE count(*) OVER (PARTITION BY ticker, snapshot_date)
        WHEN 1 THEN if(is_new, 'insert', 'delete')
        ELSE if(is_new, 'update_postimage', 'update_preimage')
    END AS _change_type,
    15::BIGINT AS _commit_version, TIMESTAMPTZ '2025-03-05 00:00:00+00' AS _commit_timestamp, * EXCLUDE (is_new)
FROM differing
