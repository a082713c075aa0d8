-- uses: result_elements
SELECT batch_id, run_date, ticker, run_date AS snapshot_date,
    try_cast(element ->> 'o' AS DOUBLE) AS open,
    try_cast(element ->> 'h' AS DOUBLE) AS high,
    try_cast(element ->> 'l' AS DOUBLE) AS low,
    try_cast(element ->> 'c' AS DOUBLE) AS close,
    try_cast(element ->> 'v' AS DOUBLE) AS volume,
    try_cast(element ->> 'vw' AS DOUBLE) AS vwap,
    try_cast(element ->> 'n' AS BIGINT) AS transactions,
    try_cast(element ->> 't' AS BIGINT) AS timestamp_ms,
    ingested_at,
    CASE WHEN json_type(element, '$.otc') = 'BOOLEAN' THEN (element ->> 'otc')::BOOLEAN END AS otc,
    row_number() OVER (PARTITION BY ticker, run_date ORDER BY ingested_at DESC, response_id DESC, place DESC) = 1
        AS wins
FROM result_elements
WHERE feed = 'prices'
