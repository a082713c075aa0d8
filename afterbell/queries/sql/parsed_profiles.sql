-- uses: judged_responses
SELECT batch_id, run_date, ticker,
    results ->> 'name' AS name,
    results ->> 'primary_exchange' AS exchange,
    nullif(try_cast(results ->> 'market_cap' AS DOUBLE), 0) AS market_cap,
    results ->> 'description' AS description,
    results ->> 'homepage_url' AS homepage_url,
    try_cast(results ->> 'total_employees' AS BIGINT) AS total_employees,
    try_cast(regexp_extract(results ->> 'list_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS list_date,
    if(json_type(results, '$.sic_code') = 'DOUBLE', try_cast(results ->> 'sic_code' AS BIGINT)::VARCHAR,
        results ->> 'sic_code') AS sic_code,
    results ->> 'sic_description' AS sic_description,
    results ->> 'locale' AS locale,
    results ->> 'currency_name' AS currency_name,
    coalesce((results ->> 'active')::BOOLEAN, NOT json_exists(results, '$.active')) AS active,
    results ->> 'type' AS type,
    ingested_at,
    row_number() OVER (PARTITION BY ticker, run_date ORDER BY ingested_at DESC, response_id DESC) = 1 AS wins
FROM judged_responses
WHERE feed = 'companies' AND outcome = 'usable'
