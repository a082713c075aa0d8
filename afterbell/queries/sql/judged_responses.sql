-- Every delivered response with its parsed results and its outcome.
SELECT *,
    try_cast(body AS JSON) AS document,
    json_extract(document, '$.results') AS results,
    CASE
        WHEN feed NOT IN ('companies', 'prices', 'news') THEN 'unknown_feed'
        WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_body'
        WHEN json_type(results) IS DISTINCT FROM if(feed = 'companies', 'OBJECT', 'ARRAY') THEN 'no_results'
        WHEN feed = 'prices' AND json_array_length(results) = 0 THEN 'no_results'
        WHEN ticker NOT IN (SELECT ticker FROM ticker_config WHERE active) THEN 'inactive_ticker'
        ELSE 'usable'
    END AS outcome
FROM feed_responses
