-- uses: judged_responses
SELECT feed, batch_id, run_date, ticker, ingested_at, response_id,
    unnest(json_extract(results, '$[*]')) AS element,
    generate_subscripts(json_extract(results, '$[*]'), 1) AS place
FROM judged_responses
WHERE feed != 'companies' AND outcome = 'usable'
