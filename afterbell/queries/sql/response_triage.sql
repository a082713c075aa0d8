-- uses: judged_responses
SELECT DISTINCT response_id, feed, ticker, run_date, outcome,
    CASE WHEN outcome != 'usable' THEN 0 WHEN feed = 'companies' THEN 1 ELSE json_array_length(results) END::INTEGER
        AS result_count
FROM judged_responses
