SELECT DISTINCT ON (call_id) * REPLACE (upper(ticker) AS ticker) FROM tool_calls
