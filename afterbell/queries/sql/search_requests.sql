-- uses: distinct_calls
SELECT call_id, least(greatest(coalesce(max_results, 3), 1), 20) AS k, lower(coalesce(content, '')) AS text,
    CASE WHEN len(query_vector) = 64
        AND len(list_filter(query_vector, lambda x: isfinite(x))) = 64
        AND len(list_filter(query_vector, lambda x: x != 0)) > 0
    THEN query_vector::DOUBLE[] END AS vector
FROM distinct_calls
WHERE tool = 'search_news'
