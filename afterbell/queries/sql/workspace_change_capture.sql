-- uses: distinct_calls, watchlist_entries
SELECT 'watchlists' AS source_table, origin, 'DELETE' AS operation, r.call_id, r.called_at AS commit_ts,
    e.user_email, e.ticker, e.watchlist AS content
FROM watchlist_entries e
JOIN distinct_calls r ON r.tool = 'remove_from_watchlist' AND r.user_email = e.user_email AND r.ticker = e.ticker
WHERE (coalesce(r.watchlist_name, '') = '' OR lower(r.watchlist_name) = lower(e.watchlist))
    AND (e.call_id IS NULL OR (r.called_at, r.call_id) > (e.added_at, e.call_id))
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY r.called_at, r.call_id) = 1
UNION ALL
SELECT 'watchlists', origin, 'INSERT', call_id, added_at, user_email, ticker, watchlist
FROM watchlist_entries WHERE call_id IS NOT NULL
UNION ALL
SELECT source_table, 'call:' || call_id, 'INSERT', call_id, called_at, user_email, ticker,
    left(coalesce(content, ''), max_length)
FROM distinct_calls
JOIN (
    VALUES ('save_research_note', 'research_notes', 500), ('save_analysis_report', 'analysis_reports', 1000)
) targets(tool, source_table, max_length) USING (tool)
WHERE ticker IS NOT NULL
