-- uses: distinct_calls
SELECT call_id, user_email, called_at, tool
FROM distinct_calls
WHERE ticker IS NULL
    AND tool IN ('add_to_watchlist', 'remove_from_watchlist', 'save_research_note', 'save_analysis_report')
