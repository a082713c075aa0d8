-- uses: distinct_calls
SELECT id AS origin, user_email, ticker, note, created_at FROM research_notes
UNION ALL
SELECT 'call:' || call_id, user_email, ticker, left(coalesce(content, ''), 500), called_at
FROM distinct_calls
WHERE tool = 'save_research_note' AND ticker IS NOT NULL
