SELECT 'watchlists' AS write_table, count(*) AS row_count, max(added_at) AS last_write FROM watchlists
UNION ALL SELECT 'research_notes', count(*), max(created_at) FROM research_notes
UNION ALL SELECT 'analysis_reports', count(*), max(generated_at) FROM analysis_reports
