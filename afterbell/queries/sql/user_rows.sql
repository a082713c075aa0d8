-- The rows of the three user tables in one shape.
SELECT 'watchlists' AS table_name, id, user_email, ticker, watchlist AS content, added_at AS written_at FROM watchlists
UNION ALL SELECT 'research_notes', id, user_email, ticker, note, created_at FROM research_notes
UNION ALL SELECT 'analysis_reports', id, user_email, ticker, report_text, generated_at FROM analysis_reports
