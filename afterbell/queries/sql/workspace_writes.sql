-- uses: stream_watchlists, research_note_save, analysis_report_save
SELECT 'watchlists' AS table_name, origin, user_email, ticker, watchlist AS content, added_at AS written_at
FROM stream_watchlists
UNION ALL SELECT 'research_notes', origin, user_email, ticker, note, created_at FROM research_note_save
UNION ALL SELECT 'analysis_reports', origin, user_email, ticker, report_text, generated_at FROM analysis_report_save
