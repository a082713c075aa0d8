-- uses: distinct_calls
SELECT id AS origin, user_email, ticker, report_text, agent_model, generated_at FROM analysis_reports
UNION ALL
SELECT 'call:' || call_id, user_email, ticker, left(coalesce(content, ''), 1000), 'desk-model-2', called_at
FROM distinct_calls
WHERE tool = 'save_analysis_report' AND ticker IS NOT NULL
