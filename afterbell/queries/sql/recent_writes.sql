-- uses: user_rows
SELECT table_name, row_number() OVER (PARTITION BY table_name ORDER BY written_at DESC, id)::INTEGER AS position,
    id, user_email, ticker, if(table_name = 'analysis_reports', left(content, 200), content) AS content, written_at
FROM user_rows
QUALIFY position <= 10
