-- uses: raw_rows
SELECT table_name, batch_id, min(run_date) AS first_run, count(*) AS row_count FROM raw_rows GROUP BY ALL
