-- uses: raw_rows
SELECT * EXCLUDE (run_date) FROM raw_rows
QUALIFY row_number() OVER (PARTITION BY table_name, ticker, key_part ORDER BY ingested_at) = 1
