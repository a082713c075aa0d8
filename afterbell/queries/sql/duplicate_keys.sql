-- uses: raw_rows
SELECT table_name, ticker, key_part, count(*) AS copies FROM raw_rows GROUP BY ALL HAVING copies > 1
