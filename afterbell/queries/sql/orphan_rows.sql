-- uses: company_rows
SELECT table_name, ticker, row_key, count(*) AS copies
FROM company_rows
WHERE ticker NOT IN (SELECT ticker FROM raw_companies)
GROUP BY ALL
