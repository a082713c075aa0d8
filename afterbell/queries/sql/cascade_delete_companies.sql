-- uses: company_rows
SELECT table_name, ticker, count(*) AS rows_before,
    CASE WHEN ticker IN (SELECT ticker FROM raw_companies)
        AND ticker IN (SELECT ticker FROM ticker_config)
        AND ticker NOT IN (SELECT ticker FROM ticker_config WHERE active)
    THEN 0 ELSE count(*) END AS rows_after
FROM company_rows
GROUP BY table_name, ticker
