-- uses: model_row_checks
SELECT table_name, row_key, ticker, user_email, watchlist,
    CASE WHEN broken IS NOT NULL THEN broken
        WHEN table_name != 'watchlist_tickers' THEN if(
            ticker IN (SELECT ticker FROM model_row_checks WHERE table_name = 'companies' AND broken IS NULL),
            'loaded', 'no_company')
        WHEN row_number() OVER (
            PARTITION BY table_name, broken, user_email, watchlist, ticker ORDER BY added_at, row_key
        ) > 1 THEN 'duplicate'
        ELSE 'loaded' END AS outcome
FROM model_row_checks
