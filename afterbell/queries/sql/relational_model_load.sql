-- uses: model_row_outcomes
SELECT * EXCLUDE (watchlist) FROM model_row_outcomes
UNION ALL
SELECT DISTINCT 'users', user_email, NULL, user_email, outcome
FROM model_row_outcomes WHERE outcome = 'loaded' AND user_email IS NOT NULL
UNION ALL
SELECT DISTINCT 'watchlists', watchlist, NULL, user_email, outcome
FROM model_row_outcomes WHERE outcome = 'loaded' AND table_name = 'watchlist_tickers'
