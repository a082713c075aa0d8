-- uses: user_rows
SELECT table_name, user_email, count(*) AS rows_before,
    if(user_email IN (SELECT user_email FROM tool_calls), count(*), 0) AS rows_after
FROM (
    SELECT DISTINCT 'users' AS table_name, user_email FROM user_rows
    UNION ALL
    SELECT 'lists', user_email FROM watchlists WHERE watchlist IS NOT NULL GROUP BY user_email, watchlist
    UNION ALL
    SELECT 'list_tickers', user_email FROM watchlists WHERE watchlist IS NOT NULL GROUP BY user_email, watchlist, ticker
    UNION ALL
    SELECT table_name, user_email FROM user_rows WHERE table_name != 'watchlists'
)
GROUP BY table_name, user_email
