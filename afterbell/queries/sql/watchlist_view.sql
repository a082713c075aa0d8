SELECT user_email,
    row_number() OVER (PARTITION BY user_email ORDER BY ticker, watchlist NULLS LAST)::INTEGER AS position,
    ticker, watchlist
FROM (SELECT DISTINCT user_email, ticker, watchlist FROM watchlists)
