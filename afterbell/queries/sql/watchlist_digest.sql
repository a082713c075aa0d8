-- uses: sentiment_summary
SELECT user_email, watchlist,
    count(*) AS ticker_count,
    count(s.ticker) AS priced_count,
    count(*) FILTER (daily_return_pct > 0) AS gainer_count,
    count(*) FILTER (daily_return_pct < 0) AS loser_count,
    count(*) FILTER (sentiment_signal = 'BULLISH') AS bullish_count,
    count(*) FILTER (sentiment_signal = 'BEARISH') AS bearish_count,
    round(avg(round(daily_return_pct * 10000)))::BIGINT / 10000 AS avg_daily_return_pct,
    first(s.ticker ORDER BY daily_return_pct DESC, s.ticker) FILTER (daily_return_pct IS NOT NULL) AS best_ticker
FROM (SELECT DISTINCT user_email, watchlist, ticker FROM watchlists)
LEFT JOIN sentiment_summary s USING (ticker)
GROUP BY user_email, watchlist
