-- uses: ticker_daily_summary
-- Sums and means are taken over whole numbers of the last decimal place, where they are exact.
SELECT sector,
    count(*) AS ticker_count,
    sum(round(market_cap_billions * 100)) / 100 AS total_market_cap_billions,
    round(avg(round(market_cap_billions * 100)))::BIGINT / 100 AS avg_market_cap_billions,
    round(avg(round(daily_return_pct * 10000)))::BIGINT / 10000 AS avg_daily_return_pct,
    round(avg(round(s.avg_sentiment_score * 10000)))::BIGINT / 10000 AS avg_sentiment_score,
    sum(news_count)::BIGINT AS total_news_count,
    list(ticker ORDER BY ticker) AS tickers,
    rank() OVER (ORDER BY total_market_cap_billions DESC NULLS LAST)::INTEGER AS sector_rank
FROM ticker_daily_summary s
GROUP BY sector
