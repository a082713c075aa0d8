-- uses: ticker_daily_summary
SELECT row_number() OVER (ORDER BY total_market_cap_billions DESC NULLS LAST, sector NULLS LAST)::INTEGER
    AS position, *
FROM (
    SELECT r.sector,
        count(*) AS ticker_count,
        sum(round(market_cap_billions * 100)) / 100 AS total_market_cap_billions,
        round(avg(round(daily_return_pct * 10000)))::BIGINT / 10000 AS avg_daily_return_pct,
        round(avg(round(s.avg_sentiment_score * 10000)))::BIGINT / 10000 AS avg_sentiment_score,
        sum(news_count)::BIGINT AS total_news_count
    FROM (SELECT DISTINCT ticker, sector FROM ticker_config WHERE active) r
    JOIN ticker_daily_summary s USING (ticker)
    GROUP BY r.sector
)
