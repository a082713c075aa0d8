-- uses: sector_rankings
SELECT row_number() OVER (ORDER BY sector_rank, sector NULLS LAST)::INTEGER AS position,
    sector, ticker_count, total_market_cap_billions, avg_daily_return_pct, avg_sentiment_score, total_news_count
FROM sector_rankings
