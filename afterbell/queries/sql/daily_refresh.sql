-- uses: raw_companies, raw_price_snapshots, raw_news_articles, gold_aggregates
SELECT ticker, name, s.sector, market_cap_billions, s.snapshot_date, s.close, s.daily_return_pct,
    news_count, avg_sentiment_score, sentiment_signal, return_rank, mover_type, sector_rank
FROM ticker_daily_summary s
JOIN gold_aggregates USING (ticker)
