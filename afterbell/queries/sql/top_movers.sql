-- uses: ticker_daily_summary
SELECT rank() OVER (ORDER BY daily_return_pct DESC NULLS LAST)::INTEGER AS return_rank,
    ticker, name, sector, close, daily_return_pct, price_range, volume,
    CASE WHEN daily_return_pct > 0 THEN 'GAINER' WHEN daily_return_pct < 0 THEN 'LOSER' ELSE 'FLAT' END AS mover_type,
    avg_sentiment_score, snapshot_date
FROM ticker_daily_summary
