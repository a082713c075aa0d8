-- uses: sentiment_summary, top_movers, sector_rankings
SELECT m.ticker, m.sector, m.snapshot_date, m.close, m.daily_return_pct, sentiment_signal, sentiment_confidence,
    return_rank, mover_type, sector_rank, ticker_count AS sector_ticker_count
FROM top_movers m
JOIN sentiment_summary USING (ticker)
JOIN sector_rankings r ON r.sector IS NOT DISTINCT FROM m.sector
