-- uses: ticker_summary_history, ticker_daily_summary
SELECT h.snapshot_date, sector,
    count(*) AS ticker_count,
    sum(round(h.market_cap_billions * 100)) / 100 AS total_market_cap_billions,
    round(avg(round(h.daily_return_pct * 10000)))::BIGINT / 10000 AS avg_daily_return_pct,
    round(avg(round(h.avg_sentiment_score * 10000)))::BIGINT / 10000 AS avg_sentiment_score,
    rank() OVER (PARTITION BY h.snapshot_date ORDER BY total_market_cap_billions DESC NULLS LAST)::INTEGER
        AS sector_rank
FROM ticker_summary_history h
JOIN ticker_daily_summary USING (ticker)
GROUP BY h.snapshot_date, sector
