-- uses: silver_prices, silver_news
SELECT p.ticker, snapshot_date, close, daily_return_pct,
    (
        SELECT round((market_cap / 1e9)::VARCHAR::DECIMAL(38, 22), 2)::DECIMAL(18, 2)::DOUBLE
        FROM raw_companies c
        WHERE c.ticker = p.ticker AND c.run_date <= p.snapshot_date
        ORDER BY c.run_date DESC, c.ingested_at DESC
        LIMIT 1
    ) AS market_cap_billions,
    nullif(articles, 0) AS news_count,
    round(balance * 10000 / nullif(articles, 0))::BIGINT / 10000 AS avg_sentiment_score,
    rank() OVER (PARTITION BY snapshot_date ORDER BY daily_return_pct DESC NULLS LAST)::INTEGER AS return_rank
FROM silver_prices p
LEFT JOIN (
    SELECT b.ticker, b.snapshot_date, count(*) AS articles,
        sum(CASE n.sentiment WHEN 'positive' THEN 1 WHEN 'negative' THEN -1 ELSE 0 END) AS balance
    FROM silver_prices b
    JOIN silver_news n ON n.ticker = b.ticker
        AND (n.published_ts AT TIME ZONE 'UTC')::DATE BETWEEN b.snapshot_date - 7 AND b.snapshot_date
    GROUP BY ALL
) USING (ticker, snapshot_date)
