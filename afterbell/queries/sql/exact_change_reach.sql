-- uses: feed_events
WITH dated AS (SELECT source_table, (commit_ts AT TIME ZONE 'UTC')::DATE AS commit_date, ticker FROM feed_events)
SELECT source_table, commit_date, count(*) AS event_count, count(DISTINCT ticker) AS day_tickers,
    (
        SELECT count(DISTINCT e.ticker) FROM dated e
        WHERE e.source_table = d.source_table AND e.commit_date <= d.commit_date
    ) AS tickers_to_date
FROM dated d
GROUP BY source_table, commit_date
