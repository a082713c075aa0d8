-- uses: feed_events
SELECT source_table, operation, count(*) AS event_count, count(DISTINCT ticker) AS distinct_tickers,
    min(commit_ts) AS first_event_ts, max(commit_ts) AS last_event_ts,
    min(commit_version) AS first_version, max(commit_version) AS latest_version
FROM feed_events
GROUP BY ALL
