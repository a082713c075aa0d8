-- uses: feed_events
SELECT source_table, operation, (commit_ts AT TIME ZONE 'UTC')::DATE AS commit_date,
    count(*) AS event_count, max(commit_ts) AS last_event_ts, max(commit_version) AS latest_version
FROM feed_events
GROUP BY ALL
