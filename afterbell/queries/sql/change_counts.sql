-- uses: feed_events
SELECT source_table, operation, count(*) AS event_count FROM feed_events GROUP BY ALL
