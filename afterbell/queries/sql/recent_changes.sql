-- uses: feed_events
SELECT row_number() OVER (ORDER BY commit_ts DESC, source_table, operation, ticker NULLS LAST, commit_version)::INTEGER
        AS position,
    source_table, operation, ticker, commit_version, commit_ts
FROM feed_events
QUALIFY position <= 10
