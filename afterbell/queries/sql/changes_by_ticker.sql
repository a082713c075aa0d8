-- uses: feed_events
SELECT row_number() OVER (ORDER BY count(*) DESC, ticker)::INTEGER AS position, ticker, count(*) AS event_count
FROM feed_events
WHERE ticker IS NOT NULL
GROUP BY ticker
QUALIFY position <= 10
