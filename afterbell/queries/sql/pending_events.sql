-- uses: feed_events
SELECT feed_events.* FROM feed_events JOIN cdf_watermarks USING (source_table) WHERE commit_version > last_version
