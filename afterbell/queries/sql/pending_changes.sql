SELECT change_feed.*
FROM change_feed
JOIN cdf_watermarks USING (source_table)
WHERE source_table IN ('companies', 'price_snapshots', 'news_articles') AND _commit_version > last_version
