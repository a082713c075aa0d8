SELECT source_table, _commit_version AS commit_version,
    count(*) FILTER (old_image IS NULL) AS added,
    count(*) FILTER (new_image IS NULL) AS removed,
    count(*) FILTER (old_image != new_image) AS modified,
    count(*) FILTER (old_image = new_image) AS unchanged
FROM (
    SELECT source_table, _commit_version,
        coalesce(min(image) FILTER (_change_type = 'update_preimage'), min(image) FILTER (_change_type = 'delete'))
            AS old_image,
        coalesce(min(image) FILTER (_change_type = 'update_postimage'), min(image) FILTER (_change_type = 'insert'))
            AS new_image
    FROM (
        SELECT *, json_array(name, exchange, market_cap, open, close, title, sentiment)::VARCHAR AS image
        FROM change_feed
    )
    GROUP BY source_table, _commit_version, ticker, snapshot_date, article_id
)
GROUP BY ALL
