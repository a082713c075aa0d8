-- The events of the whole change feed, apart from their ids.
SELECT source_table, upper(replace(_change_type, '_postimage', '')) AS operation, ticker,
    if(source_table = 'news_articles', article_id, ticker) AS record_key, snapshot_date,
    CASE source_table
        WHEN 'companies' THEN json_object('ticker', ticker, 'name', name)
        WHEN 'news_articles' THEN json_object('ticker', ticker, 'title', title, 'sentiment', sentiment)
        ELSE json_object('ticker', ticker, 'snapshot_date', snapshot_date, 'open', open, 'close', close)
    END::VARCHAR AS record_snapshot,
    _commit_version AS commit_version, _commit_timestamp AS commit_ts
FROM change_feed
WHERE source_table IN ('companies', 'price_snapshots', 'news_articles') AND _change_type != 'update_preimage'
