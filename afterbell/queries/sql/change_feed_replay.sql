SELECT * EXCLUDE (_change_type, _commit_version, _commit_timestamp), _commit_version AS commit_version
FROM change_feed
QUALIFY _change_type IN ('insert', 'update_postimage') AND row_number() OVER (
    PARTITION BY source_table, ticker, snapshot_date, article_id
    ORDER BY _commit_version DESC, _change_type != 'update_postimage', _change_type != 'insert'
) = 1
