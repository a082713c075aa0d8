WITH sources AS (
    SELECT source_table, last_version AS previous_version, updated_at AS previous_update, latest,
        CASE WHEN last_version IS NULL THEN 'STARTED' WHEN latest > last_version THEN 'ADVANCED' ELSE 'UNCHANGED' END
            AS outcome
    FROM cdf_watermarks
    FULL JOIN (
        SELECT source_table, max(_commit_version) AS latest
        FROM change_feed
        WHERE source_table IN ('companies', 'price_snapshots', 'news_articles')
        GROUP BY source_table
    ) USING (source_table)
)
SELECT source_table, outcome, previous_version,
    if(outcome = 'UNCHANGED', previous_version, latest) AS last_version,
    if(outcome = 'UNCHANGED', previous_update, TIMESTAMPTZ '2025-03-05 00:00:00+00') AS updated_at,
    (
        SELECT count(*) FROM change_feed f
        WHERE outcome = 'ADVANCED' AND f.source_table = s.source_table AND f._commit_version > s.previous_version
    ) AS pending_rows
FROM sources s
