-- Every raw article with its publication time, built from the parts of the text.
SELECT * EXCLUDE (part),
    try_cast(
        part.day || ' ' || coalesce(nullif(part.minute, ''), '00:00') || coalesce(nullif(part.second, ''), ':00')
            || coalesce(nullif(part.zone, ''), 'Z')
        AS TIMESTAMPTZ
    ) AS published_ts
FROM (
    SELECT *, regexp_extract(
        published_utc,
        '^ *(\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d(?::?\d\d)?)?)? *$',
        ['day', 'minute', 'second', 'zone']
    ) AS part
    FROM raw_news_articles
)
