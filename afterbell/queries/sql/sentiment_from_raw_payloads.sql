SELECT ticker,
    count(*) AS news_count,
    count(label) AS labelled_count,
    count(*) FILTER (label = 'positive') AS positive_count,
    count(*) FILTER (label = 'negative') AS negative_count,
    count(*) FILTER (label = 'neutral') AS neutral_count,
    round((positive_count - negative_count) * 10000 / news_count)::BIGINT / 10000 AS avg_sentiment_score
FROM (
    SELECT ticker, lower(
        list_filter(
            json_extract(try_cast(raw_json AS JSON), '$.insights[*]'),
            lambda insight: (insight ->> 'ticker') = ticker
        )[1] ->> 'sentiment'
    ) AS label
    FROM raw_news_articles
    WHERE article_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY article_id, ticker ORDER BY ingested_at DESC) = 1
)
GROUP BY ticker
