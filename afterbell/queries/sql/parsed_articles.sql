-- uses: result_elements
SELECT batch_id, run_date, ticker,
    element ->> 'id' AS article_id,
    element ->> 'title' AS title,
    element ->> 'author' AS author,
    element ->> 'published_utc' AS published_utc,
    element ->> 'article_url' AS article_url,
    element ->> 'description' AS description,
    coalesce(element ->> 'keywords', '[]') AS keywords,
    element ->> '$.publisher.name' AS publisher_name,
    element ->> '$.insights[0].sentiment' AS sentiment,
    ingested_at,
    row_number() OVER (PARTITION BY ticker, article_id ORDER BY ingested_at, response_id, place) = 1 AS wins
FROM result_elements
WHERE feed = 'news'
