-- uses: parsed_articles
SELECT * EXCLUDE (raw_json) FROM raw_news_articles
UNION ALL
SELECT * EXCLUDE (wins)
FROM parsed_articles p
ANTI JOIN raw_news_articles r ON r.ticker = p.ticker AND r.article_id IS NOT DISTINCT FROM p.article_id
WHERE wins
