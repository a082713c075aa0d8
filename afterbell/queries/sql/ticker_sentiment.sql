-- uses: silver_news
SELECT ticker,
    count(*) AS news_count,
    count(*) FILTER (sentiment = 'positive') AS positive_count,
    count(*) FILTER (sentiment = 'negative') AS negative_count,
    count(*) FILTER (sentiment = 'neutral') AS neutral_count,
    round((positive_count - negative_count) * 10000 / news_count)::BIGINT / 10000 AS avg_sentiment_score
FROM silver_news
GROUP BY ticker
