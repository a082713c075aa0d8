-- uses: sentiment_summary
SELECT ticker, name, daily_return_pct, avg_sentiment_score, news_count, sentiment_confidence
FROM sentiment_summary s
WHERE daily_return_pct > 0 AND avg_sentiment_score > 0 AND NOT EXISTS (
    SELECT 1 FROM sentiment_summary rival
    WHERE rival.sentiment_confidence = s.sentiment_confidence
        AND rival.daily_return_pct >= s.daily_return_pct AND rival.avg_sentiment_score >= s.avg_sentiment_score
        AND (rival.daily_return_pct > s.daily_return_pct OR rival.avg_sentiment_score > s.avg_sentiment_score)
)
