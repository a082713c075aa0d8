-- uses: latest_price, resolve_sector, ticker_sentiment
SELECT ticker, name, exchange_name, sector, market_cap_billions,
    snapshot_date, open, high, low, close, volume, vwap, daily_return_pct, price_range, is_up_day,
    news_count, avg_sentiment_score, positive_count, negative_count, neutral_count
FROM latest_price
LEFT JOIN resolve_sector USING (ticker)
LEFT JOIN ticker_sentiment USING (ticker)
