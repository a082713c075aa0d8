-- uses: distinct_calls, top_movers
SELECT call_id, list_name,
    row_number() OVER (PARTITION BY call_id, list_name ORDER BY sign * return_rank, m.ticker)::INTEGER AS position,
    return_rank, m.ticker, name, close, daily_return_pct, mover_type, avg_sentiment_score
FROM top_movers m
JOIN (VALUES ('gainers', 'GAINER', 1), ('losers', 'LOSER', 1), ('worst_losers', 'LOSER', -1))
    lists (list_name, mover_type, sign) USING (mover_type)
JOIN distinct_calls ON tool = 'get_top_movers'
QUALIFY position <= least(greatest(coalesce(max_results, 5), 1), 25)
