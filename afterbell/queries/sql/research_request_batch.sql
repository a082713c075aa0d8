-- uses: price_lookup, sentiment_lookup, compare_tickers, top_movers_lookup, sector_rankings
-- uses: flag_price_moves, check_price_move, search_with_fallback
SELECT call_id, tool,
    CASE
        WHEN tool NOT IN ('get_price_data', 'get_sentiment', 'compare_tickers', 'get_top_movers',
            'get_sector_rankings', 'flag_price_moves', 'search_news') THEN 'UNKNOWN_TOOL'
        WHEN count(answer.call_id) = 0 THEN 'NO_DATA'
        ELSE 'OK'
    END AS outcome,
    count(answer.call_id) AS result_rows
FROM distinct_calls
LEFT JOIN (
    SELECT call_id FROM price_lookup WHERE found
    UNION ALL SELECT call_id FROM sentiment_lookup WHERE found
    UNION ALL SELECT call_id FROM compare_tickers
    UNION ALL SELECT call_id FROM top_movers_lookup WHERE list_name != 'worst_losers'
    UNION ALL SELECT call_id FROM flag_price_moves
    UNION ALL SELECT call_id FROM check_price_move
    UNION ALL SELECT call_id FROM search_with_fallback
    UNION ALL SELECT call_id FROM sector_rankings JOIN distinct_calls ON tool = 'get_sector_rankings'
) answer USING (call_id)
WHERE tool NOT IN ('add_to_watchlist', 'remove_from_watchlist', 'save_research_note', 'save_analysis_report')
GROUP BY call_id, tool
