-- uses: semantic_search, keyword_search
SELECT call_id, position, 'semantic' AS method, article_id, score, ticker, title, sentiment FROM semantic_search
UNION ALL
SELECT call_id, position, 'keyword', article_id, NULL, ticker, title, sentiment
FROM keyword_search
WHERE call_id IN (SELECT call_id FROM search_requests WHERE vector IS NULL)
