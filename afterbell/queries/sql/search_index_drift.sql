-- uses: search_corpus, usable_vectors
SELECT article_id, if(article_id IN (SELECT article_id FROM article_vectors), 'UNUSABLE', 'MISSING') AS problem, ticker
FROM search_corpus ANTI JOIN usable_vectors USING (article_id)
UNION ALL
SELECT article_id, 'STALE', NULL FROM article_vectors ANTI JOIN search_corpus USING (article_id)
