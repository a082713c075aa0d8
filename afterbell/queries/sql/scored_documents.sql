-- uses: search_requests, search_corpus, usable_vectors
-- The score of every searchable document for every search with a usable vector.
SELECT call_id, k, article_id, round(list_cosine_similarity(vector, embedding), 6) + 0 AS score
FROM usable_vectors
SEMI JOIN search_corpus USING (article_id)
JOIN search_requests ON vector IS NOT NULL
