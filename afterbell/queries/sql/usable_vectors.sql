SELECT article_id, embedding::DOUBLE[] AS embedding
FROM article_vectors
WHERE len(embedding) = 64
    AND len(list_filter(embedding, lambda x: isfinite(x))) = 64
    AND len(list_filter(embedding, lambda x: x != 0)) > 0
