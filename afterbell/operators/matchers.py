"""Score a task's query vectors against a batch of documents; see ``scans``."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from afterbell.functions.matrices import iter_row_blocks, to_matrix, normalize_rows
from afterbell.operators.scans import Matcher, top_k_mask

_SCORE_SCALE = 1_000_000
_GROUPS_PER_HIT = 8
_HIT_SCHEMA = pa.schema(
    {"query": pa.int64(), "article_id": pa.string(), "score": pa.float64()}
)

BatchMatcher = Callable[[pa.RecordBatch], pa.Table]


def _make_cosine_matcher(queries: pa.Table) -> BatchMatcher:
    query_vecs = normalize_rows(to_matrix(queries["embedding"]))
    k_values = queries["k"].to_numpy()
    # Two float32 scores within this margin may tie or swap order after exact rescoring and rounding.
    margin = (query_vecs.shape[1] + 4) * np.finfo(np.float32).eps + 1 / _SCORE_SCALE

    def match_batch(batch: pa.RecordBatch) -> pa.Table:
        # The sort below is stable, so pre-sorting the documents breaks ties by ID.
        batch = batch.sort_by("article_id")
        doc_vecs = normalize_rows(to_matrix(batch["embedding"]))
        doc_vecs_f32 = doc_vecs.astype(np.float32)
        results = []
        for block in iter_row_blocks(len(query_vecs), len(doc_vecs)):
            doc_idx, query_idx = _select_top_k_candidates(
                doc_vecs_f32 @ query_vecs[block].astype(np.float32).T,
                k_values[block].max(),
                margin,
            )
            unique_doc_idx, inverse_idx = np.unique(doc_idx, return_inverse=True)
            exact_scores = (doc_vecs[unique_doc_idx] @ query_vecs[block].T)[
                inverse_idx, query_idx
            ]
            scaled_scores = np.trunc(
                exact_scores * _SCORE_SCALE + np.copysign(0.5, exact_scores)
            ).astype(np.int64)
            hits = np.stack([query_idx + block.start, doc_idx, scaled_scores])[
                :, np.lexsort((-scaled_scores, query_idx))
            ]
            results.append(hits[:, top_k_mask(hits[0], k_values)])
        query_idx, doc_idx, scaled_scores = np.hstack(results)
        return pa.table(
            {
                "query": query_idx,
                "article_id": batch["article_id"].take(doc_idx),
                "score": scaled_scores / _SCORE_SCALE,
            }
        )

    return match_batch


def _make_word_cosine_matcher(queries: pa.Table) -> BatchMatcher:
    queries = queries.combine_chunks()
    queries_by_word = _group_rows_by_word(queries["words"].combine_chunks())

    def match_batch(batch: pa.RecordBatch) -> pa.Table:
        results = [_HIT_SCHEMA.empty_table()]
        documents = batch.select(["article_id", "embedding"])
        for word, doc_idx in _group_rows_by_word(batch["words"]).items():
            if word in queries_by_word:
                hits = _make_cosine_matcher(queries.take(queries_by_word[word]))(
                    documents.take(doc_idx)
                )
                results.append(
                    hits.set_column(
                        0, "query", queries_by_word[word].take(hits["query"])
                    ).cast(_HIT_SCHEMA)
                )
        pairs = (
            pa.concat_tables(results).combine_chunks().group_by(["query", "article_id"])
        )
        return pairs.aggregate([("score", "max")]).rename_columns(_HIT_SCHEMA.names)

    return match_batch


def _group_rows_by_word(words: pa.Array) -> dict[str, pa.Array]:
    postings = pa.table(
        {"word": pc.list_flatten(words), "row": pc.list_parent_indices(words)}
    )
    grouped = postings.group_by("word").aggregate([("row", "list")])
    return {
        word: rows.values
        for word, rows in zip(grouped["word"].to_pylist(), grouped["row_list"])
    }


def _select_top_k_candidates(
    scores: np.ndarray, k: int, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of all float32 scores that may be in the top ``k`` of their column.

    The maxima of any ``k`` groups of rows give a lower bound on the k-th best score, which is cheaper than finding it.
    """
    num_groups = min(len(scores), _GROUPS_PER_HIT * k)
    grouped = scores[: len(scores) - len(scores) % num_groups].reshape(
        -1, num_groups, scores.shape[1]
    )
    lower_bound = np.sort(grouped.max(axis=0), axis=0)[-min(k, num_groups)]
    return np.divmod(np.flatnonzero(scores >= lower_bound - margin), scores.shape[1])


# Requires an ``embedding`` on queries and documents. Scores by cosine similarity, rounded to 6 decimal places.
COSINE = Matcher(_make_cosine_matcher, "double")
# Also requires ``words`` on both sides. Only scores documents that share at least one word with the query.
COSINE_BY_WORD = Matcher(_make_word_cosine_matcher, "double")
