"""Test the approximate nearest neighbour index against brute-force search."""

from collections import defaultdict

import numpy as np
import pytest

from afterbell.operators import cells, joins, scans, subcells
from afterbell.operators.cells import (
    get_cells_to_probe,
    get_candidate_vectors,
    build_approximate_index,
    search_cells,
)
from afterbell.operators.scans import MAX_HITS
from afterbell.plans.search import load_cell_index, store_cell_index
from afterbell.queries.catalog import QUERIES
from tests.support import (
    Stopped,
    assert_same_result,
    get_final_plan,
    create_input_df,
    collect_records,
    run_sql,
    values,
    write_inputs,
)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def usable_vectors(data_dir):
    return {
        key: l2_normalize(np.array(vector))
        for key, vector in values(run_sql("usable_vectors", data_dir))
    }


def to_vector_rows(matrix):
    """Convert a matrix to article_vectors rows, giving every tenth row a company profile ID."""
    return [
        dict(article_id=f"a{i}" if i % 10 else f"company_T{i}", embedding=vector)
        for i, vector in enumerate(matrix.tolist())
    ]


def generate_clustered_vectors(rng, count):
    return (
        rng.normal(size=(40, 64))[rng.integers(40, size=count)]
        + rng.normal(size=(count, 64)) / 2
    )


def generate_vectors_with_duplicates(rng, count):
    matrix = generate_clustered_vectors(rng, count)
    matrix[::3] = matrix[0]
    return matrix


VECTOR_DISTRIBUTIONS = {
    "without clusters": lambda rng: rng.normal(size=(2000, 64)),
    "in a small subspace": lambda rng: rng.normal(size=(6000, 6))
    @ rng.normal(size=(6, 64)),
    "a third are copies": lambda rng: generate_vectors_with_duplicates(rng, 6000),
    "few distinct among many copies": lambda rng: np.vstack(
        [np.ones((20_000, 64)), rng.normal(size=(25, 64))]
    ),
    "two articles": lambda rng: rng.normal(size=(3, 64)),
}


@pytest.fixture(params=["sample", "awkward", "empty", *VECTOR_DISTRIBUTIONS])
def vector_dir(request, tmp_path):
    if request.param in VECTOR_DISTRIBUTIONS:
        return write_inputs(
            tmp_path,
            article_vectors=to_vector_rows(
                VECTOR_DISTRIBUTIONS[request.param](np.random.default_rng(3))
            ),
        )
    return request.getfixturevalue(f"{request.param}_dir")


def test_related_news_has_exact_scores_and_high_recall(spark, vector_dir, monkeypatch):
    monkeypatch.setattr(scans, "MAX_TILE_ROWS", 100)
    vectors = usable_vectors(vector_dir)
    article_vectors = np.array(
        [vector for key, vector in vectors.items() if not key.startswith("company_")]
    )
    hits_by_profile = defaultdict(list)
    related_df = QUERIES["company_related_news_approx"](spark, vector_dir)
    for ticker, position, article_id, score in sorted(values(related_df)):
        hits_by_profile[f"company_{ticker}"].append((-score, article_id))
        assert position == len(
            hits_by_profile[f"company_{ticker}"]
        ) and not article_id.startswith("company_")
    assert hits_by_profile.keys() == {
        key for key in vectors if key.startswith("company_")
    }

    in_top_k = []
    for profile_id, hits in hits_by_profile.items():
        exact_scores = np.sort(article_vectors @ vectors[profile_id])[-3:]
        assert hits == sorted(set(hits)) and len(hits) == len(exact_scores)
        for negated_score, article_id in hits:
            assert (
                abs(vectors[article_id] @ vectors[profile_id] + negated_score) <= 5.1e-7
            )
            in_top_k.append(-negated_score >= round(exact_scores[0], 6))
    assert sum(in_top_k) >= 0.95 * len(in_top_k)


def test_cells_are_stable_with_inertia_close_to_converged_kmeans(spark, vector_dir):
    vectors = usable_vectors(vector_dir)
    rows = collect_records(QUERIES["vector_index_cells"](spark, vector_dir))
    assert sorted(row["article_id"] for row in rows) == sorted(vectors)
    if not rows:
        return
    points = np.array([vectors[row["article_id"]] for row in rows])
    cell_ids = np.array([row["cell_id"] for row in rows])
    distinct_points = np.unique(points, axis=0)
    num_cells = min(32, len(distinct_points))
    assert set(cell_ids) == set(range(num_cells))
    assert len(np.unique(np.column_stack([points, cell_ids]), axis=0)) == len(
        distinct_points
    )

    def compute_centroids(assignments):
        return np.array(
            [
                points[assignments == cell_id].mean(axis=0)
                for cell_id in np.unique(assignments)
            ]
        )

    def assign_cells(centroids):
        return np.argmax(
            points @ centroids.T - np.square(centroids).sum(axis=1) / 2, axis=1
        )

    distances = np.array([row["distance"] for row in rows])
    assert distances == pytest.approx(
        np.linalg.norm(points - compute_centroids(cell_ids)[cell_ids], axis=1), abs=1e-9
    )
    assert np.mean(assign_cells(compute_centroids(cell_ids)) == cell_ids) >= 0.98

    ref_centroids = np.random.default_rng(0).permutation(distinct_points)[:num_cells]
    for _ in range(50):
        ref_centroids = compute_centroids(assign_cells(ref_centroids))
    assert (
        np.square(distances).sum()
        <= 1.1 * np.square(points - ref_centroids[assign_cells(ref_centroids)]).sum()
        + 1e-9
    )


def test_cell_assignment_is_independent_of_arrow_batch_size(
    spark, large_dir, configure
):
    expected = QUERIES["vector_index_cells"](spark, large_dir).toArrow()
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "777"})
    assert_same_result(QUERIES["vector_index_cells"](spark, large_dir), expected)


def test_approximate_search_matches_exact_hit_count_with_high_recall(spark, data_dir):
    exact_hits = collect_records(run_sql("semantic_search", data_dir))
    scored_documents = collect_records(run_sql("scored_documents", data_dir))
    exact_scores = {
        (row["call_id"], row["article_id"]): row["score"] for row in scored_documents
    }
    cutoff_scores = {
        row["call_id"]: row["score"]
        for row in sorted(exact_hits, key=lambda row: row["position"])
    }
    hits_df = QUERIES["semantic_search_approx"](spark, data_dir)
    hits = sorted(values(hits_df, "call_id", "position", "article_id", "score"))
    assert [row[:2] for row in hits] == sorted(
        (row["call_id"], row["position"]) for row in exact_hits
    )
    assert all(
        score == exact_scores[call_id, article_id]
        for call_id, _, article_id, score in hits
    )
    sort_keys = [
        (call_id, -score, article_id) for call_id, _, article_id, score in hits
    ]
    assert sort_keys == sorted(set(sort_keys))
    assert sum(
        score >= cutoff_scores[call_id] for call_id, _, _, score in hits
    ) >= 0.95 * len(hits)


def test_search_scans_small_fraction_of_index_and_caps_duplicates(spark):
    vectors_df = create_input_df(
        spark,
        "article_vectors",
        to_vector_rows(
            generate_vectors_with_duplicates(np.random.default_rng(5), 9000)
        ),
    )
    index = build_approximate_index(vectors_df)
    assert (
        index.vectors.count() == 9000
        and get_candidate_vectors(index).count() == 6000 + MAX_HITS
    )
    queries_df = vectors_df.selectExpr("article_id AS query_id", "3 AS k", "embedding")
    cell_sizes_df = get_candidate_vectors(index).groupBy("cell_id").count()
    (num_comparisons,) = (
        get_cells_to_probe(index, queries_df)
        .join(cell_sizes_df, "cell_id")
        .agg({"count": "sum"})
        .first()
    )
    assert num_comparisons < 0.03 * 9000 * 9000


def test_small_query_batch_pushes_down_cell_filter_and_matches_tiled_search(
    spark, lake, configure, monkeypatch
):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    vectors_df = create_input_df(
        spark,
        "article_vectors",
        to_vector_rows(generate_clustered_vectors(np.random.default_rng(6), 900)),
    )
    store_cell_index(lake, build_approximate_index(vectors_df))
    queries_df = vectors_df.filter("article_id LIKE 'a_'").selectExpr(
        "article_id AS query_id", "20 AS k", "embedding"
    )

    broadcast_hits_df = search_cells(load_cell_index(lake), queries_df)
    plan = get_final_plan(broadcast_hits_df)
    assert "PushedFilters: [In(cell_id" in plan and "CoGroup" not in plan
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    tiled_hits_df = search_cells(load_cell_index(lake), queries_df)
    assert (
        "CoGroup" in get_final_plan(tiled_hits_df) and tiled_hits_df.count() == 9 * 20
    )
    assert_same_result(broadcast_hits_df, tiled_hits_df)


def test_interrupted_rebuild_keeps_centroids_and_vectors_consistent(
    spark, lake, stop_at
):
    def build_index(count):
        return build_approximate_index(
            create_input_df(
                spark,
                "article_vectors",
                to_vector_rows(
                    generate_clustered_vectors(np.random.default_rng(count), count)
                ),
            )
        )

    store_cell_index(lake, build_index(50))
    stop_at("cell_centres")
    with pytest.raises(Stopped):
        store_cell_index(lake, build_index(80))
    index = load_cell_index(lake)
    assert index.vectors.count() == index.centres.agg({"size": "sum"}).first()[0] == 50


def test_oversized_cells_are_split_to_respect_max_cell_size(spark, lake, monkeypatch):
    monkeypatch.setattr(cells, "MAX_TOP_CELLS", 2)
    monkeypatch.setattr(subcells, "_MAX_FAN_OUT", 6)
    monkeypatch.setattr(subcells, "_BLOCK_ROWS", 700)
    matrix = generate_vectors_with_duplicates(np.random.default_rng(7), 6000)
    vectors_df = create_input_df(spark, "article_vectors", to_vector_rows(matrix))
    store_cell_index(lake, build_approximate_index(vectors_df, max_cell_size=200))
    index = load_cell_index(lake)
    assert (
        len(index.cells) == 2
        and index.vectors.count() == 6000
        and not index.subcells.filter("level = 1").isEmpty()
    )
    distinct_df = index.vectors.select("cell_id", "embedding").distinct()
    assert distinct_df.groupBy("cell_id").count().filter("count > 200").isEmpty()

    queries_df = vectors_df.filter("article_id LIKE 'company_%'").selectExpr(
        "article_id AS query_id", "5 AS k", "embedding"
    )
    hits = values(
        search_cells(index, queries_df).filter("position <= 5"), "query_id", "score"
    )
    cutoff_scores = np.sort(
        l2_normalize(matrix[::10]) @ l2_normalize(matrix).T, axis=1
    )[:, -5]
    in_top_k = [
        score >= cutoff_scores[int(query_id.removeprefix("company_T")) // 10] - 2e-6
        for query_id, score in hits
    ]
    assert len(hits) == 600 * 5 and np.mean(in_top_k) >= 0.9


def test_kmeans_raises_when_not_converged(spark):
    vectors_df = create_input_df(
        spark,
        "article_vectors",
        to_vector_rows(np.random.default_rng(8).normal(size=(9000, 64))),
    )
    with pytest.raises(RuntimeError, match="did not settle"):
        cells.build_kmeans_index(vectors_df, 8, tolerance=0, max_passes=1)
