import random

import numpy as np
import pyarrow as pa
import pytest

from afterbell.llm.batches import flatten_bytes, rebatch_by_key
from afterbell.llm.components import connected_components
from afterbell.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from afterbell.llm.queries import near_duplicate_classes
from afterbell.llm.sketches import Sketcher
from afterbell.llm.words import Words
from tests.llm.support import (
    collect_by_doc_id,
    components,
    create_documents_df,
    replace_random_words,
    jaccard,
    random_words,
    random_sentence,
    shingles,
    compute_similarity_components,
    with_clashing_columns,
)


def assert_matches_brute_force(result_df, texts, width):
    expected = compute_similarity_components(texts, width)
    assert {
        doc_id: tuple(row)[1:] for doc_id, row in collect_by_doc_id(result_df).items()
    } == {
        doc_id: (len(shingles(texts[doc_id], width)), root, root == doc_id)
        for doc_id, root in expected.items()
    }


def test_odd_sketches_estimate_high_similarities_accurately():
    sketcher = Sketcher()
    pairs = [
        (
            random_words(seed, 400),
            replace_random_words(random_words(seed, 400), 1 + seed % 9, seed),
        )
        for seed in range(300)
    ]
    texts = [" ".join(words) for pair in pairs for words in pair]
    words = Words.between_spaces(pa.array(texts))
    bits = flatten_bytes(sketcher.sketch(words.hashes(), words.bounds)["sketch"])[
        0
    ].reshape(len(texts), -1)
    estimates = sketcher.estimate(np.bitwise_count(bits[::2] ^ bits[1::2]).sum(axis=1))
    errors = estimates - [
        jaccard(shingles(a, 5), shingles(b, 5)) for a, b in zip(texts[::2], texts[1::2])
    ]
    assert abs(errors.mean()) < 0.003 and errors.std() < 0.02


def test_lsh_bands_are_tuned_to_false_negative_rate():
    assert Sketcher().banding() == (46, 6)
    assert Sketcher(threshold=0.5).banding() == (104, 3)
    with pytest.raises(ValueError):
        Sketcher(threshold=0.01)


@pytest.mark.parametrize("tile_places", [1024, 8])
def test_clusters_match_brute_force_even_when_buckets_are_split(spark, tile_places):
    rng = random.Random(1)
    dense_cluster = [
        replace_random_words(random_words(1, 150), rng.randint(0, 5), seed)
        for seed in range(120)
    ]
    chain = [random_words(2, 400)[start : start + 120] for start in range(0, 280, 10)]
    # These pairs fall just below the similarity threshold to the dense cluster, but share most of its LSH buckets.
    near_miss_pairs = [
        replace_random_words(random_words(1, 150), 6, seed) + suffix
        for seed in range(200, 210)
        for suffix in ([], ["tail"])
    ]
    texts = [" ".join(words) for words in dense_cluster + chain + near_miss_pairs] + [
        random_sentence(seed, 40) for seed in range(10, 40)
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_matches_brute_force(
        find_near_duplicates(
            create_documents_df(spark, texts), tile_places=tile_places
        ),
        texts,
        5,
    )


def test_handles_threshold_boundary_and_edge_case_texts(spark):
    words = random_words(1, 104)
    long_doc_words = random_words(2, 60_000)
    texts = {
        1: " ".join(words),
        2: " ".join(words[:84]),
        3: " ".join(words[21:]),
        4: None,
        5: "",
        6: " \n",
        7: None,
    }
    texts |= {8: "Two words", 9: "two\tWORDS ", 10: "two", 11: "É", 12: "é"}
    texts |= {13: "a b c d e " * 9, 14: "a b c d e " * 2}
    texts |= {
        15: " ".join(long_doc_words),
        16: " ".join(replace_random_words(long_doc_words, 500, 1)),
        17: " ".join(long_doc_words[:40_000] + random_words(3, 20_000)),
    }
    result_df = find_near_duplicates(
        with_clashing_columns(create_documents_df(spark, texts))
    )
    assert_matches_brute_force(result_df, texts, 5)
    assert {
        doc_id for doc_id, row in collect_by_doc_id(result_df).items() if not row.kept
    } == {2, 9, 14, 16}


def test_preserves_null_ids_and_treats_duplicate_ids_as_one_document(spark):
    rows = [
        (None, "same"),
        (None, "same"),
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (3, "a"),
        (3, "b"),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [tuple(row)[:2] for row in deduplicated_df.orderBy("doc_id").collect()] == [
        *rows[:3],
        (3, "b"),
    ]
    assert find_near_duplicates(create_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert_matches_brute_force(near_duplicate_classes(spark, sample_dir), texts, 4)


def test_connected_components_converge_when_edges_span_many_partitions(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (5, 5),
        (500, 999),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    expected = components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 50])
def test_rebatching_never_splits_a_key_across_batches(batch_rows):
    keys = [1, 2, 2, 2, 2, 2, 3, 4, 4, 5]
    batches = pa.table({"key": keys, "text": ["ab"] * len(keys)}).to_batches(batch_rows)
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", "text", 6)
    ]
    assert [key for group in groups for key in group] == keys
    assert sum(len(set(group)) for group in groups) == 5
    assert all(len(group) <= 3 or len(set(group)) == 1 for group in groups)
