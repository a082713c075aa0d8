import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from afterbell.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from afterbell.llm.queries import benchmark_leaks
from afterbell.llm.simhash import HammingIndex, SlidingSimHash
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    get_physical_plan,
    random_words,
    random_sentence,
    with_clashing_columns,
)


def create_benchmark_df(spark, items):
    return create_documents_df(spark, items).toDF("item_id", "text")


def leaks(leaks_df):
    return {
        doc_id: [tuple(leak) for leak in row.leaks]
        for doc_id, row in collect_by_doc_id(leaks_df).items()
    }


@pytest.mark.parametrize("width", [1, 2, 13, 255])
def test_window_simhash_is_bitwise_majority_of_features(width):
    features = np.random.default_rng(1).integers(
        0, 2**64, 700, np.uint64
    ) | np.uint64(0x0101)
    bits = np.unpackbits(features.view(np.uint8)).reshape(-1, 64)
    votes = np.lib.stride_tricks.sliding_window_view(bits, width, axis=0).sum(axis=2)
    assert (
        SlidingSimHash(features).windows(width)
        == np.packbits(2 * votes > width).view(np.uint64)
    ).all()


@pytest.mark.parametrize("radius", [0, 3, 7, 11])
def test_hamming_index_finds_every_fingerprint_within_radius(radius):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    queries = np.tile(fingerprints, 20) ^ np.packbits(
        rng.random((4000, 64)) < (radius + 1) / 64
    ).view(np.uint64)
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    assert np.array_equal(
        np.unique(HammingIndex(fingerprints, radius).search(queries), axis=0), expected
    )


@pytest.mark.parametrize("block_shingles", [100_000, 300])
def test_detects_items_regardless_of_length_position_and_case(spark, block_shingles):
    items = {
        length: random_sentence(length, length)
        for length in (8, 9, 14, 37, 60, 290, 900)
    }
    texts = {
        length: f"{random_sentence(1, 20)} “{item.upper().replace(' ', ', ')}” end"
        for length, item in items.items()
    }
    texts |= {
        1: f"{random_sentence(2, 32_760)} {items[37]}",
        2: f"{items[8]} {items[9]} {items[8]}",
        3: random_sentence(3, 5000),
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(spark, items),
        LeakRules(block_shingles=block_shingles),
    )
    expected = {length: [(length, 20, 1.0)] for length in items}
    assert leaks(leaks_df) == expected | {
        1: [(37, 32_760, 1.0)],
        2: [(8, 0, 1.0), (9, 8, 1.0)],
        3: [],
    }


def test_detects_most_lightly_edited_items_and_ignores_fragments(spark):
    items = {seed: random_words(seed, 30 + seed % 30) for seed in range(100)}
    texts = {
        seed: " ".join(
            random_words(-1, 9) + replace_random_words(item, 1, seed)
        ).replace("0.", "")
        for seed, item in items.items()
    }
    texts |= {
        1000 + seed: " ".join(item[:8] + random_words(1000, 60))
        for seed, item in items.items()
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts),
        create_benchmark_df(
            spark, {item_id: " ".join(item) for item_id, item in items.items()}
        ),
    )
    flagged_ids = [doc_id for doc_id, matches in leaks(leaks_df).items() if matches]
    assert len(flagged_ids) >= 95 and max(flagged_ids) < 1000


def test_detects_excerpts_regardless_of_item_coverage(spark):
    long_item = random_words(1, 900)
    short_item = random_words(2, 59)
    reworded = [
        word if i % 19 else "other" for i, word in enumerate(long_item[200:700])
    ]
    excerpts = {
        1: long_item[200:700],
        2: short_item[10:45],
        3: long_item[880:],
        4: long_item[881:],
        5: reworded,
    }
    texts = {
        doc_id: " ".join(random_words(3, 400) + excerpt + random_words(4, 400))
        for doc_id, excerpt in excerpts.items()
    }
    leaks_by_doc = leaks(
        find_leaks(
            create_documents_df(spark, texts),
            create_benchmark_df(
                spark, {1: " ".join(long_item), 2: " ".join(short_item)}
            ),
        )
    )
    item_ids_by_doc = {
        doc_id: [item_id for item_id, *_ in matches]
        for doc_id, matches in leaks_by_doc.items()
    }
    assert item_ids_by_doc == {1: [1], 2: [2], 3: [1], 4: [], 5: [1]}


def test_short_distinctive_items_are_matched_exactly(spark):
    # These questions are made up for the test.
    question = "Who tamed the zorblat of Quennington?"
    cjk_question = "哪一条河流经过蓝色的月亮山谷"
    texts = {
        1: f"So, {question.upper()} Nobody.",
        2: f"问题。请问{cjk_question}呢",
        3: f"{question[:-1]}shire",
        4: "who else",
    }
    leaks_df = find_leaks(
        create_documents_df(spark, texts | {5: None}),
        create_benchmark_df(spark, {1: question, 2: cjk_question, 3: "who else"}),
    )
    assert leaks(leaks_df) == {1: [(1, 1, 1.0)], 2: [(2, 1, 1.0)], 3: [], 4: [], 5: []}


def test_downweights_shingles_shared_across_items(spark):
    shared_prefix = random_words(1, 29)
    unique_suffixes = [random_words(10 + item_id, 10) for item_id in range(30)]
    items = {
        item_id: " ".join(shared_prefix + words)
        for item_id, words in enumerate(unique_suffixes)
    }
    texts = {
        1: " ".join(shared_prefix + random_words(2, 10)),
        2: " ".join(
            [*shared_prefix, *unique_suffixes[5][:4], "other", *unique_suffixes[5][5:]]
        ),
    }
    shared_weight = 28 / (1 + math.log(30))
    similarity = pytest.approx((shared_weight + 8) / (shared_weight + 12))
    assert leaks(
        find_leaks(create_documents_df(spark, texts), create_benchmark_df(spark, items))
    ) == {1: [], 2: [(5, 0, similarity)]}


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    item = random_sentence(1, 20)
    null_id_item = random_sentence(2, 20)
    benchmark_df = create_benchmark_df(
        spark, [(1, item), (1, item), (None, null_id_item), (2, None), (3, "too short")]
    )
    benchmark_df = with_clashing_columns(benchmark_df)
    rows = [
        (1, item),
        (2, null_id_item),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, item),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    expected_matches = [(1, 0, 1.0)]
    assert leaks(find_leaks(docs_df, benchmark_df)) == {
        1: expected_matches,
        2: [(None, 0, 1.0)],
        3: [],
        4: [],
        5: [],
        None: expected_matches,
    }
    clean_df = drop_contaminated(docs_df.union(docs_df), benchmark_df)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [3, 3, 4, 4, 5, 5]
    assert drop_contaminated(docs_df, create_benchmark_df(spark, [])).count() == len(
        rows
    )
    assert find_leaks(create_documents_df(spark, []), benchmark_df).count() == 0


def test_multi_block_benchmark_is_searched_one_block_at_a_time(spark):
    items = {item_id: random_sentence(item_id, 20) for item_id in range(3)}
    all_items_text = " ".join(items.values())
    rows = [
        (1, all_items_text),
        (1, all_items_text),
        (None, items[0]),
        (None, items[1]),
        (2, items[2]),
        (2, None),
        (3, ""),
    ]
    docs_df = with_clashing_columns(create_documents_df(spark, rows))
    rules = LeakRules(block_shingles=20)

    leaks_df = find_leaks(docs_df, create_benchmark_df(spark, items), rules)
    match_counts = Counter(
        (row.doc_id, *(leak.item_id for leak in row.leaks))
        for row in leaks_df.collect()
    )
    assert match_counts == Counter(
        [(1, 0, 1, 2), (1, 0, 1, 2), (None, 0), (None, 1), (2, 2), (2,), (3,)]
    )
    assert get_physical_plan(leaks_df.select("*")).count("search(") == 1
    clean_df = drop_contaminated(docs_df, create_benchmark_df(spark, items), rules)
    assert clean_df.columns == docs_df.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [2, 3]


def test_items_are_fingerprinted_only_on_executors(spark, monkeypatch):
    original_windows = SlidingSimHash.windows

    def executor_only_windows(simhash, width):
        if TaskContext.get() is None:
            raise RuntimeError("fingerprinted outside a task")
        return original_windows(simhash, width)

    monkeypatch.setattr(SlidingSimHash, "windows", executor_only_windows)
    items = {item_id: random_sentence(item_id, 20) for item_id in range(2)}
    leaks_df = find_leaks(
        create_documents_df(spark, items),
        create_benchmark_df(spark, items),
        LeakRules(block_shingles=20),
    )
    assert leaks(leaks_df) == {item_id: [(item_id, 0, 1.0)] for item_id in items}


def test_query_finds_verbatim_items_in_sample_without_shuffle(spark, sample_dir):
    def load_normalized_texts(table):
        rows = spark.read.parquet(f"{sample_dir}/{table}.parquet").collect()
        return {
            row[0]: " {} ".format(" ".join(re.findall(r"[^\W_]+", row.text.lower())))
            for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    leaks_df = benchmark_leaks(spark, sample_dir)
    expected = {
        doc_id
        for doc_id, text in load_normalized_texts("documents").items()
        if any(item in text for item in items)
    }
    assert (
        expected
        and {row.doc_id for row in leaks_df.filter("similarity > 0.999").collect()}
        == expected
    )
    assert "Exchange" not in get_physical_plan(leaks_df)
