import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm.bwt import build_lcp_array, build_suffix_array
from afterbell.llm.queries import repeated_bytes
from afterbell.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    random_words,
    compute_repeated_byte_masks,
    random_sentence,
    with_clashing_columns,
)


def compute_expected_removals(texts, min_bytes):
    """Return the expected byte count, removed spans and remaining bytes for each document."""
    return {
        doc_id: (
            len(data),
            [run.span() for run in re.finditer(b"\1+", mask)],
            bytes(byte for byte, is_removed in zip(data, mask) if not is_removed),
        )
        for doc_id, (data, mask) in compute_repeated_byte_masks(
            texts, min_bytes
        ).items()
    }


def compute_expected_passage_spans(texts, min_words):
    """Return each document's byte spans covered by a previously seen window of ``min_words`` consecutive words."""
    seen, spans_by_doc = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode().lower()
        words, mask = list(re.finditer(rb"\S+", data)), bytearray(len(data))
        for i in range(len(words) - min_words + 1):
            window = tuple(word[0] for word in words[i : i + min_words])
            start = words[i].start()
            stop = words[i + min_words - 1].end()
            if window in seen:
                mask[start:stop] = b"\1" * (stop - start)
            seen.add(window)
        spans_by_doc[doc_id] = [run.span() for run in re.finditer(b"\1+", mask)]
    return spans_by_doc


def passages(result):
    return {
        doc_id: list(map(tuple, row.passages))
        for doc_id, row in collect_by_doc_id(result).items()
    }


def collect_removals(result):
    return {
        doc_id: (row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for doc_id, row in collect_by_doc_id(result).items()
    }


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"ab", b"\0", b"\xff", b"a" * 9]),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_are_correct_up_to_max_depth(parts, max_depth):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, max_depth)
    prefixes = [
        (text * (max_depth + 1))[start : start + max_depth] for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(data[suffix_array - 1], max_depth).tolist() == expected_lcp


@pytest.mark.parametrize("kind", [np.uint16, np.uint32])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([[0], [1], [1, 256], [-1], [257] * 9]), min_size=1, max_size=40
    ),
    st.integers(1, 30),
)
def test_suffix_and_lcp_arrays_support_multibyte_symbols(kind, parts, max_depth):
    data = np.concatenate(parts).astype(kind)
    suffix_array = build_suffix_array(data, max_depth)
    prefixes = [
        (data.tolist() * (max_depth + 1))[start : start + max_depth]
        for start in suffix_array
    ]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert build_lcp_array(data[suffix_array - 1], max_depth).tolist() == expected_lcp


@pytest.mark.parametrize(("length", "shard_bytes"), [(12, 1 << 19), (12, 40), (1, 40)])
def test_removals_match_reference_on_random_texts_across_shard_sizes(
    spark, length, shard_bytes
):
    rng = random.Random(length)
    texts = {
        doc_id: "".join(rng.choices("aaabé", k=rng.randint(0, 90)))
        for doc_id in range(80)
    } | {99: "xyz"}
    result = remove_repeated_bytes(
        create_documents_df(spark, texts), length, shard_bytes
    )
    assert collect_removals(result) == compute_expected_removals(texts, length)


@pytest.mark.parametrize("shard_bytes", [1 << 19, 2000])
def test_removals_match_reference_on_boundaries_overlaps_and_edge_cases(
    spark, configure, shard_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    passage, other_passage, split_passage = (
        random_sentence(seed, 200).replace("é", "e") for seed in (1, 2, 3)
    )
    texts = {
        1: f"<{passage[:400]}>",
        2: passage[:400],
        3: f"<{other_passage[:399]}>",
        4: other_passage[:399],
        5: None,
        6: "",
    }
    texts |= {
        7: "x" * 400,
        8: "y" * 401,
        9: "ab " * 9000,
        10: split_passage[:300],
        11: split_passage[300:600],
        12: split_passage[:600],
    }
    texts |= {
        13: f"{random_sentence(4, 30_000)}{random_sentence(5, 90)}é",
        14: f"{random_sentence(5, 90)}è",
    }
    texts |= {
        100
        + seed: f"{random_sentence(100 + seed, 40)} {random_sentence(6, 45 + seed)} {seed}"
        for seed in range(40)
    }
    result = remove_repeated_bytes(
        with_clashing_columns(create_documents_df(spark, texts)),
        shard_bytes=shard_bytes,
    )
    assert collect_removals(result) == compute_expected_removals(texts, 400)


def test_null_ids_pass_through_and_duplicate_ids_count_as_one_document(spark):
    text = random_sentence(1, 100)
    unchanged = (len(text.encode()), [], text.encode())
    docs = create_documents_df(spark, [(1, text), (1, text), (None, text)])
    assert collect_removals(remove_repeated_bytes(docs)) == {
        1: unchanged,
        None: unchanged,
    }
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("length", "shard_bytes"), [(8, 1 << 19), (8, 40), (1, 40)])
def test_passage_spans_match_reference_across_shard_sizes(spark, length, shard_bytes):
    rng = random.Random(length)
    words = ["a ", "A\n", "ab  ", "é\t"]
    texts = {
        doc_id: "".join(rng.choices(words, k=rng.randint(0, 40)))
        for doc_id in range(60)
    }
    texts |= {97: None, 98: random_sentence(1, 400), 99: random_sentence(1, 500)}
    docs = with_clashing_columns(
        create_documents_df(spark, [*texts.items(), (98, texts[98]), (None, texts[98])])
    )
    result = remove_repeated_bytes(docs, shard_bytes=shard_bytes, passage_words=length)
    assert passages(result) == compute_expected_passage_spans(texts, length) | {
        None: []
    }


def test_passage_detection_handles_empty_input_and_rejects_zero_length(spark):
    assert (
        remove_repeated_bytes(
            create_documents_df(spark, []), passage_words=50
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="passage_words"):
        remove_repeated_bytes(create_documents_df(spark, []), passage_words=0)


def test_query_matches_brute_force_reference_on_sample(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    passage_bytes = {
        doc_id: sum(stop - start for start, stop in spans)
        for doc_id, spans in compute_expected_passage_spans(texts, 50).items()
    }
    assert {
        doc_id: tuple(row)[1:]
        for doc_id, row in collect_by_doc_id(repeated_bytes(spark, small_dir)).items()
    } == {
        doc_id: (
            n_bytes,
            n_bytes - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
            len(remaining) < n_bytes,
        )
        + (passage_bytes[doc_id] > 0, passage_bytes[doc_id])
        for doc_id, (n_bytes, spans, remaining) in compute_expected_removals(
            texts, 400
        ).items()
    }


def test_query_flags_documents_with_removed_bytes_regardless_of_length(spark, tmp_path):
    passage, other_passage = (
        random_sentence(seed, 200).replace("é", "e") for seed in (1, 2)
    )
    texts_with_repeats = {1: passage[:400], 2: f"<{passage[:400]}>", 3: "y" * 401}
    unchanged_texts = {
        4: other_passage[:399],
        5: f"<{other_passage[:399]}>",
        6: random_sentence(3, 2000),
        7: "",
        8: None,
    }
    create_documents_df(spark, texts_with_repeats | unchanged_texts).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = repeated_bytes(spark, str(tmp_path))
    removal_columns = [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "has_repeats",
    ]
    assert result.columns == [*removal_columns, "repeats_passage", "n_passage_bytes"]
    flags = {
        doc_id: row.has_repeats for doc_id, row in collect_by_doc_id(result).items()
    }
    assert flags == dict.fromkeys(texts_with_repeats, True) | dict.fromkeys(
        unchanged_texts, False
    )


def test_query_reports_repeated_passages_below_removal_threshold(spark, tmp_path):
    passage = random_sentence(1, 50)
    short_passage = random_sentence(2, 49)
    passage_bytes = len(passage.encode())
    assert passage_bytes < 400
    texts = {
        doc_id: f"{random_sentence(10 + doc_id, 80)} {passage} {random_sentence(20 + doc_id, 80)}"
        for doc_id in (1, 2)
    }
    texts |= {
        3: "\n".join(random_words(1, 50)),
        4: short_passage,
        5: f"one {short_passage} more",
        6: random_sentence(3, 2000),
        7: "",
        8: None,
    }
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows_by_id = collect_by_doc_id(repeated_bytes(spark, str(tmp_path)))
    assert {
        doc_id: row.n_removed for doc_id, row in rows_by_id.items()
    } == dict.fromkeys(texts, 0)
    actual = {
        doc_id: (row.repeats_passage, row.n_passage_bytes)
        for doc_id, row in rows_by_id.items()
    }
    assert actual == dict.fromkeys(texts, (False, 0)) | {
        2: (True, passage_bytes),
        3: (True, passage_bytes),
    }
