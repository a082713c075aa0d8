import re
import statistics

import pytest
from pyspark.sql import functions as F

from afterbell.llm.fingerprints import OnePermutationMinHash, fingerprint_documents
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    jaccard,
    get_physical_plan,
    random_words,
    random_sentence,
    shingles,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "scheme", [OnePermutationMinHash(), OnePermutationMinHash(64, 2)]
)
def test_bins_hold_min_hash_of_first_non_empty_bin_on_probe_path(spark, scheme):
    texts = {length: random_sentence(length, length) for length in (5, 6, 12, 60, 2000)}
    rows = [
        (doc_id, *shingle)
        for doc_id, text in texts.items()
        for shingle in shingles(text, 5)
    ]
    hashes = (
        spark.createDataFrame(rows)
        .select("_1", F.xxhash64("_2", "_3", "_4", "_5", "_6"))
        .collect()
    )
    rows_by_id = collect_by_doc_id(
        fingerprint_documents(create_documents_df(spark, texts), scheme)
    )
    for doc_id in texts:
        hashes_desc = sorted(
            (value for hash_doc_id, value in hashes if hash_doc_id == doc_id),
            reverse=True,
        )
        bin_minima = {
            (value + 2**63) * scheme.bins >> 64: value for value in hashes_desc
        }
        densified_bins = [
            next(bin_minima[bin_index] for bin_index in path if bin_index in bin_minima)
            for path in scheme.probe_paths()
        ]
        packed_ints = [
            int(hex_digits, 16)
            for hex_digits in re.findall(".{8}", rows_by_id[doc_id].fingerprint)
        ]
        actual_bins = [
            packed >> shift
            for packed in packed_ints
            for shift in range(0, 32, scheme.bits)
        ]
        assert [value % 2**scheme.bits for value in actual_bins] == [
            value % 2**scheme.bits for value in densified_bins
        ]


@pytest.mark.parametrize(("bits", "spread"), [(1, 0.12), (8, 0.06)])
def test_jaccard_similarity_estimate_is_unbiased(spark, bits, spread):
    scheme = OnePermutationMinHash(bits=bits)
    pairs = []
    for seed in range(200):
        length = (24, 600)[seed % 2]
        words = random_words(seed, length)
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[: length * 3 // 4] + random_words(seed + 1000, length // 4)
                ),
            )
        )
    similarity = scheme.likeness(
        scheme.fingerprint(F.col("_1")), scheme.fingerprint(F.col("_2"))
    )
    estimates = spark.createDataFrame(pairs).select("_1", "_2", similarity).collect()
    errors = [
        estimate - jaccard(shingles(left, 5), shingles(right, 5))
        for left, right, estimate in estimates
    ]
    assert abs(statistics.mean(errors)) < 0.02 and statistics.stdev(errors) < spread


def test_fingerprints_every_edge_case_row(spark):
    long_text = random_sentence(1, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One  word"),
        (5, "one\nWORD"),
        (6, long_text),
        (None, "one word"),
    ]
    rows += [(7, f"{long_text} {random_sentence(2, 20_000)}"), (5, "one\nWORD")]
    result = fingerprint_documents(
        with_clashing_columns(create_documents_df(spark, rows))
    ).collect()
    fingerprints = dict(result)
    assert len(result) == len(rows) and {
        len(value) for value in fingerprints.values()
    } == {256}
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        == fingerprints[5]
        == fingerprints[None]
    )
    assert fingerprints[6] != fingerprints[7]
    assert fingerprint_documents(create_documents_df(spark, [])).count() == 0


def test_fingerprint_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        fingerprint_documents(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)


def test_rejects_invalid_minhash_settings():
    for settings in ({"bins": 100}, {"bits": 3}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            OnePermutationMinHash(**settings)
