import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from afterbell.llm.packing import BestFitPacker, pack_documents
from afterbell.llm.queries import default_tokenizer, packed_sequences
from afterbell.llm.tokens import BatchTokenizer, TokenizerFile
from tests.llm.support import (
    create_documents_df,
    random_sentence,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x1c",
    "a",
    "'s",
    "é",
    "7",
    "。",
    "😀",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def by_word():
    tokenizer_file = TokenizerFile.parse(
        Path(default_tokenizer()).read_text(encoding="utf-8")
    )
    assert tokenizer_file.ranks
    return BatchTokenizer(tokenizer_file)


def get_sequence_lengths(pieces, capacity):
    """Return the length of each packed sequence, asserting that it has no gaps and fits within ``capacity``."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(plain, by_word, texts):
    ids, offsets = by_word.encode(pa.array(texts))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        plain(text) for text in texts
    ]


def test_batch_tokenizer_matches_reference_on_unicode_range_and_concatenated_tokens(
    plain, by_word
):
    rng = random.Random(1)
    decode = Tokenizer.from_file(default_tokenizer()).decode
    characters = "".join(
        f" a{char}'s 1{char}1 !{char}!{char}{char}" for char in map(chr, range(0x900))
    )
    text = characters + " ".join(
        decode(rng.choices(range(50_256), k=3)) for _ in range(40_000)
    )
    assert by_word.encode(pa.array([text]))[0].tolist() == plain(text)


def test_best_fit_places_item_in_tightest_bin():
    bins, offsets, fill_levels = BestFitPacker(10).place_all(np.array([6, 7, 3, 4, 2]))
    assert (bins.tolist(), offsets.tolist(), fill_levels.tolist()) == (
        [1, 0, 0, 1, 2],
        [0, 0, 7, 6, 0],
        [10, 10, 10, 10, 2],
    )


def test_documents_round_trip_after_multiple_merge_rounds(spark, plain):
    rng = random.Random(1)
    texts = {doc_id: random_sentence(doc_id, rng.randint(0, 5)) for doc_id in range(90)}
    texts |= {
        100: None,
        101: random_sentence(1, 20_000),
        102: " a" * 255,
        103: " a" * 256,
        None: "no id",
    }
    docs = with_clashing_columns(create_documents_df(spark, texts, partitions=27))
    pieces = (
        pack_documents(docs, default_tokenizer(), end_id=2, capacity=256, fan_in=3)
        .orderBy("piece")
        .collect()
    )

    ids_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(ids_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 256
        )
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: [*plain(text), 2] for doc_id, text in texts.items()}
    lengths = get_sequence_lengths(pieces, 256)
    assert len(lengths) <= sum(lengths) / 256 + 3


def test_tokenizer_with_normalizer_encodes_full_text(spark):
    path = str(Path(default_tokenizer()).with_name("word_bpe_49k.json"))
    (piece,) = pack_documents(
        create_documents_df(spark, [(1, "Two  Words")]), path, end_id=0
    ).collect()
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*expected, 0]


def test_packing_keeps_duplicate_rows_and_handles_empty_input(spark):
    assert (
        pack_documents(
            create_documents_df(spark, [(1, "twice")] * 2), default_tokenizer(), 2
        ).count()
        == 2
    )
    assert (
        pack_documents(create_documents_df(spark, []), default_tokenizer(), 2).count()
        == 0
    )


def test_query_packs_sample_within_one_percent_of_optimal(spark, sample_dir, plain):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ids_by_doc = {doc.doc_id: np.array([*plain(doc.text), 2], "<u4") for doc in docs}
    pieces = packed_sequences(spark, sample_dir).collect()
    assert all(
        piece.ids_crc32
        == zlib.crc32(ids_by_doc[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    lengths = get_sequence_lengths(pieces, 1024)
    assert (
        sum(lengths) == sum(map(len, ids_by_doc.values()))
        and len(lengths) <= 1.01 * sum(lengths) / 1024
    )
