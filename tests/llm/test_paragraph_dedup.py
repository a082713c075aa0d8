import random

import pytest

from afterbell.llm import documents as storage
from afterbell.llm.paragraph_dedup import (
    PARAGRAPH_SKETCHER,
    ParagraphDedupRules,
    cut_repeated_text,
    remove_repeated_text,
)
from afterbell.session import checkpointed
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    random_words,
    random_sentence,
    compute_similarity_components,
    with_clashing_columns,
)


def get_deduplicated_texts(spark, texts, rules=ParagraphDedupRules()):
    return {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            remove_repeated_text(create_documents_df(spark, texts), rules)
        ).items()
    }


@pytest.fixture
def stored(monkeypatch):
    """Record the column names of each checkpointed DataFrame, in checkpoint order."""
    checkpoint_columns = []

    def checkpoint_spy(df):
        checkpoint_columns.append(df.columns)
        return checkpointed(df)

    monkeypatch.setattr(storage, "checkpointed", checkpoint_spy)
    return checkpoint_columns


@pytest.mark.parametrize("remove", [remove_repeated_text, cut_repeated_text])
def test_sketches_are_checkpointed_once_after_passage_comparison(spark, stored, remove):
    paragraph = random_sentence(1, 60)
    rows_by_id = collect_by_doc_id(
        remove(
            create_documents_df(
                spark,
                {1: paragraph, 2: f"{paragraph} too\nown", 3: f"{paragraph} too\nrest"},
            )
        )
    )
    assert {doc_id: row.text for doc_id, row in rows_by_id.items()} == {
        1: paragraph,
        2: "own",
        3: "rest",
    }
    assert [
        name
        for columns in stored
        for name in columns
        if name in ("repeated", "buckets")
    ] == [
        "repeated",
        "buckets",
    ]


def test_lsh_banding_has_high_recall_at_threshold():
    bands, rows_per_band = PARAGRAPH_SKETCHER.banding()
    assert (bands, rows_per_band) == (18, 4) and 1 - (
        1 - 0.8**rows_per_band
    ) ** bands > 0.9999


@pytest.mark.parametrize("tile_places", [1024, 8])
def test_keeps_first_paragraph_of_each_connected_component(spark, tile_places):
    rng = random.Random(1)
    lines = {
        (doc_id, line_number): " ".join(
            replace_random_words(
                random_words(rng.randrange(5), 90), rng.randint(0, 3), rng.random()
            )
        )
        + "\n"
        for doc_id in range(40)
        for line_number in range(4)
    }
    representatives = set(compute_similarity_components(lines, 5).values())

    def build_texts(positions):
        return {
            doc_id: "".join(lines[pos] for pos in sorted(positions) if pos[0] == doc_id)
            + "footer"
            for doc_id in range(40)
        }

    assert get_deduplicated_texts(
        spark,
        build_texts(lines),
        ParagraphDedupRules(passages=False, tile_places=tile_places),
    ) == build_texts(representatives)


@pytest.mark.parametrize("shard_bytes", [1 << 19, 60])
def test_removes_exactly_the_words_in_previously_seen_windows(
    spark, configure, shard_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng, seen, expected = random.Random(1), set(), {}
    words_by_doc = {
        doc_id: rng.choices(["a", "A", "bé", "c"], k=rng.randint(0, 70))
        for doc_id in range(60)
    }
    for doc_id, words in words_by_doc.items():
        removed_indices = set()
        for i in range(len(words) - 7):
            if (window := " ".join(words[i : i + 8]).lower()) in seen:
                removed_indices.update(range(i, i + 8))
            seen.add(window)
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
    texts = {doc_id: "\n".join(words) for doc_id, words in words_by_doc.items()}
    actual = get_deduplicated_texts(
        spark, texts, ParagraphDedupRules(min_words=8, shard_bytes=shard_bytes)
    )
    assert {doc_id: text.split() for doc_id, text in actual.items()} == expected


def test_removes_embedded_duplicate_passages_of_at_least_fifty_words(spark):
    passage = random_sentence(1, 50)
    short_passage = random_sentence(2, 49)
    long_text = random_sentence(3, 80_000)
    texts = {
        1: f"{random_sentence(4, 99)} {passage} one {short_passage}",
        2: f"{long_text} {passage.upper().replace('É', 'é')} two",
    }
    texts |= {
        3: f"{random_sentence(5, 99)} {short_passage} three",
        4: None,
        5: "",
        6: "short",
        7: "short",
    }
    assert get_deduplicated_texts(spark, texts) == texts | {2: f"{long_text}  two"}


def test_removes_near_duplicate_runs_of_short_paragraphs_but_keeps_isolated_lines(
    spark,
):
    first = random_sentence(1, 40)
    heading = random_sentence(2, 3)
    last = random_sentence(3, 30)
    unrelated = random_sentence(4, 20)
    opening = random_sentence(5, 24)
    ending = random_sentence(6, 25)
    texts = {
        1: f"{first}\n{heading}\n{last}\n{random_sentence(7, 9)}\n{opening}\n{ending}",
        2: f"top\n{first} too\n\n{heading}\nalso {last}\nbottom",
        3: f"{first}\n{unrelated}\n{last}",
        4: f"{opening}\n{ending}",
        5: f"{opening} too\n{ending}",
    }
    assert get_deduplicated_texts(spark, texts) == texts | {2: "top\nbottom", 5: ""}


def test_removes_short_near_duplicates_adjacent_to_long_duplicate_paragraph(spark):
    before = random_sentence(1, 20)
    long_paragraph = random_sentence(2, 70)
    after = random_sentence(3, 20)
    texts = {
        1: f"{before}\n{long_paragraph}\n{after}",
        2: f"{before} too\n{long_paragraph}\nalso {after}\nown",
    }
    assert get_deduplicated_texts(
        spark, texts, ParagraphDedupRules(passages=False)
    ) == texts | {2: "own"}


def test_cut_repeated_text_preserves_schema_updates_length_and_drops_emptied_documents(
    spark,
):
    passage = random_sentence(1, 60)
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, f" {passage}\n\n"),
        (3, f"{passage}\nrest"),
        (4, None),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows)).selectExpr(
        "*", "-1L AS n_chars"
    )
    deduplicated_df = cut_repeated_text(docs, length_column="n_chars")
    assert deduplicated_df.dtypes == docs.dtypes
    actual = [
        (row.doc_id, row.text, row.n_chars)
        for row in deduplicated_df.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, passage, -1),
        (1, passage, -1),
        (3, "rest", 4),
        (4, None, -1),
    ]
    assert cut_repeated_text(create_documents_df(spark, [])).count() == 0
