import re

import pytest

from afterbell.llm.documents import TextLookup
from afterbell.llm.paragraph_dedup import remove_repeated_text
from afterbell.operators import joins
from tests.llm.support import (
    collect_by_doc_id,
    create_documents_df,
    replace_random_words,
    get_physical_plan,
    random_words,
    random_sentence,
)


@pytest.fixture
def nothing_fits_a_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize(
    "limit", [joins.MAX_BROADCAST_BYTES, 0], ids=["few ids", "many ids"]
)
def test_lookup_joins_text_on_doc_id(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    lookup = TextLookup(
        create_documents_df(spark, {1: "one", 2: "", 3: "three", None: "no id"})
    )
    requests_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (9, "d"), (None, "e")], "doc_id long, tag string"
    )
    assert dict(lookup.with_text(requests_df).select("tag", "text").collect()) == {
        "a": "one",
        "b": "one",
        "c": "",
    }


def test_large_lookups_shuffle_and_sort_only_the_request_side(
    spark, nothing_fits_a_broadcast
):
    lookup = TextLookup(
        create_documents_df(
            spark, {doc_id: random_sentence(doc_id, 5) for doc_id in range(50)}
        )
    )
    for num_ids in (10, 30):
        joined_df = lookup.with_text(spark.range(num_ids).toDF("doc_id"))
        assert re.findall(r"\b(\w*Exchange|Sort) ", get_physical_plan(joined_df)) == [
            "Sort",
            "Exchange",
        ]
        assert dict(joined_df.collect()) == {
            doc_id: random_sentence(doc_id, 5) for doc_id in range(num_ids)
        }
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_removes_repeated_text_without_broadcast_lookup(
    spark, nothing_fits_a_broadcast
):
    paragraph = random_words(1, 200)
    passage = random_sentence(2, 60)
    texts = {
        1: f"{' '.join(paragraph)}\nbefore {passage} after",
        2: f"{' '.join(replace_random_words(paragraph, 1, 1))}\nown line",
        3: f"{random_sentence(3, 70)} {passage}",
    }
    deduplicated_texts = {
        doc_id: row.text
        for doc_id, row in collect_by_doc_id(
            remove_repeated_text(create_documents_df(spark, texts))
        ).items()
    }
    assert deduplicated_texts == {
        1: texts[1],
        2: "own line",
        3: f"{random_sentence(3, 70)} ",
    }
