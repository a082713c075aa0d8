import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from afterbell.llm.queries import default_tokenizer
from tests.llm.support import (
    replace_random_words,
    random_words,
    random_sentence,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def apply_stages(spark, docs, data_dir, output_dir):
    """Run the pipeline stages in order and return their output rows, keyed by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        output_df = spark.read.parquet(str(output_dir / name))
        assert name == "packing" or output_df.dtypes == docs.dtypes
        docs, results[name] = output_df, output_df.collect()
    return results


def test_each_stage_removes_expected_content_and_remaining_text_is_packed(
    spark, sample_dir, tmp_path
):
    sample_df, labels_df, benchmark_df = (
        spark.read.parquet(f"{sample_dir}/{table}.parquet")
        for table in ("documents", "labels", "benchmark")
    )
    # Low-quality documents can be labelled toxic even when no insults remain in the text, so use a high-quality one.
    toxic_df = sample_df.join(labels_df, "doc_id").filter(
        "toxic = 1 AND quality = 1 AND lang = 'en'"
    )
    (toxic_doc,) = toxic_df.orderBy("n_chars", "doc_id").tail(1)
    passage = random_sentence(1, 60)
    clean_texts = {
        1: random_sentence(2, 300),
        3: f"{random_sentence(3, 99)} {passage}",
        7: None,
        8: "",
        9: random_sentence(4, 9000),
    }
    clean_texts[None] = "no id"
    dirty_texts = {
        2: " ".join(replace_random_words(random_words(2, 300), 3, 1)),
        4: f"{passage} {random_sentence(5, 99)}",
        5: toxic_doc.text,
        6: f"{random_sentence(6, 99)} {benchmark_df.first().text}",
    }
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs = with_clashing_columns(
        spark.createDataFrame(rows + rows[:1], DOCUMENT_SCHEMA)
    )
    results = apply_stages(spark, docs, sample_dir, tmp_path)

    removed_ids = {
        name: {row[0] for row in rows} - {row.doc_id for row in output_rows}
        for name, output_rows in results.items()
    }
    assert list(removed_ids.values()) == [{5}, {5, 2}, {5, 2}, {5, 2, 6}, {5, 2, 6}]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    pieces = sorted(results["packing"], key=lambda row: row.piece)
    for doc_id, text in (clean_texts | {4: f" {random_sentence(5, 99)}"}).items():
        ids = np.frombuffer(
            b"".join(piece.ids for piece in pieces if piece.doc_id == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids[:-1]), ids[-1]) == (text or "", 2)


def test_all_stages_handle_empty_input(spark, small_dir, tmp_path):
    assert not any(
        apply_stages(
            spark, spark.createDataFrame([], DOCUMENT_SCHEMA), small_dir, tmp_path
        ).values()
    )


def test_pipeline_keeps_most_sample_documents(spark, small_dir):
    input_count = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    output_count = (
        corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().count()
    )
    assert output_count / input_count == pytest.approx(0.8, abs=0.15)
