"""Deduplicate paragraphs and passages across a corpus, keeping the first occurrence.

Paragraphs are MinHashed into LSH bands tuned for high recall. Colliding pairs are verified by exact Jaccard
similarity and grouped into connected components (see ``linking``). A run of one or more adjacent paragraphs that
meets the minimum word count is a duplicate if the same sequence of components occurs earlier.

Paragraph similarity misses passages that are embedded in different paragraphs or wrapped differently. These are
found by exact word matching: each window of words uses a single MinHash sample as its band (see ``repeats``).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import (
    expand_ranges,
    list_array,
    counts_to_offsets,
    rebatch_by_text_size,
    split_by_weight,
)
from afterbell.llm.documents import (
    TextLookup,
    select_id_and_text,
    materialize,
    deduplicate_by_id,
    materialize_by_key,
)
from afterbell.llm.linking import cluster_by_similarity
from afterbell.llm.repeats import WordWindows, find_repeated_spans
from afterbell.llm.sketches import SKETCH_SCHEMA, Sketcher
from afterbell.llm.spans import (
    with_span_text,
    merge_spans,
    spans_or_empty,
    remove_spans,
)
from afterbell.llm.words import Words, window_numbers
from afterbell.operators.joins import null_safe_join

# Paragraphs far outnumber documents, so they get fewer and shorter bands: 18 of 4 rows.
PARAGRAPH_SKETCHER = Sketcher(
    miss_rate=1e-4, samples=256, sketch_bits=512, max_band_rows=4
)
_PARAGRAPH_BATCH_SIZE = 4096
_SPAN_SCHEMA = "doc_id long, start long, stop long"


@dataclass(frozen=True)
class ParagraphDedupRules:
    """Duplicate matching criteria and per-task size limits.

    A paragraph is any non-blank line, a run is adjacent paragraphs totalling at least ``min_words`` words, and a
    passage is any ``min_words`` consecutive words. A line shorter than a shingle, such as a heading or a footer,
    can start or end a run only if it is needed to reach ``min_words``.
    Text is split into words on ASCII whitespace, with A to Z lowercased.
    """

    min_words: int = 50
    sketcher: Sketcher = PARAGRAPH_SKETCHER
    passages: bool = True
    tile_places: int = 1024
    shard_bytes: int = 1 << 19

    def __post_init__(self) -> None:
        if self.min_words < 1:
            raise ValueError("min_words must be positive")


def remove_repeated_text(
    docs: DataFrame, rules: ParagraphDedupRules = ParagraphDedupRules()
) -> DataFrame:
    """Return ``doc_id``, the removed byte ``spans`` and the remaining ``text`` for each document of any length.

    A run of paragraphs is removed, with its line breaks, if similar paragraphs occur earlier in the same order, so an
    isolated short line is kept. A passage is removed if the same words occur earlier. Occurrences are ordered by
    document id, then by position in the document. All matching is done against the original input.

    Null and empty texts are unchanged. Rows with a null id are not compared or modified. Rows that share an id are
    deduplicated, keeping the greatest text. Empty input gives empty output. Other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", F.col("text").cast("string")))
    spans = spans_or_empty(F.col("spans"))
    cleaned = F.when(
        F.col("text").isNotNull(), remove_spans(F.col("text"), spans).cast("string")
    )
    joined = null_safe_join(
        docs, _find_spans_to_remove(docs, rules), ["doc_id"], "left"
    )
    return joined.select("doc_id", spans.alias("spans"), cleaned.alias("text"))


def cut_repeated_text(
    docs: DataFrame,
    rules: ParagraphDedupRules = ParagraphDedupRules(),
    length_column: str | None = None,
) -> DataFrame:
    """Deduplicate text like ``remove_repeated_text``, preserving all columns and dropping documents that become blank.

    If ``docs`` has ``length_column``, it is updated to the new character count for each modified text.
    """
    docs = deduplicate_by_id(docs)
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    joined = null_safe_join(
        rows, _find_spans_to_remove(docs, rules), ["doc_id"], "left"
    )
    row = F.col("row")
    spans = F.col("spans")
    cleaned = F.col("cut")
    edited = joined.withColumn(
        "cut",
        F.when(spans.isNotNull(), remove_spans(row["text"], spans).cast("string")),
    )
    updates = {"text": cleaned, length_column: F.length(cleaned)}
    columns = [
        F.coalesce(updates[name], row[name]) if name in updates else row[name]
        for name in docs.columns
    ]
    return (
        edited.filter(cleaned.isNull() | cleaned.rlike(r"[^\x20\x09-\x0D]"))
        .select(*columns)
        .toDF(*docs.columns)
    )


def _find_spans_to_remove(docs: DataFrame, rules: ParagraphDedupRules) -> DataFrame:
    texts = TextLookup(select_id_and_text(docs))
    if not rules.passages:
        return merge_spans(_find_similar_paragraphs(texts, rules))
    # Find passages first: their large shuffle files are freed on completion, whereas paragraph sketches stay on disk.
    windows = WordWindows(rules.min_words, window_numbers)
    passages = find_repeated_spans(
        texts, windows, spare_first=True, shard_bytes=rules.shard_bytes
    )
    return merge_spans(_find_similar_paragraphs(texts, rules).unionByName(passages))


def _find_similar_paragraphs(
    texts: TextLookup, rules: ParagraphDedupRules
) -> DataFrame:
    """Return the spans of paragraph runs whose sequence of components occurs earlier in the corpus."""

    def sketch_paragraphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.between_spaces(batch["text"])
            line_offsets = np.union1d(
                words.origins, np.flatnonzero(words.data == ord("\n")) + 1
            )
            bounds = np.searchsorted(words.starts, line_offsets)
            hashes = words.hashes()
            nonblank_lines = np.flatnonzero(np.diff(bounds))
            for batch_start in range(0, len(nonblank_lines), _PARAGRAPH_BATCH_SIZE):
                lines = nonblank_lines[
                    batch_start : batch_start + _PARAGRAPH_BATCH_SIZE
                ]
                doc_indices = (
                    np.searchsorted(words.origins, line_offsets[lines], "right") - 1
                )
                sizes = bounds[lines + 1] - bounds[lines]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"].take(doc_indices),
                        "start": line_offsets[lines] - words.origins[doc_indices],
                        "stop": line_offsets[lines + 1] - words.origins[doc_indices],
                        "first_word": bounds[lines] - words.bounds[doc_indices],
                        "words": sizes,
                        **rules.sketcher.sketch(
                            hashes[expand_ranges(bounds[lines], sizes)[1]],
                            counts_to_offsets(sizes),
                        ),
                    }
                )

    def with_text(assignments: DataFrame) -> DataFrame:
        spans = items.select("node", "doc_id", "start", "stop").join(
            assignments, "node"
        )
        return with_span_text(spans, texts).select(
            *assignments.columns, F.col("text").cast("string")
        )

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_weight(
                batch["paragraphs"].value_lengths().to_numpy(), _PARAGRAPH_BATCH_SIZE
            ):
                yield _find_paragraph_runs(batch[start:stop], rules)

    sketched = texts.identified.mapInArrow(
        sketch_paragraphs,
        f"{_SPAN_SCHEMA}, first_word long, words long, {SKETCH_SCHEMA}",
    )
    items = materialize_by_key(
        sketched.withColumn("node", F.monotonically_increasing_id()), "node"
    )
    clustered = materialize(
        cluster_by_similarity(items, with_text, rules.sketcher, rules.tile_places)
    )
    component_stats = clustered.groupBy("component").agg(
        F.min("words").alias("fewest"),
        F.max("words").alias("most"),
        F.count("*").alias("size"),
    )
    paragraph = F.struct(
        "start", "stop", "first_word", "words", "fewest", "most", "component"
    )
    matches_by_doc = null_safe_join(
        clustered, component_stats.filter("size > 1"), ["component"]
    ).groupBy("doc_id")
    ordered = matches_by_doc.agg(
        F.sort_array(F.collect_list(paragraph)).alias("paragraphs")
    )
    runs = materialize(
        ordered.mapInArrow(
            list_runs, f"{_SPAN_SCHEMA}, components array<long>, removable boolean"
        )
    )

    position = F.struct("doc_id", "start")
    first_seen = (
        runs.groupBy("components")
        .agg(F.min(position).alias("first"), F.count("*").alias("size"))
        .filter("size > 1")
    )
    duplicates = null_safe_join(
        runs.filter("removable"), first_seen, ["components"]
    ).filter(position != F.col("first"))
    return materialize(duplicates.select("doc_id", "start", "stop"))


def _find_paragraph_runs(
    docs: pa.RecordBatch, rules: ParagraphDedupRules
) -> pa.RecordBatch:
    """Find the shortest runs of at least ``min_words`` words that start or end at each of the matched ``paragraphs``.

    Paragraphs in a component vary in length. A run is emitted if it could be the shortest for any of those lengths,
    so every occurrence of the same component sequence emits it, including those too short to be removed.
    """
    paragraphs = docs["paragraphs"].flatten()
    starts, stops, first_words, counts, min_counts, max_counts, components = map(
        np.asarray, paragraphs.flatten()
    )
    doc_indices = np.repeat(
        np.arange(docs.num_rows), docs["paragraphs"].value_lengths()
    )
    is_boundary = (np.diff(doc_indices) != 0) | (np.diff(first_words) != counts[:-1])
    segment_ids = counts_to_offsets(is_boundary)
    cum_min = counts_to_offsets(min_counts)
    cum_words = counts_to_offsets(counts)
    cum_max = counts_to_offsets(max_counts)
    min_words = rules.min_words

    nearest, farthest = (
        np.searchsorted(sums, sums[:-1] + min_words) for sums in (cum_max, cum_min)
    )
    farthest = np.minimum(farthest, np.searchsorted(segment_ids, segment_ids, "right"))
    forward = expand_ranges(nearest - 1, np.maximum(farthest - nearest + 1, 0))
    nearest, farthest = (
        np.searchsorted(sums, sums[1:] - min_words, "right") - 1
        for sums in (cum_max, cum_min)
    )
    farthest = np.maximum(farthest, np.searchsorted(segment_ids, segment_ids))
    backward = expand_ranges(farthest, np.maximum(nearest - farthest + 1, 0))
    first_indices, last_indices = np.unique(
        np.hstack([forward, backward[::-1]]), axis=1
    )

    excess_words = cum_words[last_indices + 1] - cum_words[first_indices] - min_words
    min_endpoint_words = np.minimum(counts[first_indices], counts[last_indices])
    has_extra_short_line = (min_endpoint_words < rules.sketcher.shingle_words) & (
        min_endpoint_words <= excess_words
    )
    sizes = last_indices - first_indices + 1
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices[first_indices]),
            "start": starts[first_indices],
            "stop": stops[last_indices],
            "components": list_array(
                components[expand_ranges(first_indices, sizes)[1]],
                counts_to_offsets(sizes),
            ),
            "removable": (excess_words >= 0) & ~has_extra_short_line,
        }
    )
