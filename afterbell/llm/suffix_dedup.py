"""Exact substring deduplication: remove every byte string of a minimum length that repeats in a corpus.

Suffixes that could share a long enough prefix are shuffled to the same shard (see ``repeats``) and sorted. A search
on the Burrows-Wheeler transform, capped at the minimum length (see ``bwt``), then finds the suffix array intervals
with a common prefix of that length. The same search over words instead of bytes finds repeated passages regardless
of their size in bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import expand_ranges, flatten_bytes
from afterbell.llm.bwt import build_lcp_array, build_suffix_array
from afterbell.llm.documents import TextLookup, select_id_and_text, deduplicate_by_id
from afterbell.llm.repeats import (
    ByteRanges,
    WordWindows,
    find_anchored_runs,
    find_repeated_spans,
)
from afterbell.llm.spans import merge_spans, spans_or_empty, remove_spans
from afterbell.operators.joins import null_safe_join


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 1 << 19,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove repeated UTF-8 byte strings, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` per document.

    A byte is removed if it is part of a substring of length ``min_bytes`` that also occurs elsewhere, in the same
    document or another. All occurrences are removed, and they may overlap. Substrings are matched against the whole
    input and never cross document boundaries. ``spans`` holds the merged removed ranges and ``kept`` the remaining
    bytes, which may begin or end mid-character. Each task sorts about ``shard_bytes`` at a time.

    If ``passage_words`` is set, an extra ``passages`` column holds the byte spans where that many consecutive words
    repeat an earlier occurrence, in the same document or one with a smaller id. Words are split on ASCII whitespace,
    with A to Z lowercased. This requires a second search and does not affect what is removed.

    Null text is treated as empty. Rows with a null id are excluded from matching and keep their full text. Rows with
    the same id are deduplicated, keeping the maximum text. Empty input gives empty output. Other columns are ignored.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    if passage_words is not None and passage_words < 1:
        raise ValueError("passage_words must be positive")
    texts = deduplicate_by_id(select_id_and_text(docs))
    lookup = TextLookup(texts)
    repeats = find_repeated_spans(
        lookup, _ByteWindows(min_bytes), spare_first=False, shard_bytes=shard_bytes
    )
    spans_by_doc = merge_spans(repeats)
    extra_columns = []
    if passage_words is not None:
        scheme = WordWindows(passage_words, _suffix_interval_ids)
        passages = merge_spans(
            find_repeated_spans(
                lookup, scheme, spare_first=True, shard_bytes=shard_bytes
            )
        )
        spans_by_doc = spans_by_doc.join(
            passages.withColumnRenamed("spans", "passages"), "doc_id", "full"
        )
        extra_columns = [spans_or_empty(F.col("passages")).alias("passages")]
    spans = spans_or_empty(F.col("spans"))
    return null_safe_join(texts, spans_by_doc, ["doc_id"], "left").select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        remove_spans(F.col("text"), spans).alias("kept"),
        *extra_columns,
    )


@dataclass(frozen=True)
class _ByteWindows:
    length: int

    def runs(self, texts: pa.Array, full_window: bool) -> tuple[ByteRanges, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        # Use about a third of the window: shorter anchors produce fewer runs but more false-positive candidates.
        anchor_size = (
            self.length if full_window else 1 << (self.length // 6).bit_length()
        )
        runs, recurs = find_anchored_runs(data, offsets, self.length, anchor_size)
        return (
            runs._replace(
                starts=runs.starts - offsets[runs.rows],
                stops=runs.stops - offsets[runs.rows],
            ),
            recurs,
        )

    def kinds(self, texts: pa.Array) -> ByteRanges:
        encoded = texts.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        interval_ids = _suffix_interval_ids(data, self.length)

        dict_indices = encoded.indices.to_numpy()
        window_counts = np.diff(offsets)[dict_indices] - self.length + 1
        rows, starts = expand_ranges(np.zeros_like(window_counts), window_counts)
        return ByteRanges(
            rows,
            starts,
            starts + self.length,
            interval_ids[offsets[dict_indices][rows] + starts],
        )


def _suffix_interval_ids(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return, for each position, the id of the suffix array interval that shares its next ``length`` symbols."""
    text = symbols.astype(np.min_scalar_type(symbols.max()), copy=False)
    suffix_array = build_suffix_array(text, length)
    interval_ids = np.empty(len(text), np.int64)
    interval_ids[suffix_array] = np.cumsum(
        build_lcp_array(text[suffix_array - 1], length) < length
    )
    return interval_ids
