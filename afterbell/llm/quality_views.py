"""Feature extraction for the content and metadata views used by the quality classifiers."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from afterbell.llm.batches import flatten_bytes, list_array, rebatch_by_text_size
from afterbell.llm.documents import select_id_and_text
from afterbell.llm.words import Words, shingle_hashes, sorted_unique

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    bytes(range(0x80, 0x100)),
    string.punctuation.replace(".", "").replace(",", "").encode(),
    *(char.encode() for char in string.punctuation),
)
_WORD_LENGTH_EDGES = (2, 4, 7, 11, 16, 26)
_REPEAT_NGRAM_SIZES = (1, 2, 5)
NUM_CONTENT_FEATURES = (
    len(_BYTE_CLASSES) + len(_WORD_LENGTH_EDGES) + len(_REPEAT_NGRAM_SIZES) + 4
)
NUM_METADATA_FEATURES = 256


def build_content_view(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``content``: character class, word length and repetition ratios over the full text."""

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = (
                _extract_content_features(batch["text"]).astype(np.float32).ravel()
            )
            content = list_array(
                features, np.arange(batch.num_rows + 1) * NUM_CONTENT_FEATURES
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "content": content})

    return select_id_and_text(docs).mapInArrow(
        featurize, "doc_id long, content array<float>"
    )


def build_metadata_view(metadata: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``slots``: a hashed feature index for each other column. Numbers are bucketed by log2."""

    def hash_feature(field: StructField) -> Column:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, NumericType):
            value = F.floor(F.log2(value))
        return F.pmod(
            F.xxhash64(F.lit(field.name), value.cast("string")),
            F.lit(NUM_METADATA_FEATURES),
        )

    slots = F.array(
        *(hash_feature(field) for field in metadata.schema if field.name != "doc_id")
    ).cast("array<int>")
    return (
        metadata.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min(slots).alias("slots"))
    )


def extract_page_metadata(pages: DataFrame) -> DataFrame:
    """Extract URL, title and markup features from pages with ``doc_id``, ``url`` and ``html`` columns."""
    url, html = F.col("url"), F.col("html")
    host = F.lower(F.regexp_extract(url, r"^[^/]*//([^/:?#]*)", 1))
    title = F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title>", 1)

    def percent_of_title(pattern: str) -> Column:
        return F.try_divide(
            100.0 * F.regexp_count(title, F.lit(pattern)), F.length(title)
        )

    return pages.select(
        "doc_id",
        F.substring_index(host, ".", -2).alias("domain"),
        url.startswith("https:").alias("secure"),
        url.contains("?").alias("has_query"),
        F.regexp_count(url, F.lit("/")).alias("depth"),
        F.regexp_count(html, F.lit(r"<[aA]\s")).alias("links"),
        F.length(title).alias("title_length"),
        percent_of_title(r"\p{Lu}").alias("title_capitals"),
        percent_of_title(r"[^\p{L}\p{N}\s.,]").alias("title_symbols"),
    )


def _extract_content_features(texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    histograms = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    class_counts = np.column_stack(
        [histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )

    words = Words.between_spaces(texts)
    word_counts = np.diff(words.bounds)
    hashes = words.ids.astype(np.uint64) + 1
    num_bins = len(_WORD_LENGTH_EDGES) + 1
    rows = np.repeat(np.arange(len(texts)), word_counts)
    bin_indices = rows * num_bins + np.searchsorted(
        _WORD_LENGTH_EDGES, words.ends - words.starts, "right"
    )
    length_counts = np.bincount(bin_indices, minlength=len(texts) * num_bins).reshape(
        -1, num_bins
    )
    adjacent_repeats = np.bincount(
        rows[1:][(hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])],
        minlength=len(texts),
    )

    def count_repeats(ngram_size: int) -> list[int]:
        shingles, bounds = shingle_hashes(hashes, words.bounds, ngram_size)
        return [
            len(ngrams) - len(sorted_unique(ngrams))
            for ngrams in np.split(shingles, bounds[1:-1])
        ]

    per_byte = class_counts / np.maximum(np.diff(offsets), 1)[:, None]
    per_word = (
        np.column_stack(
            [length_counts, adjacent_repeats, *map(count_repeats, _REPEAT_NGRAM_SIZES)]
        )
        / np.maximum(word_counts, 1)[:, None]
    )
    return np.column_stack(
        [
            np.sqrt(per_byte),
            np.sqrt(per_word),
            np.log1p(word_counts) / 10,
            (1 + word_counts) ** -0.5,
        ]
    )
