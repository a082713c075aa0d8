"""Compare how well two zstandard dictionaries compress each window of a text.

Text is first encoded as eight-byte terms. Each word yields its four- to seven-byte prefixes (stems) that are shorter
than the word, followed by the word itself. A dictionary match is then always a whole word or stem rather than a
coincidental substring, and a short word saves as much as a long one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from afterbell.llm.batches import binary_array, expand_ranges, counts_to_offsets
from afterbell.llm.words import Words, mix64

_STEM_BYTES = (4, 5, 6, 7)
# Hash chain search finds every dictionary entry, whereas the fast strategies lose entries to hash collisions.
_ZSTD_SETTINGS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 17,
    "search_log": 4,
    "min_match": 6,
}


@dataclass(frozen=True)
class Terms:
    """Encoded terms for a batch of texts. Text ``i`` starts at word ``text_bounds[i]``, and word ``j`` starts at code
    ``word_bounds[j]``."""

    codes: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        """Encode texts as terms, ignoring case and punctuation."""
        words = Words.without_punctuation(texts)
        padded = np.append(words.data, np.zeros(8, np.uint8))
        prefixes = np.ndarray(len(words.data) + 1, "<u8", padded, strides=(1,))[
            words.starts
        ]
        stems = [
            mix64(prefixes & np.uint64((1 << 8 * size) - 1)) for size in _STEM_BYTES
        ]
        mask = (words.ends - words.starts)[:, None] > (*_STEM_BYTES, 0)
        return cls(
            np.column_stack([*stems, words.hashes()])[mask],
            counts_to_offsets(mask.sum(axis=1)),
            words.bounds,
        )

    def by_text(self) -> list[np.ndarray]:
        """Return one array of term codes per text."""
        return np.split(self.codes, self.word_bounds[self.text_bounds[1:-1]])


class CompressorPair:
    """Two compressors that differ only in their dictionary."""

    def __init__(
        self, target_dict: bytes, baseline_dict: bytes, window_words: int
    ) -> None:
        self._favoured = _build_compressor(target_dict)
        self._other = _build_compressor(baseline_dict)
        self._window_words = window_words

    def gains(self, texts: pa.Array) -> list[np.ndarray]:
        """Return an array per text with one row per window: word count and bytes saved by the target dictionary."""
        terms = Terms.of(texts)
        window_counts = -(-np.diff(terms.text_bounds) // self._window_words)
        text_ids, window_ids = expand_ranges(
            np.zeros_like(window_counts), window_counts
        )
        window_bounds = np.append(
            terms.text_bounds[text_ids] + window_ids * self._window_words,
            terms.text_bounds[-1],
        )
        windows = binary_array(terms.codes, terms.word_bounds[window_bounds]).to_numpy(
            zero_copy_only=False
        )
        bytes_saved = [
            len(self._other.compress(window)) - len(self._favoured.compress(window))
            for window in windows
        ]
        return np.split(
            np.column_stack([np.diff(window_bounds), bytes_saved]),
            counts_to_offsets(window_counts)[1:-1],
        )


def _build_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(**_ZSTD_SETTINGS)
    # Pad the content because zstandard finds no matches in the first and last few bytes of a dictionary.
    dictionary = zstandard.ZstdCompressionDict(
        bytes(8) + dict_content + bytes(16), zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
