"""Split batches of texts into words and word shingles, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from afterbell.llm.batches import (
    binary_array,
    expand_ranges,
    flatten_bytes,
    counts_to_offsets,
)

# An odd multiplier (2^64 divided by the golden ratio), and the two multipliers of the SplitMix64 finalizer.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values = (values ^ (values >> 27)) * np.uint64(_MIX_MULTIPLIERS[1])
    return values ^ (values >> 31)


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` uint64 values by repeatedly doubling the span."""
    if len(values) < width:
        return values[:0]
    hashes, span = values, 1
    for bit in f"{width:b}"[1:]:
        hashes = (
            hashes[:-span] * np.uint64(pow(_HASH_BASE, span, 1 << 64)) + hashes[span:]
        )
        span = 2 * span
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(_HASH_BASE) + values[span:]
            span = span + 1
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, concatenated in order.

    Text ``i`` spans words ``bounds[i]`` to ``bounds[i + 1]``. ``ids`` are indices into ``vocabulary``. ``starts``
    and ``ends`` are offsets into ``data``, the lowercased bytes, in which text ``i`` starts at ``origins[i]``.
    """

    data: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Split on ASCII whitespace and lowercase ASCII letters. Byte offsets match the input."""
        data, text_offsets = flatten_bytes(pc.ascii_lower(texts))
        return cls._of(
            data, text_offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        )

    @classmethod
    def without_punctuation(cls, texts: pa.Array) -> "Words":
        """Split into alphanumeric runs with Unicode lowercasing. Most non-ASCII symbols are treated as letters."""
        data, text_offsets = flatten_bytes(pc.utf8_lower(texts))
        is_word_byte = (
            (data >= 0x80)
            | ((data >= ord("a")) & (data <= ord("z")))
            | ((data >= ord("0")) & (data <= ord("9")))
        )
        # In UTF-8, Latin-1 symbols are C2 xx, typographic spaces and punctuation E2 80 xx, CJK punctuation E3 80 xx.
        symbol_starts = np.flatnonzero(data == 0xC2)
        punct_starts = np.flatnonzero((data == 0xE2) | (data == 0xE3))
        punct_starts = punct_starts[data[punct_starts + 1] == 0x80]
        is_word_byte[
            np.concatenate(
                [
                    symbol_starts,
                    symbol_starts + 1,
                    punct_starts,
                    punct_starts + 1,
                    punct_starts + 2,
                ]
            )
        ] = False
        return cls._of(data, text_offsets, is_word_byte)

    @classmethod
    def _of(
        cls, data: np.ndarray, text_offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> "Words":
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        encoded = binary_array(
            data[is_word_byte], counts_to_offsets(ends - starts)
        ).dictionary_encode()
        bounds = np.searchsorted(starts, text_offsets)
        return cls(
            data,
            text_offsets,
            bounds,
            starts,
            ends,
            encoded.indices.to_numpy(),
            encoded.dictionary,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        unique_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
        )[self.ids]


def shingle_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-sequence offsets. Sequences under ``width`` words have one shingle, or none if empty."""
    padded, shingle_starts, shingle_offsets = _pad_sequences(hashes, offsets, width)
    return window_hashes(padded, width)[shingle_starts], shingle_offsets


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted ids that are collision-free within this batch."""
    padded, shingle_starts, offsets = _pad_sequences(words.ids + 1, words.bounds, width)
    return [
        sorted_unique(ids)
        for ids in np.split(
            window_numbers(padded, width)[shingle_starts], offsets[1:-1]
        )
    ]


def window_numbers(values: np.ndarray, width: int) -> np.ndarray:
    """Assign a compact id to each sliding window of ``width`` 32-bit values. Unlike hashes, ids never collide."""
    window_ids, span = values.astype(np.int64), 1
    while step := min(span, width - span):
        pairs = pa.array(window_ids[:-step] << 32 | window_ids[step:])
        window_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        span = span + step
    return window_ids


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Several times faster than ``np.unique`` on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _pad_sequences(
    values: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Append ``width - 1`` zeros to each sequence. Return the padded values, shingle starts and shingle offsets."""
    lengths = np.diff(offsets)
    padded_offsets = counts_to_offsets(lengths + width - 1)
    padded = np.zeros(padded_offsets[-1], values.dtype)
    padded[expand_ranges(padded_offsets[:-1], lengths)[1]] = values
    shingle_counts = np.maximum(lengths - width + 1, lengths > 0)
    return (
        padded,
        expand_ranges(padded_offsets[:-1], shingle_counts)[1],
        counts_to_offsets(shingle_counts),
    )
