"""SimHash fingerprints of sliding windows, and an index that finds all fingerprints within a Hamming radius."""

from functools import cached_property

import numpy as np

from afterbell.llm.batches import expand_ranges, counts_to_offsets, split_by_weight

# Bit counts must fit in one byte, since eight counters are packed into each 64-bit word.
MAX_WINDOW = 255
_BYTE_LSB_MASK = 0x0101010101010101
_BLOCKS, _BLOCK_VALUES = 4, 1 << 16
_CANDIDATE_BATCH_SIZE = 1 << 20


class SlidingSimHash:
    """Per-bit prefix sums over 64-bit feature hashes, used to compute any window's SimHash in constant time."""

    def __init__(self, features: np.ndarray) -> None:
        self._counts = np.zeros((8, len(features) + 1), np.uint64)
        for bit, counts in enumerate(self._counts):
            np.cumsum(
                features >> np.uint64(bit) & np.uint64(_BYTE_LSB_MASK), out=counts[1:]
            )

    def windows(self, width: int) -> np.ndarray:
        """Return the SimHash (strict bitwise majority) of every window of ``width`` consecutive features."""
        # After adding the bias, a byte's high bit is set if and only if its count exceeds half the width.
        bias = np.uint64((127 - width // 2) * _BYTE_LSB_MASK)
        msb_mask = np.uint64(_BYTE_LSB_MASK << 7)
        fingerprints = np.zeros(max(self._counts.shape[1] - width, 0), np.uint64)
        for bit, counts in enumerate(self._counts):
            fingerprints |= (
                (counts[width:] - counts[:-width] + bias) & msb_mask
            ) >> np.uint64(7 - bit)
        return fingerprints


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) on four 16-bit blocks.

    Fingerprints within ``radius`` differ by at most ``radius // 4`` bits in some block. Each fingerprint is indexed
    under every value within that distance of each of its blocks, so four lookups find all matches within the radius.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius

    @cached_property
    def _tables(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Lookup tables, built lazily on the first search so that only the fingerprints are serialized to tasks."""
        flip_masks = np.flatnonzero(
            np.bitwise_count(np.arange(_BLOCK_VALUES)) <= self._radius // _BLOCKS
        )
        tables = []
        for values in _blocks(self._fingerprints):
            keys = (values[:, None] ^ flip_masks.astype(np.uint16)).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // len(flip_masks)
            tables.append(
                (
                    bucket_sizes > 0,
                    counts_to_offsets(bucket_sizes).astype(np.int32),
                    entries.astype(np.int32),
                )
            )
        return tables

    def search(self, queries: np.ndarray) -> np.ndarray:
        """Return (query index, fingerprint index) pairs within the radius. A pair may appear once per block."""
        matches = [np.empty((0, 2), np.int64)]
        for values, (occupied, bounds, entries) in zip(_blocks(queries), self._tables):
            hit_indices = np.flatnonzero(occupied.take(values))
            keys = values[hit_indices].astype(np.int64)
            bucket_starts = bounds[keys]
            bucket_sizes = bounds[keys + 1] - bounds[keys]
            for start, stop in split_by_weight(bucket_sizes, _CANDIDATE_BATCH_SIZE):
                rows, positions = expand_ranges(
                    bucket_starts[start:stop], bucket_sizes[start:stop]
                )
                query_ids = hit_indices[start + rows]
                candidate_ids = entries[positions]
                in_radius = (
                    np.bitwise_count(
                        queries[query_ids] ^ self._fingerprints[candidate_ids]
                    )
                    <= self._radius
                )
                matches.append(
                    np.column_stack([query_ids[in_radius], candidate_ids[in_radius]])
                )
        return np.concatenate(matches)


def _blocks(fingerprints: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(fingerprints).view(np.uint16).reshape(-1, _BLOCKS).T
