"""MinHash LSH band keys and odd sketches of shingle sets.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples that two sets share
cancel in the XOR of their sketches, leaving only those that differ. This gives precise estimates at high similarity,
where deduplication needs them, in a fraction of the space of the full signature.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from afterbell.llm.batches import binary_array, list_array
from afterbell.llm.words import mix64, shingle_hashes, sorted_unique

SKETCH_SCHEMA = "digest binary, n_shingles long, buckets array<long>, sketch binary"
# A pair is rejected only if its estimated similarity is this many standard deviations below the threshold.
_TOLERANCE = 5.5


@dataclass(frozen=True)
class Sketcher:
    """Builds sketches for comparing texts by the Jaccard similarity of their shingles of ``shingle_words`` words.

    The number of bands is derived from ``miss_rate``, the probability that a pair exactly at ``threshold`` shares none.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    samples: int = 512
    sketch_bits: int = 1024
    max_band_rows: int = 6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.sketch_bits % 64
        ):
            raise ValueError(
                "shingles need a word, the threshold must be in (0, 1] and sketch_bits a multiple of 64"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows per band that meets ``miss_rate`` within the sample budget."""
        for rows in range(self.max_band_rows, 0, -1):
            for bands in range(1, self.samples // rows + 1):
                if (1 - self.threshold**rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError("this threshold and miss rate need more samples")

    def estimate(self, hamming_distance: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between two sketches."""
        parity_bias = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return np.maximum(
            1 + self.sketch_bits / (4 * self.samples) * np.log(parity_bias), 0
        )

    def lowest_estimate(self) -> float:
        """Return the estimated similarity below which a candidate pair is rejected."""
        flips = 2 * self.samples * (1 - self.threshold)
        decay = math.exp(-4 * flips / self.sketch_bits)
        parity_variance = (self.sketch_bits / 4 * (1 / decay - 1) - flips) / (
            2 * self.samples
        ) ** 2
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        return self.threshold - _TOLERANCE * math.sqrt(
            parity_variance + sampling_variance
        )

    def sketch(
        self, word_hashes: np.ndarray, word_bounds: np.ndarray
    ) -> dict[str, pa.Array]:
        """Compute the ``SKETCH_SCHEMA`` columns for word sequences. Identical shingle sets have the same digest."""
        shingles, bounds = shingle_hashes(word_hashes, word_bounds, self.shingle_words)
        shingle_sets = [
            sorted_unique(shingles[start:stop])
            for start, stop in zip(bounds, bounds[1:])
        ]
        signatures, (bands, rows), indices = (
            self._samples(shingles, bounds),
            self.banding(),
            np.arange(len(bounds)),
        )

        buckets = (
            signatures[:, : bands * rows].reshape(-1, rows).sum(axis=1).view(np.int64)
        )
        bits = (signatures % np.uint64(self.sketch_bits)).astype(np.int64) + indices[
            :-1, None
        ] * self.sketch_bits
        parities = np.packbits(
            np.bincount(bits.ravel(), minlength=len(shingle_sets) * self.sketch_bits)
            % 2
            == 1
        )
        return {
            "digest": pa.array(
                [xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets],
                pa.binary(),
            ),
            "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
            "buckets": list_array(buckets, indices * bands),
            "sketch": binary_array(parities, indices * self.sketch_bits // 8),
        }

    def _samples(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute each set's MinHash signature, hashing each minimum together with its permutation id."""
        permutation_ids = np.arange(1, self.samples + 1, dtype=np.uint64)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(bounds))
        minima = np.zeros((self.samples, len(bounds) - 1), np.uint64)
        permuted = np.empty_like(values)
        for row, multiplier in zip(
            minima, mix64(permutation_ids).astype(np.uint32) | 1
        ):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), bounds[non_empty]
            )
        return mix64(np.ascontiguousarray(minima.T) | permutation_ids << 32)
