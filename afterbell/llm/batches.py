"""Utilities for rebatching Arrow record batches within a task and viewing their columns as NumPy arrays."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size so that the derived arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20


def split_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges totalling at most ``max_weight``. A heavier element gets its own range."""
    prefix_sums, start = counts_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + max_weight, "right"))
            - 1,
        )
        yield start, stop
        start = stop


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield non-empty batches with at most ``max_bytes`` of ``text``. An oversized text gets its own batch."""
    for batch in batches:
        for start, stop in split_by_weight(byte_lengths(batch["text"]), max_bytes):
            yield batch.slice(start, stop - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` so that no key spans multiple batches.

    Each batch holds at most ``max_bytes`` of the ``payload`` column, or a single oversized group.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last_group_start = int(group_bounds(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield from _split_at_group_bounds(
                [*pending, batch.slice(0, last_group_start)], key, payload, max_bytes
            )
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield from _split_at_group_bounds(pending, key, payload, max_bytes)


def _split_at_group_bounds(
    batches: list[pa.RecordBatch], key: str, payload: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    combined = pa.concat_batches(batches)
    bounds = group_bounds(combined[key].to_numpy())
    for start, stop in split_by_weight(
        np.diff(counts_to_offsets(byte_lengths(combined[payload]))[bounds]), max_bytes
    ):
        yield combined.slice(bounds[start], bounds[stop] - bounds[start])


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or binary value, or 0 for nulls."""
    return pc.binary_length(values).fill_null(0).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``values`` at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array by splitting ``values`` at the given element offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def group_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the boundaries of the runs of equal keys in a non-empty array."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - counts_to_offsets(counts)[:-1])[range_ids],
    )
