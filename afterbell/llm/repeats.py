"""Find duplicate windows across a corpus by shuffling identical windows to the same task.

A window's anchor (its minimizer) is the smallest hash among its shorter substrings, so identical windows have the
same anchor and adjacent windows usually do too. Each run of windows with the same anchor becomes a row. A run with a
unique anchor cannot repeat, which prunes most text before any is fetched. The text of the remaining runs is sharded
by anchor, and windows are compared exactly within each shard.

A skewed anchor with more text than fits in one shard is salted across several. Each of those shards sends one copy
of every distinct window to a second pass, where the anchor is the hash of the whole window. Groups in that pass
contain only identical windows, so they can be split freely as long as the first member is replicated to every part.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import (
    expand_ranges,
    list_array,
    rebatch_by_text_size,
    rebatch_by_key,
)
from afterbell.llm.documents import TextLookup, materialize
from afterbell.llm.spans import with_span_text
from afterbell.llm.words import Words, window_hashes
from afterbell.operators.joins import null_safe_join

_HASH_BATCH_SIZE = 1 << 16
_MAX_RUN_WINDOWS = 1 << 12
_COMPARE_BATCH_SIZE = 1 << 19


class ByteRanges(NamedTuple):
    """Ordered byte ranges in a batch of texts, as parallel arrays of row index, start, stop and value."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    values: np.ndarray


class WindowScheme(Protocol):
    """Interface for splitting texts into windows and identifying duplicates."""

    def runs(self, texts: pa.Array, full_window: bool) -> tuple[ByteRanges, np.ndarray]:
        """Return ``find_anchored_runs`` results as byte offsets. With ``full_window``, anchors hash the whole window."""

    def kinds(self, texts: pa.Array) -> ByteRanges:
        """Return every window with a small integer id that two windows share if and only if they are identical."""


@dataclass(frozen=True)
class WordWindows:
    """Windows of ``length`` words. ``number(word_ids, length)`` returns the window id at each word position."""

    length: int
    number: Callable[[np.ndarray, int], np.ndarray]

    def runs(self, texts: pa.Array, full_window: bool) -> tuple[ByteRanges, np.ndarray]:
        words = Words.between_spaces(texts.cast(pa.string()))
        anchor_size = self.length if full_window else -(-self.length * 2 // 5)
        runs, recurs = find_anchored_runs(
            words.hashes(), words.bounds, self.length, anchor_size
        )
        return _to_byte_offsets(runs, words), recurs

    def kinds(self, texts: pa.Array) -> ByteRanges:
        encoded = texts.dictionary_encode()
        words = Words.between_spaces(encoded.dictionary.cast(pa.string()))
        dict_indices = encoded.indices.to_numpy()
        rows, starts = expand_ranges(
            words.bounds[dict_indices],
            np.diff(words.bounds)[dict_indices] - self.length + 1,
        )
        window_ids = self.number(words.ids, self.length)[starts]
        return _to_byte_offsets(
            ByteRanges(dict_indices[rows], starts, starts + self.length, window_ids),
            words,
        )._replace(rows=rows)


def find_repeated_spans(
    texts: TextLookup, scheme: WindowScheme, spare_first: bool, shard_bytes: int
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows occurring more than once in ``texts``.

    With ``spare_first``, the first occurrence (ordered by ``doc_id``, then offset) is excluded. Rows with a null id
    are skipped.
    """
    segments = texts.identified.selectExpr(
        "doc_id", "0L AS start", "binary(text) AS text"
    )
    results = []
    for full_window in (False, True):
        runs = materialize(_extract_runs(segments, scheme, full_window)).select(
            "doc_id", F.inline("runs")
        )
        sharded = with_span_text(
            materialize(_assign_shards(runs, shard_bytes, full_window)), texts
        )
        compared = materialize(_compare_within_shards(sharded, scheme, spare_first))
        results.append(compared.filter("repeated").drop("repeated"))
        unresolved = compared.filter("NOT repeated").drop("repeated")
        if not unresolved.count():
            break
        segments = with_span_text(unresolved, texts).drop("stop")
    return reduce(DataFrame.union, results)


def find_anchored_runs(
    symbols: np.ndarray, bounds: np.ndarray, window_size: int, anchor_size: int
) -> tuple[ByteRanges, np.ndarray]:
    """Find runs of windows that share an anchor in the sequences delimited by ``bounds``.

    Return the runs, as index ranges into ``symbols`` with their anchors as values, and a mask of the runs whose
    anchor recurs within the run. The mask is always set for a run that contains two identical windows.
    """
    edges = np.sort(np.concatenate([bounds, bounds[1:] - window_size + 1]))
    parts = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.uint64),
            np.empty(0, bool),
        )
    ]
    for offset in range(0, len(symbols) - window_size + 1, _HASH_BATCH_SIZE):
        hashes = window_hashes(
            symbols[offset : offset + _HASH_BATCH_SIZE + window_size - 1].astype(
                np.uint64
            ),
            anchor_size,
        )
        minima = _sliding_minima(hashes, window_size - anchor_size + 1)
        is_boundary = np.concatenate([[True], minima[1:] != minima[:-1], [True]])
        is_boundary[::_MAX_RUN_WINDOWS] = True
        is_boundary[
            edges[slice(*np.searchsorted(edges, [offset, offset + len(minima)]))]
            - offset
        ] = True
        run_bounds = np.flatnonzero(is_boundary)
        anchor_repeats = (hashes[: len(minima)] == minima) & ~is_boundary[1:]
        recurs = np.logical_or.reduceat(anchor_repeats, run_bounds[:-1])
        parts.append(
            (
                offset + run_bounds[:-1],
                offset + run_bounds[1:] + window_size - 1,
                minima[run_bounds[:-1]],
                recurs,
            )
        )
    starts, stops, anchors, recurs = map(np.concatenate, zip(*parts))
    rows = np.searchsorted(bounds, starts, "right") - 1
    in_bounds = stops <= bounds[rows + 1]
    return (
        ByteRanges(
            rows[in_bounds],
            starts[in_bounds],
            stops[in_bounds],
            anchors[in_bounds].view(np.int64),
        ),
        recurs[in_bounds],
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _to_byte_offsets(word_ranges: ByteRanges, words: Words) -> ByteRanges:
    offsets = words.origins[word_ranges.rows]
    starts = words.starts[word_ranges.starts]
    stops = words.ends[word_ranges.stops - 1]
    return word_ranges._replace(starts=starts - offsets, stops=stops - offsets)


def _extract_runs(
    segments: DataFrame, scheme: WindowScheme, full_window: bool
) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            runs, recurs = scheme.runs(batch["text"], full_window)
            offsets = batch["start"].to_numpy()[runs.rows]
            fields = [runs.values, offsets + runs.starts, offsets + runs.stops, recurs]
            run_structs = pa.StructArray.from_arrays(
                fields, ["anchor", "start", "stop", "recurs"]
            )
            bounds = np.searchsorted(runs.rows, np.arange(batch.num_rows + 1))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "runs": list_array(run_structs, bounds)}
            )

    run_schema = "struct<anchor: long, start: long, stop: long, recurs: boolean>"
    return segments.mapInArrow(find_runs, f"doc_id long, runs array<{run_schema}>")


def _assign_shards(runs: DataFrame, shard_bytes: int, full_window: bool) -> DataFrame:
    """Assign a ``shard`` to each run that may repeat, setting ``partial`` if duplicates may be in other shards."""
    anchor_stats = runs.groupBy("anchor").agg(
        F.expr("count(*) + count_if(recurs) > 1 AS shared"),
        F.ceil(F.sum(F.col("stop") - F.col("start")) / shard_bytes).alias("parts"),
        F.min(F.struct("doc_id", "start")).alias("first"),
    )
    candidates = null_safe_join(runs, anchor_stats.filter("shared"), ["anchor"])
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("parts"))
    if full_window:
        is_first = F.struct("doc_id", "start") == F.col("first")
        salt = F.explode(
            F.when(is_first, F.expr("sequence(0L, parts - 1)")).otherwise(F.array(salt))
        )
    is_partial = (F.col("parts") > 1) & F.lit(not full_window)
    shard = F.xxhash64("anchor", "part").alias("shard")
    return candidates.withColumn("part", salt).select(
        "doc_id", "start", "stop", shard, is_partial.alias("partial")
    )


def _compare_within_shards(
    sharded: DataFrame, scheme: WindowScheme, spare_first: bool
) -> DataFrame:
    """Return spans of confirmed duplicates, flagged ``repeated``, and spans that need a cross-shard comparison."""

    def compare_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "shard", "text", _COMPARE_BATCH_SIZE):
            run_keys = np.column_stack([batch["doc_id"], batch["start"]])
            runs = batch.take(np.unique(run_keys, axis=0, return_index=True)[1])
            windows = scheme.kinds(runs["text"])
            counts = np.bincount(windows.values)
            indices = np.arange(len(windows.values))
            first_indices = np.full(len(counts), len(indices))
            np.minimum.at(first_indices, windows.values, indices)
            is_first = first_indices[windows.values] == indices
            yield _windows_to_spans(
                runs,
                windows,
                ~is_first if spare_first else counts[windows.values] > 1,
                repeated=True,
            )
            yield _windows_to_spans(
                runs,
                windows,
                is_first & np.asarray(runs["partial"])[windows.rows],
                repeated=False,
            )

    partitioned = (
        sharded.drop("stop").repartition("shard").sortWithinPartitions("shard")
    )
    return partitioned.mapInArrow(
        compare_windows, "doc_id long, start long, stop long, repeated boolean"
    )


def _windows_to_spans(
    batch: pa.RecordBatch, windows: ByteRanges, selected: np.ndarray, repeated: bool
) -> pa.RecordBatch:
    """Merge consecutive selected windows that overlap or are adjacent into spans."""
    is_contiguous = (np.diff(windows.rows) == 0) & (
        windows.starts[1:] <= windows.stops[:-1]
    )
    extends_span = np.concatenate(
        [[False], selected[1:] & selected[:-1] & is_contiguous, [False]]
    )
    is_start = selected & ~extends_span[:-1]
    is_end = selected & ~extends_span[1:]
    rows = windows.rows[is_start]
    offsets = batch["start"].to_numpy()[rows]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(rows),
            "start": offsets + windows.starts[is_start],
            "stop": offsets + windows.stops[is_end],
            "repeated": np.full(len(rows), repeated),
        }
    )
