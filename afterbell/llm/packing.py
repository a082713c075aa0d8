"""Pack documents into training sequences with hierarchical best-fit bin packing.

Each partition tokenizes its documents and packs the pieces locally. Nearly full sequences are final, and their
tokens are never shuffled. Underfilled sequences become the items of the next round, which merges the residuals of
several partitions, as in a tree reduction. Merge rounds shuffle only an id and a size per sequence.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import (
    binary_array,
    expand_ranges,
    counts_to_offsets,
    rebatch_by_text_size,
)
from afterbell.llm.documents import select_id_and_text, materialize, broadcast_value
from afterbell.llm.tokens import BatchTokenizer, TokenizerFile

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
# Larger batches let the tokenizer reuse more repeated words, but a task needs about 20 times the batch size in memory.
_SLICE_BYTES = 4 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 1024,
    fill_threshold: float = 0.98,
    fan_in: int = 16,
    max_group_items: int = 1_000_000,
) -> DataFrame:
    """Split documents into pieces and assign each to a sequence of at most ``capacity`` tokens.

    A document is encoded as its token ids followed by ``end_id``. It is split only if it exceeds ``capacity``: the
    first piece holds the remainder and the rest are full. Returns one row per piece: ``doc_id``, ``piece``
    (zero-based), ``start`` (token offset in the document), ``length``, ``ids`` (little-endian uint32),
    ``sequence_id`` and ``offset`` (contiguous from 0). ``tokenizer_file`` is read by the calling process.

    Each merge round combines ``fan_in`` groups from the previous round, limited to about ``max_group_items`` per
    group. Sequences still underfilled after the last round are returned as is.

    A null or empty text encodes to just ``end_id``. Null ids and duplicate rows are packed normally, and pieces of
    equal length are packed in row order. Empty input gives empty output. Other columns are ignored.
    """
    if capacity < 1 or fan_in < 2:
        raise ValueError("capacity must be positive and fan_in at least 2")
    min_fill = math.ceil(fill_threshold * capacity)
    packed = materialize(
        _pack_partitions(select_id_and_text(docs), tokenizer_file, end_id, capacity)
    )
    residual = materialize(
        packed.groupBy("sequence_id")
        .agg(F.max("fill").alias("fill"))
        .filter(f"fill < {min_fill}")
    )

    round_moves = []
    num_items, num_groups = residual.agg(
        F.count("*"), F.count_distinct(F.shiftright("sequence_id", 32))
    ).first()
    while (
        next_num_groups := max(
            math.ceil(num_groups / fan_in), math.ceil(num_items / max_group_items)
        )
    ) < num_groups:
        merged = materialize(_merge_round(residual, next_num_groups, capacity))
        round_moves.append(merged.filter("sequence_id != target").drop("fill"))
        residual = merged.filter(f"sequence_id = target AND fill < {min_fill}").select(
            "sequence_id", "fill"
        )
        num_items = residual.count()
        num_groups = next_num_groups

    if not round_moves:
        return packed.drop("fill")
    moves = reduce(_compose_moves, round_moves)
    remapped = packed.filter(f"fill < {min_fill}").join(moves, "sequence_id", "left")
    remapped = remapped.withColumns(
        {
            "sequence_id": F.coalesce("target", "sequence_id"),
            "offset": F.expr("offset + coalesce(shift, 0)"),
        }
    )
    return (
        packed.filter(f"fill >= {min_fill}")
        .unionByName(remapped.drop("target", "shift"))
        .drop("fill")
    )


class BestFitPacker:
    """Packs items into fixed-capacity bins, choosing the fullest bin that fits or opening a new one."""

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._fills: list[int] = []
        self._rooms: list[int] = []
        self._bins_by_room: dict[int, list[int]] = defaultdict(list)

    def place_all(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pack items largest first. Return each item's bin, its offset in the bin, and the bin's resulting fill."""
        bins, offsets = np.empty((2, len(sizes)), np.int64)
        for i in np.argsort(-sizes, kind="stable").tolist():
            bins[i], offsets[i] = self._place(int(sizes[i]))
        return bins, offsets, np.array(self._fills, np.int64)[bins]

    def _place(self, size: int) -> tuple[int, int]:
        best_fit_index = bisect_left(self._rooms, size)
        if best_fit_index == len(self._rooms):
            bin_id = len(self._fills)
            self._fills.append(0)
        else:
            candidates = self._bins_by_room[self._rooms[best_fit_index]]
            bin_id = candidates.pop()
            if not candidates:
                del self._rooms[best_fit_index]
        offset = self._fills[bin_id]
        self._fills[bin_id] += size
        if free_space := self._capacity - offset - size:
            if not self._bins_by_room[free_space]:
                insort(self._rooms, free_space)
            self._bins_by_room[free_space].append(bin_id)
        return bin_id, offset


def _pack_partitions(
    texts: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize and pack each partition. ``fill`` is the sequence's length so far; later pieces may extend it."""
    get_config = broadcast_value(
        texts.sparkSession,
        TokenizerFile.parse(Path(tokenizer_file).read_text(encoding="utf-8")),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = BatchTokenizer(get_config())
        packer = BestFitPacker(capacity)
        base_sequence_id = TaskContext.get().partitionId() << 32
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            ids, bounds = tokenizer.encode(batch["text"])
            token_counts = np.diff(bounds).astype(np.int64) + 1
            piece_counts = -(-token_counts // capacity)
            doc_indices, piece_indices = expand_ranges(
                np.zeros_like(piece_counts), piece_counts
            )
            stops = (
                token_counts[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
            )
            lengths = np.minimum(stops, capacity)
            bins, offsets, fills = packer.place_all(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": stops - lengths,
                    "length": lengths,
                    "ids": binary_array(
                        np.insert(ids, bounds[1:], end_id).astype("<u4"),
                        counts_to_offsets(lengths),
                    ),
                    "sequence_id": base_sequence_id + bins,
                    "offset": offsets,
                    "fill": fills,
                }
            )

    return texts.mapInArrow(pack_partition, f"{_PIECES_SCHEMA}, fill long")


def _merge_round(residual: DataFrame, num_groups: int, capacity: int) -> DataFrame:
    """Bin-pack whole sequences, returning each one's ``target``, offset (``shift``) and the target's new ``fill``."""

    def merge_group(sequences: pa.Table) -> pa.Table:
        sequences = sequences.sort_by("sequence_id")
        sequence_ids = sequences["sequence_id"].to_numpy()
        bins, shifts, fills = BestFitPacker(capacity).place_all(
            sequences["fill"].to_numpy()
        )
        target_by_bin = np.empty(len(bins), np.int64)
        target_by_bin[bins[shifts == 0]] = sequence_ids[shifts == 0]
        return pa.table(
            {
                "sequence_id": sequence_ids,
                "target": target_by_bin[bins],
                "shift": shifts,
                "fill": fills,
            }
        )

    grouped = residual.withColumn(
        "group", F.pmod(F.xxhash64("sequence_id"), F.lit(num_groups))
    ).groupBy("group")
    return grouped.applyInArrow(
        merge_group, "sequence_id long, target long, shift long, fill long"
    )


def _compose_moves(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose the moves of two consecutive merge rounds into a single mapping."""
    joined = earlier.join(
        later.toDF("target", "next_target", "next_shift"), "target", "left"
    )
    composed = joined.selectExpr(
        "sequence_id",
        "coalesce(next_target, target)",
        "shift + coalesce(next_shift, 0)",
    )
    return later.union(composed)
