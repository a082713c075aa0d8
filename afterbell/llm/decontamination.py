"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows.

Window sizes grow by a factor of about 1.5. Each item is indexed by all its windows of the largest size that fits, so
a few sizes cover items of every length, and a verbatim copy always has a window at distance 0. Every document window
is looked up in a Hamming index. A hit aligns the item with a document span of the same length, and the candidate is
verified by the exact weighted Jaccard similarity of their shingles, first for the whole item, then for the hit window.

Excerpts shorter than an item's windows are matched by exact hashes of their shingles, and short items by exact hashes
of their bytes.

Executors index the benchmark in blocks of bounded size. Each block index is broadcast for one pass over the
documents, so a search holds only one block in memory regardless of benchmark size. Documents are shuffled only if the
leaks from earlier passes are too large to broadcast.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import chain
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import (
    expand_ranges,
    flatten_bytes,
    list_array,
    rebatch_by_text_size,
)
from afterbell.llm.documents import materialize
from afterbell.llm.expressions import text_or_empty
from afterbell.llm.simhash import MAX_WINDOW, HammingIndex, SlidingSimHash
from afterbell.llm.words import Words, shingle_hashes, window_hashes
from afterbell.operators.joins import broadcast_if_small, null_safe_join
from afterbell.operators.unions import union_all

T = TypeVar("T")

_LEAKS_TYPE = "array<struct<item_id: long, start: long, similarity: double>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct({"item_id": pa.int64(), "start": pa.int64(), "similarity": pa.float64()})
)
_WINDOW_BATCH_SIZE = 1 << 15
_FILTER_BITS = 20
# Build many blocks per task: a task's last block is only partly filled but still costs a full pass over the documents.
_BLOCKS_PER_TASK = 16
# Scripts written without spaces: Thai to Burmese, Khmer, Chinese and Japanese.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"[\u0e00-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\uff00-\uffef\U00020000-\U0003ffff]"
)


@dataclass(frozen=True)
class LeakRules:
    """Leak detection settings. Words are case-insensitive runs of letters and digits.

    A shingle shared by ``n`` distinct items has weight ``1 / (1 + ln n)`` in those items, which down-weights benchmark
    boilerplate; all other shingles have weight 1. An excerpt counts as a leak, regardless of how much of the item it
    covers, if its shared weight is at least that of ``excerpt_words`` words unique to the item.

    Items shorter than ``min_words`` are matched exactly, including inside longer words for scripts without spaces.
    Those that are also shorter than ``min_bytes`` of UTF-8, with one space between words, are skipped because they
    would match by chance.

    A broadcast block holds at most ``block_shingles`` shingles, or a single oversized item. Lookup cost grows with
    benchmark size; a ``radius`` of 7 or 3 makes lookups much cheaper but lowers recall on edited items.
    """

    shingle_words: int = 2
    radius: int = 11
    min_similarity: float = 0.5
    min_words: int = 8
    block_shingles: int = 100_000
    excerpt_words: int = 20
    min_bytes: int = 24

    def __post_init__(self) -> None:
        if not 1 <= self.shingle_words <= self.min_words or not 0 <= self.radius < 12:
            raise ValueError(
                "shingle_words must be from 1 to min_words, and radius from 0 to 11"
            )
        if self.excerpt_words < 1 or self.min_bytes < 1:
            raise ValueError("excerpt_words and min_bytes must be positive")

    @property
    def excerpt_shingles(self) -> int:
        """The minimum number of shingles in an excerpt."""
        return max(self.excerpt_words - self.shingle_words + 1, 1)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id`` and ``leaks`` for each row of ``docs``, given a ``benchmark`` of ``item_id`` and ``text``.

    Each leak holds the ``item_id``, the item's ``start`` word offset and the ``similarity``. Leaks are sorted by id,
    and each item is reported once, at its best match (the earliest on ties). Long texts are not truncated. For
    excerpts, the start and similarity still refer to the whole item, aligned with the excerpt.

    Null and empty texts never match, on either side. Null ids are preserved. Duplicate documents each get their own
    result, while duplicate items count once. An empty benchmark produces no leaks. Other columns are ignored.
    """
    return _with_leaks(docs.select("doc_id", "text"), benchmark, rules).select(
        "row.doc_id", "leaks"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    return (
        _with_leaks(docs, benchmark, rules).filter(F.size("leaks") == 0).select("row.*")
    )


class _BenchmarkItem(NamedTuple):
    item_id: int | None
    shingles: np.ndarray
    weights: np.ndarray
    literal: bytes | None

    @property
    def size(self) -> int:
        """The size counted against the block limit, in shingles. Eight bytes of a literal count as one shingle."""
        return len(self.shingles) + -(-len(self.literal or b"") // 8)


def _with_leaks(docs: DataFrame, benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return each ``row`` of ``docs`` with its ``leaks``.

    Every pass except the last checkpoints its leaks, keyed by a digest of the text.
    """
    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    digest = F.sha2("text", 256).alias("digest")
    empty_leaks = F.array().cast(_LEAKS_TYPE)
    leaks, checkpoints = empty_leaks, []
    for block_idx, block in enumerate(_build_block_indexes(benchmark, rules)):
        if block_idx:
            checkpoints.append(
                materialize(
                    rows.select(digest, F.explode(leaks).alias("leak")).distinct()
                )
            )
        leaks = _find_block_leaks(docs.sparkSession.sparkContext.broadcast(block))
    if checkpoints:
        prior_leaks = materialize(
            union_all(checkpoints)
            .groupBy("digest")
            .agg(F.collect_list("leak").alias("earlier"))
        )
        rows = null_safe_join(
            rows.select("*", digest),
            broadcast_if_small(prior_leaks),
            ["digest"],
            "left",
        )
        leaks = F.concat(leaks, F.coalesce("earlier", empty_leaks))
    return rows.select("row", F.sort_array(F.array_distinct(leaks)).alias("leaks"))


def _find_block_leaks(broadcast_index: Broadcast[bytes]) -> Column:
    @F.arrow_udf(_LEAKS_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index = cloudpickle.loads(broadcast_index.value)
        for texts in batches:
            slices = rebatch_by_text_size([pa.record_batch({"text": texts})])
            yield pa.array(
                [leaks for batch in slices for leaks in index.search(batch["text"])],
                _LEAKS_ARROW_TYPE,
            )

    return search("text")


def _hash_shingles(words: Words, rules: LeakRules) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(words.hashes(), words.bounds, rules.shingle_words)


def _join_words(words: Words) -> pa.Array:
    """Join each text's words into a space-separated byte string with a leading and a trailing space."""
    joined = pc.binary_join(
        list_array(words.vocabulary.take(words.ids), words.bounds), b" "
    )
    return pc.binary_join_element_wise(b" ", joined, b" ", b"")


def _get_exact_match_literal(joined_words: bytes, rules: LeakRules) -> bytes | None:
    """Return the bytes to match exactly if an item is too short for shingles or its ends can merge into other words."""
    stripped = joined_words.strip()
    if len(stripped) < rules.min_bytes:
        return None
    text = stripped.decode()
    prefix, suffix = (
        b"" if _UNSPACED_SCRIPT_PATTERN.match(char) else b" "
        for char in (text[0], text[-1])
    )
    return (
        None
        if prefix and suffix and len(stripped.split()) >= rules.min_words
        else prefix + stripped + suffix
    )


def _build_block_indexes(benchmark: DataFrame, rules: LeakRules) -> Iterator[bytes]:
    """Yield a pickled ``_ItemIndex`` per block, built on executors. Weights are computed over the whole benchmark."""

    def tokenize_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = Words.without_punctuation(batch["text"])
            hashes, bounds = _hash_shingles(words, rules)
            literals = pa.array(
                [
                    _get_exact_match_literal(text, rules)
                    for text in _join_words(words).to_pylist()
                ],
                pa.binary(),
            )
            shingles = list_array(hashes.view(np.int64), bounds)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "shingles": shingles, "literal": literals}
            )

    def index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_item_blocks(batches, rules):
            yield pa.record_batch(
                {"block": [cloudpickle.dumps(_ItemIndex(block, rules))]}
            )

    texts = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    )
    items = materialize(
        texts.mapInArrow(
            tokenize_items, "item_id long, shingles array<long>, literal binary"
        ).distinct()
    )
    has_min_words = F.size("shingles") > rules.min_words - rules.shingle_words
    exploded = items.filter(has_min_words).select(
        "item_id",
        F.xxhash64("shingles").alias("wording"),
        F.posexplode("shingles").alias("place", "shingle"),
    )
    shingle_weights = exploded.groupBy("shingle").agg(
        (1 / (1 + F.log(F.count_distinct("wording")))).alias("weight")
    )
    by_item = null_safe_join(exploded, shingle_weights, ["shingle"]).groupBy(
        "item_id", "wording"
    )
    item_weights = by_item.agg(
        F.sort_array(F.collect_list(F.struct("place", "weight")))["weight"].alias(
            "weights"
        )
    )
    eligible = items.filter(has_min_words | F.col("literal").isNotNull()).withColumn(
        "wording", F.xxhash64("shingles")
    )
    weighted_items = materialize(
        null_safe_join(eligible, item_weights, ["item_id", "wording"], "left").drop(
            "wording"
        )
    )
    total_shingles = weighted_items.agg(F.sum(F.size("shingles"))).first()[0] or 0

    partitioned = weighted_items.repartition(
        1 + total_shingles // (_BLOCKS_PER_TASK * rules.block_shingles)
    )
    blocks = materialize(
        partitioned.mapInArrow(index_blocks, "block binary").withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    if num_blocks := blocks.count():
        for row in blocks.repartitionByRange(num_blocks, "id").toLocalIterator():
            yield row.block


def _iter_item_blocks(
    batches: Iterable[pa.RecordBatch], rules: LeakRules
) -> Iterator[list[_BenchmarkItem]]:
    """Group items into blocks of bounded size. Items without weights are matched only by their literal."""
    block, block_size = [], 0
    for batch in batches:
        for row in zip(
            *batch.select(["item_id", "shingles", "weights", "literal"]).columns
        ):
            item_id, shingles, weights, literal = (value.as_py() for value in row)
            shingles = np.array(shingles if weights else [], np.int64).view(np.uint64)
            item = _BenchmarkItem(item_id, shingles, np.array(weights or []), literal)
            if block and block_size + item.size > rules.block_shingles:
                yield block
                block, block_size = [], 0
            block.append(item)
            block_size += item.size
    if block:
        yield block


class _ExactIndex:
    """An exact-match hash index with the same search interface as ``HammingIndex``."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._order = np.argsort(hashes)
        self._hashes = hashes[self._order]

    @cached_property
    def _occupied(self) -> np.ndarray:
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[self._hashes >> (64 - _FILTER_BITS)] = True
        return occupied

    def search(self, queries: np.ndarray) -> np.ndarray:
        candidates = np.flatnonzero(
            self._occupied[(queries >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        starts, stops = (
            np.searchsorted(self._hashes, queries[candidates], side)
            for side in ("left", "right")
        )
        range_ids, positions = expand_ranges(starts, stops - starts)
        return np.column_stack([candidates[range_ids], self._order[positions]])


class _ItemIndex:
    """A search index for one block of items: fingerprints per window size, plus excerpt and literal hashes."""

    def __init__(self, items: Sequence[_BenchmarkItem], rules: LeakRules) -> None:
        self._items, self._rules = items, rules
        fingerprints = defaultdict(dict)
        excerpts = {}
        literals = {}
        for item_idx, item in enumerate(items):
            excerpts[item_idx] = window_hashes(item.shingles, rules.excerpt_shingles)
            if len(item.shingles):
                width = _window_size(len(item.shingles))
                fingerprints[width][item_idx] = SlidingSimHash(item.shingles).windows(
                    width
                )
            if item.literal:
                prefix = np.frombuffer(item.literal[: rules.min_bytes], np.uint8)
                literals[item_idx] = window_hashes(
                    prefix.astype(np.uint64), rules.min_bytes
                )
        hamming_factory = partial(HammingIndex, radius=rules.radius)
        self._by_width = {
            width: _build_index(hamming_factory, item_keys)
            for width, item_keys in fingerprints.items()
        }
        self._excerpts = _build_index(_ExactIndex, excerpts)
        self._literals = _build_index(_ExactIndex, literals) if literals else None

    def search(self, texts: pa.Array) -> list[list[tuple[int | None, int, float]]]:
        """Return each text's leaks as ``(item_id, start, similarity)``, keeping the best match per item."""
        words = Words.without_punctuation(texts)
        best: list[dict[int, tuple[float, int]]] = [{} for _ in range(len(texts))]
        for row, item_idx, start, similarity in chain(
            self._similar(words), self._spelled_out(words)
        ):
            sort_key = (-similarity, start)
            best[row][item_idx] = min(sort_key, best[row].get(item_idx, sort_key))
        return [
            [
                (self._items[i].item_id, pos, -neg_score)
                for i, (neg_score, pos) in hits.items()
            ]
            for hits in best
        ]

    def _similar(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield ``(row, item_idx, start, similarity)`` for each candidate that matches in full or as an excerpt."""
        shingles, bounds = _hash_shingles(words, self._rules)
        for row, item_idx, start, width, offsets in self._candidates(shingles, bounds):
            item = self._items[item_idx]
            doc_shingles = shingles[bounds[row] : bounds[row + 1]]
            similarity, _ = _compute_overlap(
                item, doc_shingles, start, 0, len(item.shingles)
            )
            windows = ((offset, offset + width) for offset in offsets)
            if similarity >= self._rules.min_similarity or _has_excerpt(
                item, doc_shingles, start, windows, self._rules
            ):
                yield row, item_idx, max(start, 0), similarity

    def _candidates(
        self, shingles: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, np.ndarray]]:
        """Yield candidate alignments as ``(row, item_idx, start, width, offsets)``.

        ``start`` is where the item would begin in the text; ``width`` and ``offsets`` describe its matching windows.
        """
        excerpt_len = self._rules.excerpt_shingles
        for base in range(0, len(shingles), _WINDOW_BATCH_SIZE):
            chunk = shingles[
                base : base + _WINDOW_BATCH_SIZE + max(MAX_WINDOW, excerpt_len)
            ]
            simhash = SlidingSimHash(chunk)
            lookups = (
                (width, simhash.windows(width), width_index)
                for width, width_index in self._by_width.items()
            )
            for width, keys, (index, postings) in chain(
                lookups,
                [(excerpt_len, window_hashes(chunk, excerpt_len), self._excerpts)],
            ):
                windows, entries = index.search(keys[:_WINDOW_BATCH_SIZE]).T
                starts, (item_indices, offsets) = base + windows, postings[entries].T
                rows = np.searchsorted(bounds, starts, "right") - 1
                raw_hits = np.column_stack(
                    [rows, item_indices, starts - bounds[rows] - offsets, offsets]
                )
                hits = np.unique(raw_hits[starts + width <= bounds[rows + 1]], axis=0)
                alignments, group_starts = np.unique(
                    hits[:, :3], axis=0, return_index=True
                )
                for alignment, hit_offsets in zip(
                    alignments.tolist(), np.split(hits[:, 3], group_starts[1:])
                ):
                    yield *alignment, width, hit_offsets

    def _spelled_out(self, words: Words) -> Iterator[tuple[int, int, int, float]]:
        """Yield each exact occurrence of an item's literal, in the same format as ``_similar``."""
        if self._literals is None:
            return
        (index, postings), width = self._literals, self._rules.min_bytes
        data, bounds = flatten_bytes(_join_words(words))
        spaces = np.flatnonzero(data == ord(" "))
        for base in range(0, len(data), _WINDOW_BATCH_SIZE):
            keys = window_hashes(
                data[base : base + _WINDOW_BATCH_SIZE + width - 1].astype(np.uint64),
                width,
            )
            windows, entries = index.search(keys).T
            positions = base + windows
            rows = np.searchsorted(bounds, positions, "right") - 1
            starts = np.searchsorted(spaces, positions, "right") - np.searchsorted(
                spaces, bounds[rows], "right"
            )
            for row, item_idx, pos, start in np.column_stack(
                [rows, postings[entries, 0], positions, starts]
            ).tolist():
                literal = self._items[item_idx].literal
                if (
                    data[pos : min(pos + len(literal), bounds[row + 1])].tobytes()
                    == literal
                ):
                    yield row, item_idx, start, 1.0


def _build_index(
    factory: Callable[[np.ndarray], T], keys: dict[int, np.ndarray]
) -> tuple[T, np.ndarray]:
    """Index the keys of all items. Return the index and its postings: each entry's item index and offset in the item."""
    range_ids, offsets = expand_ranges(
        np.zeros(len(keys), np.int64),
        np.array([len(hashes) for hashes in keys.values()]),
    )
    return factory(np.concatenate(list(keys.values()))), np.column_stack(
        [np.array(list(keys))[range_ids], offsets]
    )


def _window_size(num_shingles: int) -> int:
    size = 1
    while (next_size := size + max(size // 2, 1)) <= min(num_shingles, MAX_WINDOW):
        size = next_size
    return size


def _has_excerpt(
    item: _BenchmarkItem,
    doc_shingles: np.ndarray,
    start: int,
    windows: Iterable[tuple[int, int]],
    rules: LeakRules,
) -> bool:
    """Return whether a verbatim span or any of the ``windows`` of an item aligned at ``start`` counts as an excerpt."""
    span_start = max(-start, 0)
    span_stop = min(len(item.shingles), len(doc_shingles) - start)
    is_match = (
        item.shingles[span_start:span_stop]
        == doc_shingles[start + span_start : start + span_stop]
    )
    verbatim_spans = span_start + np.flatnonzero(
        np.diff(is_match, prepend=False, append=False)
    ).reshape(-1, 2)
    overlaps = (
        _compute_overlap(item, doc_shingles, start, *span)
        for span in chain(verbatim_spans.tolist(), windows)
    )
    return any(
        jaccard >= rules.min_similarity and weight >= rules.excerpt_shingles
        for jaccard, weight in overlaps
    )


def _compute_overlap(
    item: _BenchmarkItem,
    doc_shingles: np.ndarray,
    start: int,
    span_start: int,
    span_stop: int,
) -> tuple[float, float]:
    """Return the weighted Jaccard similarity and shared weight for a span of an item aligned at ``start``."""
    weights = dict(
        zip(
            item.shingles[span_start:span_stop].tolist(),
            item.weights[span_start:span_stop].tolist(),
        )
    )
    doc_span = set(
        doc_shingles[max(start + span_start, 0) : start + span_stop].tolist()
    )
    shared_weight = sum(
        weight for shingle, weight in weights.items() if shingle in doc_span
    )
    return (
        shared_weight / (sum(weights.values()) + len(doc_span - weights.keys())),
        shared_weight,
    )
