"""Text similarity clustering: LSH candidates are filtered by odd sketches and verified on their full shingle sets.

Items with identical shingle sets are deduplicated. The rest are bucketed by MinHash band, and each bucket is
compared in tiles of bounded size. Pairs are only generated inside a task, one chunk at a time: a tile emits just its
spanning edges. Sketches are compared first, so a text is fetched only for tiles where it has a candidate match.

A bucket too large for one tile takes two passes. The first salts each member into two random tiles, which connects
a group of near-duplicates at linear cost. The second compares members still outside the bucket's largest component
with the whole bucket, so no edge between components is missed.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.batches import (
    SLICE_BYTES,
    expand_ranges,
    flatten_bytes,
    group_bounds,
    split_by_weight,
    rebatch_by_key,
)
from afterbell.llm.components import connected_components
from afterbell.llm.documents import materialize
from afterbell.llm.sketches import Sketcher
from afterbell.llm.words import Words, shingle_sets
from afterbell.operators.joins import null_safe_join

# An item uses one unit of tile capacity (a "place"), plus one more per this many shingles.
_SHINGLES_PER_PLACE = 1024
_PAIRS_PER_SLICE = 1 << 14

TextFetcher = Callable[[DataFrame], DataFrame]


def cluster_by_similarity(
    items: DataFrame, with_text: TextFetcher, sketcher: Sketcher, tile_places: int
) -> DataFrame:
    """Add ``component``, the smallest node in each item's connected component, and drop the digest and sketches.

    ``items`` must come from ``materialize_by_key`` on its unique ``node`` and have the ``Sketcher.sketch`` columns.
    Sketches can be as large as the texts, so they are read in place and never copied in full. ``with_text`` adds
    ``text`` to rows that have a ``node``. Items with a null node or no shingles are never linked.
    """
    linkable = items.filter("node IS NOT NULL AND n_shingles > 0")
    duplicates = materialize(_find_exact_duplicates(linkable.select("node", "digest")))
    linker = _Linker(items, with_text, sketcher, max(tile_places // 2, 1))
    components = linker.components(
        linkable.join(duplicates.hint("merge"), "node", "left_anti")
    )

    duplicate_labels = null_safe_join(
        duplicates,
        components.withColumnRenamed("node", "original"),
        ["original"],
        "left",
    )
    labels = components.union(
        duplicate_labels.select("node", F.coalesce("component", "original"))
    )
    labelled = items.drop("digest", "buckets", "sketch").join(
        labels.hint("merge"), "node", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _find_exact_duplicates(digests: DataFrame) -> DataFrame:
    """Map each duplicate ``node`` to its ``original``, the smallest node with the same shingle set."""
    groups = digests.groupBy("digest").agg(
        F.min("node").alias("original"), F.count("*").alias("size")
    )
    return (
        null_safe_join(digests, groups.filter("size > 1"), ["digest"])
        .filter("node != original")
        .select("node", "original")
    )


class _Linker:
    """Clusters distinct items. An assignment ("seat") maps a ``node`` and its component ``label`` to a ``tile`` of one
    ``band``, where each ``probe`` is compared with each ``target``. A tile holds two blocks of members.
    """

    def __init__(
        self,
        items: DataFrame,
        with_text: TextFetcher,
        sketcher: Sketcher,
        block_places: int,
    ) -> None:
        self._items = items
        self._with_text = with_text
        self._sketcher = sketcher
        self._block_places = block_places

    def components(self, distinct_items: DataFrame) -> DataFrame:
        weight = F.expr(
            f"1 + least(n_shingles DIV {_SHINGLES_PER_PLACE}, {self._block_places // 4}) AS places"
        )
        band_keys = distinct_items.select(
            "node", weight, F.posexplode("buckets").alias("band", "bucket")
        )
        sizes = band_keys.groupBy("bucket").agg(
            F.count("*").alias("size"), self._blocks(F.sum("places"), "blocks")
        )
        # The count and the join each shuffle every band key. Materialize in between so both are not on disk at once.
        shared_buckets = materialize(sizes.filter("size > 1").drop("size"))
        members = materialize(null_safe_join(band_keys, shared_buckets, ["bucket"]))

        components = connected_components(self._links(self._first_seats(members)))
        skewed_members = members.filter("blocks > 2")
        if not skewed_members.count():
            return components
        extra_edges = materialize(
            self._links(self._second_seats(skewed_members, components))
        )
        return (
            connected_components(components.union(extra_edges))
            if extra_edges.count()
            else components
        )

    def _blocks(self, weight: Column, name: str) -> Column:
        return F.ceil(weight / self._block_places).alias(name)

    def _first_seats(self, members: DataFrame) -> DataFrame:
        salts = F.array_distinct(
            F.array(*(_hash_salt(seed, "blocks") for seed in (1, 2)))
        )
        salted = members.withColumn(
            "block",
            F.explode(F.when(F.col("blocks") > 2, salts).otherwise(F.array(F.lit(0)))),
        )
        return salted.selectExpr(
            "xxhash64(bucket, block) AS tile",
            "node",
            "band",
            "node AS label",
            "true AS probe",
            "true AS target",
        )

    def _second_seats(
        self, skewed_members: DataFrame, components: DataFrame
    ) -> DataFrame:
        labelled = skewed_members.join(components, "node", "left").withColumn(
            "label", F.coalesce("component", "node")
        )
        component_weights = labelled.groupBy("bucket", "label").agg(
            F.sum("places").alias("places")
        )
        largest_components = component_weights.groupBy("bucket").agg(
            F.max(F.struct("places", "label"))["label"].alias("largest"),
            self._blocks(F.sum("places") - F.max("places"), "outer_blocks"),
        )
        unresolved = null_safe_join(
            labelled, largest_components.filter("outer_blocks > 0"), ["bucket"]
        )
        roles = unresolved.withColumn(
            "probe",
            F.expr("explode(if(label = largest, array(false), array(false, true)))"),
        )
        probe = F.col("probe")
        replica = F.expr("explode(sequence(0L, if(probe, blocks, outer_blocks) - 1))")
        probe_block = F.when(probe, _hash_salt(3, "outer_blocks")).otherwise(
            F.col("across")
        )
        target_block = F.when(probe, F.col("across")).otherwise(_hash_salt(4, "blocks"))
        tile = F.xxhash64("bucket", probe_block, target_block).alias("tile")
        return roles.withColumn("across", replica).select(
            tile, "node", "band", "label", probe, (~probe).alias("target")
        )

    def _links(self, assignments: DataFrame) -> DataFrame:
        sketcher = self._sketcher

        def filter_by_sketch(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile", "sketch", SLICE_BYTES):
                has_candidate = np.zeros(batch.num_rows, bool)
                for left, right in _candidates(batch, sketcher):
                    has_candidate[left] = has_candidate[right] = True
                yield batch.filter(has_candidate)

        def verify_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_key(batches, "tile", "text", SLICE_BYTES):
                yield pa.record_batch(
                    list(_find_spanning_edges(batch, sketcher).T), ["a", "b"]
                )

        sketched = assignments.join(
            self._items.select("node", "buckets", "sketch"), "node"
        )
        sketched = sketched.withColumn(
            "earlier", F.slice("buckets", 1, F.col("band"))
        ).drop("buckets", "band")
        candidates = _partition_by_tile(sketched).mapInArrow(
            filter_by_sketch, sketched.schema
        )
        return _partition_by_tile(self._with_text(candidates)).mapInArrow(
            verify_candidates, "a long, b long"
        )


def _hash_salt(seed: int, num_salts_column: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node", F.lit(seed)), F.col(num_salts_column))


def _partition_by_tile(assignments: DataFrame) -> DataFrame:
    return assignments.repartition("tile").sortWithinPartitions(
        "tile", "target", "node"
    )


def _candidates(
    batch: pa.RecordBatch, sketcher: Sketcher
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of pairs from different components that have similar sketches and did not collide in an
    earlier band. Each chunk of pairs is sorted by descending estimated similarity."""
    labels, probes, targets = (
        np.asarray(batch[name]) for name in ("label", "probe", "target")
    )
    sketches = (
        flatten_bytes(batch["sketch"])[0]
        .copy()
        .view(np.uint64)
        .reshape(batch.num_rows, -1)
    )
    bands = batch["earlier"].value_lengths().to_numpy()
    # Pad the tile's own band and later ones with the row index, which is unique, so the padding never matches.
    row_ids = np.arange(batch.num_rows)
    prior_buckets = np.repeat(row_ids[:, None], bands.max(), axis=1)
    prior_buckets[np.arange(bands.max()) < bands[:, None]] = batch["earlier"].flatten()

    bounds = group_bounds(batch["tile"].to_numpy())
    ends = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.maximum(
        row_ids + 1,
        ends
        - np.repeat(np.add.reduceat(targets, bounds[:-1], dtype=int), np.diff(bounds)),
    )
    pair_counts = (ends - starts) * probes
    for start, stop in split_by_weight(pair_counts, _PAIRS_PER_SLICE):
        left, right = expand_ranges(starts[start:stop], pair_counts[start:stop])
        left += start
        estimates = sketcher.estimate(
            np.bitwise_count(sketches[left] ^ sketches[right]).sum(axis=1)
        )
        candidates = np.flatnonzero(
            (estimates >= sketcher.lowest_estimate()) & (labels[left] != labels[right])
        )
        candidates = candidates[
            (prior_buckets[left[candidates]] != prior_buckets[right[candidates]]).all(
                axis=1
            )
        ]
        candidates = candidates[np.argsort(-estimates[candidates])]
        yield left[candidates], right[candidates]


def _find_spanning_edges(batch: pa.RecordBatch, sketcher: Sketcher) -> np.ndarray:
    """Return label pairs connected by exact Jaccard matches. Candidates that are already connected are skipped."""
    shingles = shingle_sets(Words.between_spaces(batch["text"]), sketcher.shingle_words)
    numerator, denominator = Fraction(str(sketcher.threshold)).as_integer_ratio()
    labels, components = np.unique(batch["label"], return_inverse=True)
    shingle_mask = np.zeros(1 + max(shingle_ids[-1] for shingle_ids in shingles), bool)
    edges = []
    for left, right in _candidates(batch, sketcher):
        disconnected = components[left] != components[right]
        for i, j in zip(left[disconnected].tolist(), right[disconnected].tolist()):
            if components[i] == components[j]:
                continue
            shingle_mask[shingles[i]] = True
            intersection_size = int(np.count_nonzero(shingle_mask.take(shingles[j])))
            shingle_mask[shingles[i]] = False
            if denominator * intersection_size >= numerator * (
                len(shingles[i]) + len(shingles[j]) - intersection_size
            ):
                root, merged = sorted((components[i], components[j]))
                components[components == merged] = root
                edges.append((merged, i))
    merged, row_ids = np.array(edges, np.int64).reshape(-1, 2).T
    return np.column_stack([labels[merged], labels[components[row_ids]]])
