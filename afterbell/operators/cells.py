"""An approximate vector index: vectors grouped into cells by k-means, of which a search visits only a few.

All functions take rows of ``article_id`` and a usable ``embedding``, and work on the vectors scaled to
length 1. Only the top cells' centres and their seed sample leave the cluster. Their number is bounded, and a
larger index grows downwards instead: see ``subcells``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.centres import (
    SAME_VECTOR,
    cells_within_reach,
    effective_dimensions,
    nearest_centre,
    seed_centres,
    sums_by_cell,
)
from afterbell.functions.matrices import row_blocks, to_matrix, to_vectors, unit_rows
from afterbell.functions.vectors import fingerprint
from afterbell.operators.dedup import top_per_key
from afterbell.operators.matchers import COSINE
from afterbell.operators.scans import MAX_HITS, scan_cells, scan_tiles
from afterbell.operators.subcells import descend, split_large_cells
from afterbell.session import checkpointed

MAX_TOP_CELLS = 1024
MAX_CELL_SIZE = 4096
DEFAULT_REACH = 2.0

_SEEDS_PER_CELL = 32
_MIN_SEEDS = 4096
# A cell is crowded if it has this many times the mean number of vectors.
_CROWDED = 4
# Coordinates are summed as whole multiples of this, so that a mean does not depend on the order of rows.
_RESOLUTION = 2.0**-40


@dataclass(frozen=True)
class CellIndex:
    """``vectors`` with their ``cell_id`` and ``distance``, and each top cell's ``centre``, ``size`` and ``spread``.

    The spread is the standard deviation of a cell's vectors along a typical direction. Where cells were split,
    ``subcells`` leads from a vector's ``top_id`` to its ``cell_id``.
    """

    centres: DataFrame
    vectors: DataFrame
    subcells: DataFrame | None = None

    @cached_property
    def cells(self) -> pa.Table:
        """The rows of ``centres``, of which there are at most ``MAX_TOP_CELLS``."""
        return self.centres.toArrow().sort_by("cell_id")


@dataclass(frozen=True)
class _Split:
    """The non-empty cells around some centres, and the share of vectors that these centres moved."""

    centres: np.ndarray
    means: np.ndarray
    moved: float


def rough_cells(vectors: DataFrame, max_cell_size: int = MAX_CELL_SIZE) -> CellIndex:
    """An index for searching, in which no cell has more than ``max_cell_size`` distinct vectors.

    The top cells number about the square root of the vectors. They are seeded from a sample and refined by one
    pass over all vectors. Those that are still too large are split, as often as it takes.
    """
    vectors = checkpointed(vectors)
    total = vectors.count()
    cells = min(math.isqrt(total), MAX_TOP_CELLS)
    sample = _sample(vectors, total, cells)
    centres = seed_centres(sample, cells)
    if total > len(sample):
        centres = _split(vectors, centres, centres).means
    index = _index(vectors, centres, centres, sample)
    if total <= max_cell_size or index.cells["size"].to_numpy().max() <= max_cell_size:
        return index
    return CellIndex(index.centres, *split_large_cells(index.vectors, max_cell_size))


def stable_cells(
    vectors: DataFrame, cells: int, tolerance: float = 0.02, max_passes: int = 100
) -> CellIndex:
    """``cells`` non-empty cells, or one for each distinct vector if those are fewer.

    Passes over all vectors refine the cells until at most a share ``tolerance`` of the vectors is nearer to
    the mean of another cell than to that of its own. Raises if ``max_passes`` are not enough for that.
    """
    if not 0 < cells <= MAX_TOP_CELLS:
        raise ValueError(f"cells must be between 1 and {MAX_TOP_CELLS}")
    vectors = checkpointed(vectors)
    sample = _sample(vectors, vectors.count(), cells)
    seeds = seed_centres(sample, cells)
    if not len(seeds):
        return _index(vectors, seeds, seeds, sample)
    split = _split(vectors, seeds, seeds)
    for _ in range(max_passes):
        outliers = _outliers(vectors, split, cells - len(split.means))
        refined = _split(vectors, np.vstack([split.means, *outliers]), split.centres)
        if not outliers and refined.moved <= tolerance:
            return _index(vectors, split.centres, split.means, sample)
        split = refined
    raise RuntimeError(f"the cells did not settle within {max_passes} passes")


def search_cells(
    index: CellIndex, queries: DataFrame, reach: float = DEFAULT_REACH
) -> DataFrame:
    """About the nearest vectors in a stored index, for queries of ``query_id``, ``k`` and ``embedding``."""
    visits = checkpointed(cells_to_visit(index, queries, reach))
    return scan_cells(visits, contenders(index), COSINE)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, reach: float = DEFAULT_REACH
) -> DataFrame:
    """Like ``search_cells``, for two large tables: the index is built on the way and both sides are shuffled."""
    index = rough_cells(vectors)
    visits = checkpointed(cells_to_visit(index, queries, reach))
    return scan_tiles(visits, contenders(index), COSINE)


def contenders(index: CellIndex) -> DataFrame:
    """The vectors of the index that can be among the hits of a search.

    Equal vectors tie in every search and ties go to the smallest ids. So in a crowded cell, a heap of copies is
    reduced to its top ``MAX_HITS`` once instead of once per query, which changes no answer.
    """
    vectors = index.vectors
    columns = ["cell_id", "article_id", "embedding"]
    sizes = index.cells["size"].to_numpy()
    crowded_cells = (
        index.cells["cell_id"]
        .filter(sizes * len(sizes) > _CROWDED * sizes.sum())
        .to_pylist()
    )
    if not crowded_cells:
        return vectors.select(columns)
    is_crowded = F.col("top_id").isin(crowded_cells)
    copies = vectors.filter(is_crowded).withColumn(
        "fingerprint", fingerprint("embedding")
    )
    leading = top_per_key(copies, ["cell_id", "fingerprint"], ["article_id"], MAX_HITS)
    return vectors.filter(~is_crowded).select(columns).union(leading.select(columns))


def cells_to_visit(
    index: CellIndex, queries: DataFrame, reach: float = DEFAULT_REACH
) -> DataFrame:
    """One row for each query and ``cell_id`` in which its nearest vectors may lie."""
    cells = index.cells

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[rows]
            for batch in batches
            for rows in row_blocks(len(batch), len(cells))
        ):
            row, cell = cells_within_reach(block, cells, reach)
            yield block.take(row).append_column(
                "cell_id", pa.array(cells["cell_id"].to_numpy()[cell])
            )

    queries = queries.select("query_id", "k", "embedding")
    top_visits = queries.mapInArrow(visits, f"{queries.schema.toDDL()}, cell_id int")
    return (
        top_visits
        if index.subcells is None
        else descend(top_visits, index.subcells, reach)
    )


def _index(
    vectors: DataFrame, centres: np.ndarray, means: np.ndarray, sample: np.ndarray
) -> CellIndex:
    assigned = checkpointed(
        _assign(vectors, centres, means).withColumn("top_id", F.col("cell_id"))
    )
    positions = pa.table(
        {"cell_id": np.arange(len(means), dtype=np.int32), "centre": to_vectors(means)}
    )
    variance = F.expr("avg(distance * distance)") / effective_dimensions(
        sample, centres
    )
    members = assigned.groupBy("cell_id").agg(
        F.count("*").alias("size"), F.sqrt(variance).alias("spread")
    )
    return CellIndex(
        members.join(vectors.sparkSession.createDataFrame(positions), "cell_id"),
        assigned,
    )


def _assign(vectors: DataFrame, centres: np.ndarray, means: np.ndarray) -> DataFrame:
    """Add the cell of the nearest centre, and the distance to that cell's mean."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit_rows(to_matrix(batch["embedding"]))
            cell = nearest_centre(points, centres)
            distance = np.linalg.norm(points - means[cell], axis=1)
            batch = batch.append_column("cell_id", pa.array(cell, pa.int32()))
            yield batch.append_column("distance", pa.array(distance))

    return vectors.mapInArrow(
        assign, f"{vectors.schema.toDDL()}, cell_id int, distance double"
    )


def _split(vectors: DataFrame, centres: np.ndarray, earlier: np.ndarray) -> _Split:
    """One pass of Lloyd's algorithm. Each batch contributes one row of partial sums per cell."""

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = unit_rows(to_matrix(batch["embedding"]))
            cell = nearest_centre(points, centres)
            filled, sizes, sums = sums_by_cell(
                np.rint(points / _RESOLUTION).astype(np.int64), cell
            )
            moved = np.bincount(
                cell[cell != nearest_centre(points, earlier)], minlength=len(centres)
            )[filled]
            yield pa.record_batch(
                {
                    "cell": filled,
                    "size": sizes,
                    "moved": moved,
                    "sums": to_vectors(sums),
                }
            )

    totals = (
        vectors.select("embedding")
        .mapInArrow(
            partial_sums, "cell bigint, size bigint, moved bigint, sums array<bigint>"
        )
        .select("cell", "size", "moved", F.posexplode("sums").alias("axis", "sum"))
        .groupBy("cell", "axis")
        .agg(
            F.expr("sum(size) AS size"),
            F.expr("sum(moved) AS moved"),
            F.expr("double(sum(cast(sum AS decimal(28,0)))) / sum(size) AS mean"),
        )
        .toArrow()
        .sort_by([("cell", "ascending"), ("axis", "ascending")])
    )
    cell, size, moved, mean = (
        totals[name].to_numpy().reshape(-1, centres.shape[1])
        for name in ("cell", "size", "moved", "mean")
    )
    return _Split(centres[cell[:, 0]], mean * _RESOLUTION, moved.sum() / size.sum())


def _outliers(vectors: DataFrame, split: _Split, count: int) -> list[np.ndarray]:
    """Up to ``count`` distinct vectors that lie farthest from their cells' means, to start new cells with."""
    if not count:
        return []
    off_centre = _assign(vectors, split.centres, split.means).filter(
        F.col("distance") > SAME_VECTOR
    )
    farthest = (
        off_centre.select("distance", "embedding")
        .distinct()
        .orderBy(F.desc("distance"), "embedding")
    )
    points = unit_rows(to_matrix(farthest.limit(count).toArrow()["embedding"]))
    return list(np.unique(points, axis=0)) if len(points) else []


def _sample(vectors: DataFrame, total: int, cells: int) -> np.ndarray:
    """Enough vectors to seed the cells, drawn by a hash of the id so that partitioning does not matter."""
    share = max(cells * _SEEDS_PER_CELL, _MIN_SEEDS) / max(total, 1)
    drawn = vectors.filter(F.xxhash64("article_id") / 2.0**64 + 0.5 <= share).select(
        "article_id", "embedding"
    )
    return unit_rows(to_matrix(drawn.toArrow().sort_by("article_id")["embedding"]))
