"""Single-pass top-k document search that avoids materializing the query-document cross join.

Queries have a ``query_id`` and a ``k``, the number of hits requested; documents have an ``article_id``. Each task
matches a bounded set of queries against a stream of documents, keeping only the top ``k`` hits per query.
Spark then merges the partial results. Hits are ranked by descending ``score``, then by ``article_id``. The output
may include positions beyond a query's own ``k``; these should be ignored.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from afterbell.operators.dedup import top_n_per_key
from afterbell.operators.joins import broadcast_if_small, fits_broadcast, null_safe_join
from afterbell.session import checkpointed

MAX_HITS = 20

# Larger tiles replicate fewer rows across tasks, but a task holds both sides of its tile in memory.
MIN_TILE_ROWS = 10_000
MAX_TILE_ROWS = 100_000

_COMPARISONS_PER_TASK = 1_000_000_000
_ROWS_PER_TASK = 200_000
_TILES_PER_CORE = 8
_TILE_KEYS = ("cell_id", "query_block", "document_block")


@dataclass(frozen=True)
class Matcher:
    """Strategy for scoring documents against queries within a task.

    ``prepare`` takes the queries and returns a function that maps a batch of documents to its hits: a table of
    ``query`` (a row index into the queries), ``article_id`` and ``score``.
    """

    prepare: Callable[[pa.Table], Callable[[pa.RecordBatch], pa.Table]]
    score_type: str

    @property
    def hit_schema(self) -> str:
        """The schema of the rows that ``best_hits`` yields."""
        return f"query_id string, article_id string, score {self.score_type}"

    def best_hits(
        self, queries: pa.Table, documents: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the top ``k`` hits for each query across all document batches."""
        if not queries.num_rows:
            return
        match_batch = self.prepare(queries)
        k_per_query = queries["k"].to_numpy()
        top_hits = None
        for batch in filter(len, documents):
            hits = (
                match_batch(batch)
                if top_hits is None
                else pa.concat_tables([top_hits, match_batch(batch)])
            )
            hits = hits.sort_by(
                [
                    ("query", "ascending"),
                    ("score", "descending"),
                    ("article_id", "ascending"),
                ]
            )
            top_hits = hits.filter(top_k_mask(hits["query"].to_numpy(), k_per_query))
        if top_hits is not None:
            yield from top_hits.set_column(
                0, "query_id", queries["query_id"].take(top_hits["query"])
            ).to_batches()


def top_k_mask(sorted_queries: np.ndarray, k_per_query: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first ``k_per_query[query]`` hits of each query. Hits must be sorted by query."""
    ranks = np.arange(len(sorted_queries)) - np.searchsorted(
        sorted_queries, sorted_queries
    )
    return ranks < k_per_query[sorted_queries]


def scan_documents(
    queries: DataFrame, documents: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return each query's top hits across all documents, with their ``position``.

    Queries that fit the broadcast limit are broadcast to avoid shuffling the documents. Larger query sets fall
    back to a tiled scan.
    """
    queries = checkpointed(queries.withColumn("cell_id", F.lit(0)))
    documents = documents.withColumn("cell_id", F.lit(0))
    if fits_broadcast(queries):
        return _broadcast_scan(queries.toArrow(), documents, matcher)
    return scan_tiles(queries, checkpointed(documents), matcher)


def scan_cells(queries: DataFrame, documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Like ``scan_tiles``, but for documents that are clustered by ``cell_id`` in storage.

    With this layout, a small batch of queries reads only the cells it probes and does not shuffle the documents.
    """
    if not fits_broadcast(queries):
        return scan_tiles(queries, documents, matcher)
    probes = queries.toArrow()
    candidates = documents.filter(
        F.col("cell_id").isin(probes["cell_id"].unique().to_pylist())
    )
    return _broadcast_scan(probes, candidates, matcher)


def scan_tiles(queries: DataFrame, documents: DataFrame, matcher: Matcher) -> DataFrame:
    """Return each query's top hits among the documents that share a ``cell_id`` with one of its rows.

    Each cell's queries and documents are hashed into blocks, and a tile pairs one query block with one document
    block, so a cell that is skewed on either side just produces more tiles. Both inputs are counted first, so
    they should be stored or checkpointed.
    """
    block_counts, num_tasks = _plan_tiles(queries, documents)

    def group_by_tile(
        df: DataFrame, key: str, side: str, other_side: str
    ) -> GroupedData:
        replicated = null_safe_join(df, block_counts, ["cell_id"]).selectExpr(
            *df.columns,
            f"pmod(xxhash64({key}, 'block'), {side}_blocks) AS {side}_block",
            f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
        )
        return replicated.repartition(num_tasks, *_TILE_KEYS).groupBy(*_TILE_KEYS)

    def match_tile(tile_queries: pa.Table, tile_documents: pa.Table) -> pa.Table:
        hits = list(matcher.best_hits(tile_queries, tile_documents.to_batches()))
        return pa.Table.from_batches(hits) if hits else pa.table({})

    query_tiles = group_by_tile(queries, "query_id", "query", "document")
    document_tiles = group_by_tile(documents, "article_id", "document", "query")
    return _merge_top_hits(
        query_tiles.cogroup(document_tiles).applyInArrow(match_tile, matcher.hit_schema)
    )


def _broadcast_scan(
    queries: pa.Table, documents: DataFrame, matcher: Matcher
) -> DataFrame:
    broadcast_queries = documents.sparkSession.sparkContext.broadcast(queries)

    def match_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_id, cell_batches in groupby(
            _split_by_cell(batches), lambda batch: batch["cell_id"][0].as_py()
        ):
            cell_queries = broadcast_queries.value.filter(
                pc.equal(broadcast_queries.value["cell_id"], cell_id)
            )
            yield from matcher.best_hits(cell_queries, cell_batches)

    return _merge_top_hits(documents.mapInArrow(match_cells, matcher.hit_schema))


def _split_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        boundaries = np.flatnonzero(np.diff(batch["cell_id"].to_numpy())) + 1
        yield from (
            batch[start:stop] for start, stop in pairwise([0, *boundaries, len(batch)])
        )


def _plan_tiles(queries: DataFrame, documents: DataFrame) -> tuple[DataFrame, int]:
    """Return the query and document block counts for each cell, and the number of tasks to use."""
    combined = queries.selectExpr("cell_id", "true AS is_query").union(
        documents.selectExpr("cell_id", "false")
    )
    cell_sizes = checkpointed(
        combined.groupBy("cell_id")
        .agg(
            F.expr("count_if(is_query) AS queries"),
            F.expr("count_if(NOT is_query) AS documents"),
        )
        .filter("queries > 0 AND documents > 0")
    )
    totals = cell_sizes.selectExpr(
        "sum(double(queries) * documents)", "sum(queries + documents)"
    ).first()
    num_comparisons, num_rows = (int(total or 0) for total in totals)
    num_cores = queries.sparkSession.sparkContext.defaultParallelism
    block_rows = min(
        max(
            math.isqrt(num_comparisons // (num_cores * _TILES_PER_CORE)), MIN_TILE_ROWS
        ),
        MAX_TILE_ROWS,
    )
    block_counts = cell_sizes.select(
        "cell_id",
        *(F.ceil(F.col(side) / block_rows) for side in ("queries", "documents")),
    )
    # Adaptive query execution would size tasks by bytes, but a tile's cost depends on its number of comparisons.
    num_tasks = max(
        num_cores, num_comparisons // _COMPARISONS_PER_TASK, num_rows // _ROWS_PER_TASK
    )
    return (
        broadcast_if_small(
            block_counts.toDF("cell_id", "query_blocks", "document_blocks")
        ),
        num_tasks,
    )


def _merge_top_hits(hits: DataFrame) -> DataFrame:
    return top_n_per_key(
        hits, ["query_id"], [F.desc_nulls_last("score"), "article_id"], MAX_HITS
    )
