"""Hierarchically split oversized vector index cells into subcells, entirely on the executors.

The resulting tree is a table with one row per subcell: its ``level``, ``parent``, ``cell_id``, ``centre``,
``size`` and ``spread``. It grows with the data, so it is always joined rather than collected to the driver.
"""

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afterbell.functions.centres import (
    select_probe_cells,
    estimate_effective_dimensions,
    find_nearest_centroids,
    init_centroids,
)
from afterbell.functions.matrices import to_matrix, to_vectors, normalize_rows
from afterbell.operators.joins import null_safe_join
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed

_MAX_FAN_OUT = 64
_SEEDS = 2048
_BLOCK_ROWS = 20_000


def split_large_cells(
    vectors: DataFrame, max_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split cells with over ``max_size`` distinct vectors; return the checkpointed vectors and the tree, if any.

    A cell can still exceed the limit only if its vectors have the same direction, as centroids cannot separate them.
    """
    leaf_vectors, levels = [], []
    for level in count():
        sizes = vectors.groupBy("cell_id").agg(
            F.count_distinct(F.xxhash64("embedding")).alias("distinct")
        )
        large_cells = checkpointed(sizes.filter(F.col("distinct") > max_size))
        centroids = checkpointed(
            _fit_subcell_centroids(vectors, large_cells, max_size, level)
        )
        if centroids.isEmpty():
            break
        parents = centroids.selectExpr("parent AS cell_id").distinct()
        leaf_vectors.append(null_safe_join(vectors, parents, ["cell_id"], "left_anti"))
        vectors = checkpointed(
            _apply_with_children(vectors, centroids, _assign_to_subcells)
        )
        stats = vectors.groupBy("cell_id").agg(
            F.expr("count(*) AS size"), F.expr("avg(pow(distance, 2)) AS error")
        )
        subcells = stats.join(centroids, "cell_id").withColumn(
            "spread", F.expr("sqrt(error / dimensions)")
        )
        levels.append(
            subcells.drop("error", "dimensions").withColumn("level", F.lit(level))
        )
    return union_all([*leaf_vectors, vectors]), (
        checkpointed(union_all(levels)) if levels else None
    )


def route_to_subcells(
    probes: DataFrame, tree: DataFrame, probe_margin: float
) -> DataFrame:
    """Replace each probe of a split cell with probes of its subcells that are within ``probe_margin``."""

    def select_subcells(queries: pa.Table, children: pa.Table) -> pa.Table:
        query_indices, child_indices = select_probe_cells(
            queries, children, probe_margin
        )
        return _replace_columns(
            queries.take(query_indices), cell_id=children["cell_id"].take(child_indices)
        )

    for level in range(tree.agg(F.max("level")).first()[0] + 1):
        probes, children = checkpointed(probes), tree.filter(F.col("level") == level)
        leaf_probes = null_safe_join(
            probes,
            children.selectExpr("parent AS cell_id").distinct(),
            ["cell_id"],
            "left_anti",
        )
        probes = leaf_probes.unionByName(
            _apply_with_children(probes, children, select_subcells)
        )
    return probes


def _fit_subcell_centroids(
    vectors: DataFrame, large_cells: DataFrame, max_size: int, level: int
) -> DataFrame:
    """Fit centroids on a sample of each large cell's distinct vectors, omitting cells that they would not split."""

    def fit(rows: pa.Table) -> pa.Table:
        sample = normalize_rows(to_matrix(rows.sort_by("lot")["embedding"]))
        centroids = init_centroids(
            sample, min(2 * rows["distinct"][0].as_py() // max_size, _MAX_FAN_OUT)
        )
        centroids = centroids[np.unique(find_nearest_centroids(sample, centroids))]
        columns = {
            "parent": np.full(len(centroids), rows["cell_id"][0].as_py(), np.int64),
            "number": np.arange(len(centroids)),
            "centre": to_vectors(centroids),
            "dimensions": np.full(
                len(centroids), estimate_effective_dimensions(sample, centroids)
            ),
        }
        return pa.table(columns)[: len(centroids) if len(centroids) > 1 else 0]

    cell_vectors = null_safe_join(
        vectors.select("cell_id", "embedding"), large_cells, ["cell_id"]
    )
    hashed = cell_vectors.withColumn(
        "lot", F.xxhash64("embedding", F.lit(level)) / 2.0**64 + 0.5
    )
    sample = hashed.filter(F.col("lot") <= _SEEDS / F.col("distinct")).distinct()
    schema = "parent bigint, number bigint, centre array<double>, dimensions double"
    centroids = sample.groupBy("cell_id").applyInArrow(fit, schema)
    return centroids.withColumn("cell_id", F.xxhash64("parent", "number")).drop(
        "number"
    )


def _apply_with_children(
    rows: DataFrame, children: DataFrame, step: Callable[..., pa.Table]
) -> DataFrame:
    """Cogroup bounded blocks of each parent cell's rows with its child cells, and apply ``step`` to each group."""
    rows = rows.withColumn("cell_id", F.col("cell_id").cast("bigint"))
    block_counts = rows.groupBy(F.col("cell_id").alias("parent")).agg(
        F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks")
    )
    block_counts = checkpointed(block_counts.join(children, "parent", "left_semi"))
    salted = null_safe_join(
        rows.withColumn("parent", F.col("cell_id")), block_counts, ["parent"]
    )
    salted = salted.withColumn(
        "block", F.pmod(F.xxhash64(*rows.drop("embedding").columns), F.col("blocks"))
    )
    replicated = children.join(block_counts, "parent").withColumn(
        "block", F.expr("explode(sequence(0L, blocks - 1))")
    )

    def process_block(block: pa.Table, child_cells: pa.Table) -> pa.Table:
        block = block.drop_columns(["parent", "blocks", "block"])
        return step(block, child_cells.sort_by("cell_id")) if len(block) else block

    left, right = (
        df.toDF(*df.columns).groupBy("parent", "block") for df in (salted, replicated)
    )
    return left.cogroup(right).applyInArrow(process_block, rows.schema)


def _assign_to_subcells(vectors: pa.Table, children: pa.Table) -> pa.Table:
    points = normalize_rows(to_matrix(vectors["embedding"]))
    centroids = to_matrix(children["centre"])
    child_indices = find_nearest_centroids(points, centroids)
    distance = pa.array(np.linalg.norm(points - centroids[child_indices], axis=1))
    return _replace_columns(
        vectors, cell_id=children["cell_id"].take(child_indices), distance=distance
    )


def _replace_columns(rows: pa.Table, **columns: pa.Array) -> pa.Table:
    return pa.table({name: columns.get(name, rows[name]) for name in rows.column_names})
