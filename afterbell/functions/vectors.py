"""Expressions over embedding columns."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from afterbell.functions.matrices import rowwise_dot, to_matrix, normalize_rows

MODEL_DIMENSIONS = 64


def is_valid_vector(vector_col: str, dimensions: int = MODEL_DIMENSIONS) -> Column:
    """Check whether a vector has exactly ``dimensions`` finite, non-null values that are not all zero.

    This avoids ``forall``, which Spark interprets element by element. It relies on NaN comparing greater than
    any number, and on ``array_contains`` returning null rather than false if an element is null.
    """
    return F.expr(
        f"""(array_size({vector_col}) = {dimensions:d}
            AND NOT array_contains({vector_col}, float('-inf'))
            AND array_max({vector_col}) < float('inf')
            AND (array_max({vector_col}) > 0 OR array_min({vector_col}) < 0)) IS TRUE"""
    )


def fingerprint(vector_col: str) -> Column:
    """Return a 128-bit hash of a vector as a string."""
    return F.expr(
        f"hex(xxhash64({vector_col})) || '-' || hex(xxhash64('second half', {vector_col}))"
    )


def cosine_similarity(left: Column, right: Column) -> Column:
    """Compute the cosine similarity of two valid vectors in double precision, or null if either is null."""

    def compute_similarities(left_batch: pa.Array, right_batch: pa.Array) -> pa.Array:
        non_null = pc.and_(left_batch.is_valid(), right_batch.is_valid())
        scores = rowwise_dot(
            *(
                normalize_rows(to_matrix(side.filter(non_null)))
                for side in (left_batch, right_batch)
            )
        )
        return pc.replace_with_mask(
            pa.nulls(len(non_null), pa.float64()), non_null, pa.array(scores)
        )

    return F.arrow_udf(compute_similarities, DoubleType())(left, right)


def vector_sum(vector_col: str, dimensions: int) -> Column:
    """Aggregate a vector column into its element-wise sum."""
    return F.expr(
        f"array({', '.join(f'sum({vector_col}[{index}])' for index in range(dimensions))})"
    )
