"""Column expressions shared by the operators that run entirely in the JVM."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression referenced directly inside a lambda would be re-evaluated for each array element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested constant. It is sent to the JVM as one JSON string, which the optimiser folds into a literal."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))
