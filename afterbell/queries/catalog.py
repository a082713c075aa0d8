"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from afterbell.queries import (
    bronze,
    changes,
    gold,
    models,
    quality,
    registry,
    research,
    search,
    silver,
    streams,
    workspace,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        registry,
        bronze,
        silver,
        gold,
        research,
        search,
        models,
        changes,
        workspace,
        quality,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
