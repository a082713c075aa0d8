"""Log job reports and persist them in the lake, where each run adds a table version."""

import logging
from typing import Any

from pyspark.sql import DataFrame

from afterbell.sources.lake import Lake

logger = logging.getLogger("afterbell")

_MAX_LOGGED_ROWS = 100


def store_report(lake: Lake, name: str, report: DataFrame, **notes: Any) -> DataFrame:
    """Overwrite a table in the ``reports`` layer, then log and return the stored report."""
    lake.table(name).replace(report, **notes)
    stored_report = lake.read(name)
    log_report(name.replace("_", " ").capitalize(), stored_report)
    return stored_report


def log_report(title: str, report: DataFrame) -> None:
    """Log the first rows of a report at INFO level."""
    if not logger.isEnabledFor(logging.INFO):
        return
    rows = report.take(_MAX_LOGGED_ROWS + 1)
    lines = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows[:_MAX_LOGGED_ROWS]
    ]
    if len(rows) > _MAX_LOGGED_ROWS:
        lines.append("and more")
    logger.info("%s:\n  %s", title, "\n  ".join(lines or ["none"]))
