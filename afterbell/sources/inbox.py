"""A file-based queue in the lake that holds write requests for a job to apply. Supports concurrent writers."""

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame

from afterbell.schemas import INPUT_SCHEMAS
from afterbell.sources.files import Folder
from afterbell.sources.lake import Lake


def post_call(lake: Lake, call: Mapping[str, object]) -> None:
    """Write one ``tool_calls`` record, with an optional ``model`` field, to its own JSON file in the inbox."""
    payload = json.dumps(call, default=datetime.isoformat)
    Folder(lake.spark, lake.path("inbox")).publish_text(
        f"{call['call_id']}.json", payload
    )


def read_posted_calls(lake: Lake) -> DataFrame:
    """Read all calls in the inbox. Processed calls are retained because applying a call is idempotent."""
    paths = [lake.path("inbox")] if Folder(lake.spark, lake.root).names("inbox") else []
    return lake.spark.read.schema(f"{INPUT_SCHEMAS['tool_calls']}, model string").json(
        paths
    )
