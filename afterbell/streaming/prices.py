"""Streaming updates to each ticker's latest valid price bar from new bars and corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.signals import NOTABLE_MOVE_PCT, return_pct
from afterbell.operators.gold import latest_price
from afterbell.operators.joins import restrict_to
from afterbell.operators.silver import VALID_BAR_CONDITION, dedup_bars
from afterbell.operators.unions import union_all
from afterbell.session import checkpointed
from afterbell.sources.lake import Lake
from afterbell.streaming.runner import coalesce_batch, start_stream, read_stream_state

_STREAM_NAME = "latest_prices"
_KEYS = ["ticker", "snapshot_date"]


def stream_latest_prices(
    bars: DataFrame, lake: Lake, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``latest_prices`` from a stream of raw bars.

    The state store holds the most recently ingested bar per ticker and day, and each micro-batch emits those for
    its keys. There is no watermark because corrections must be applied no matter how late they arrive.
    """
    deduped_df = bars.groupBy(*_KEYS).agg(
        F.max(F.struct("ingested_at", "open", "close")).alias("bar")
    )
    return start_stream(
        deduped_df.select(*_KEYS, "bar.*"),
        lake,
        _STREAM_NAME,
        partial(_apply_bars, lake),
        interval,
        "update",
    )


def _apply_bars(lake: Lake, winners: DataFrame, batch_number: int) -> None:
    """Upsert the latest bar for each ticker in a micro-batch of deduplicated bars.

    The rest of the state is read only if a correction invalidates a ticker's latest bar.
    """
    table = lake.table(_STREAM_NAME)
    bars = coalesce_batch(winners)
    if batch_number == 0:
        table.replace(latest_price(_compute_price_moves(bars)))
        return

    existing_df = checkpointed(table.lookup(bars, ["ticker"]))
    candidates = [
        existing_df.join(bars, _KEYS, "left_anti"),
        _compute_price_moves(bars),
    ]
    invalidated_df = checkpointed(
        existing_df.join(
            bars.filter(f"NOT ({VALID_BAR_CONDITION})"), _KEYS, "left_semi"
        )
    )
    if not invalidated_df.isEmpty():
        all_bars = union_all(
            [
                read_stream_state(lake, _STREAM_NAME, batch_number - 1).select(
                    "key.*", "value.max.*"
                ),
                bars,
            ]
        )
        candidates.append(
            _compute_price_moves(
                dedup_bars(restrict_to(all_bars, invalidated_df, ["ticker"]))
            )
        )
    table.update(latest_price(union_all(candidates)), deleted=invalidated_df)


def _compute_price_moves(bars: DataFrame) -> DataFrame:
    open_price = F.col("open")
    close_price = F.col("close")
    price_moves = bars.filter(VALID_BAR_CONDITION).select(
        *_KEYS,
        F.round(close_price, 4).alias("close"),
        return_pct(open_price, close_price).alias("daily_return_pct"),
        (close_price >= open_price).alias("is_up_day"),
    )
    return price_moves.withColumn(
        "flagged",
        F.coalesce(F.abs("daily_return_pct") >= NOTABLE_MOVE_PCT, F.lit(False)),
    )
