"""Load the ticker registry and enable or disable ticker tracking."""

from functools import partial

from pyspark.sql import DataFrame

from afterbell.operators.registry import list_tickers, seed_registry, set_active
from afterbell.plans.reports import store_report
from afterbell.run import Run
from afterbell.session import run_concurrently
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import Lake


def load_registry(lake: Lake, tickers: DataFrame, run: Run) -> None:
    """Overwrite the registry with the given tickers. Raise ``ValueError`` if any ticker or active flag is null."""
    if not tickers.filter("ticker IS NULL OR active IS NULL").isEmpty():
        raise ValueError("every registry row needs a ticker and an active flag")
    table = lake.table("ticker_config")
    table.create_if_missing()
    table.replace(seed_registry(tickers, run))
    registry = table.read()
    run_concurrently(
        lake.spark,
        [
            partial(
                store_report,
                lake,
                "active_tickers",
                list_tickers(registry, active=True),
            ),
            partial(
                store_report,
                lake,
                "inactive_tickers",
                list_tickers(registry, active=False),
            ),
        ],
    )


def set_tracking(
    lake: Lake, active: bool, sector: str | None = None, ticker: str | None = None
) -> None:
    """Enable or disable tracking for a sector or ticker, or for all tickers if neither is given."""
    table = lake.table("ticker_config")
    if not table.exists():
        raise FileNotFoundError(f"no registry has been loaded into {lake.root}")
    table.replace(set_active(table.read(), active, sector, ticker))


def current_registry(lake: Lake, inputs: Inputs) -> DataFrame:
    """Read the registry from the lake, falling back to the inputs if none has been loaded."""
    return (
        lake.read("ticker_config")
        if lake.table("ticker_config").exists()
        else inputs.read("ticker_config")
    )
