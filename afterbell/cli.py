"""Command-line interface: ``python -m afterbell <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql.streaming import StreamingQuery

from afterbell.functions.models import Encoder
from afterbell.functions.onnx_encoder import onnx_encoder
from afterbell.operators.relational import COMPANY_TABLES
from afterbell.operators.unions import union_all
from afterbell.operators.workspace import USER_TABLES
from afterbell.plans.bronze import dedup_raw_tables
from afterbell.plans.changes import capture_feed
from afterbell.plans.daily import refresh_lake, refresh_search
from afterbell.plans.deletes import delete_untracked_companies
from afterbell.plans.gold import backfill_history
from afterbell.plans.models import (
    current_encoder,
    fill_sentiment,
    load_encoder,
    train_encoder,
)
from afterbell.plans.registry import current_registry, load_registry, set_tracking
from afterbell.plans.reports import logger
from afterbell.plans.research import ResearchTables, answer_read_calls
from afterbell.plans.workspace import capture_write_calls
from afterbell.queries.catalog import QUERIES
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.session import build_session
from afterbell.sources.inbox import read_posted_calls
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import LAYERS, Lake, with_run_columns_for_version
from afterbell.sources.landing import read_responses, stream_responses
from afterbell.streaming.bronze import stream_ingest
from afterbell.streaming.changes import stream_daily_counts, stream_events
from afterbell.streaming.news import stream_index, stream_sentiment
from afterbell.streaming.prices import stream_latest_prices
from afterbell.streaming.watchlists import stream_watchlist_calls

# Maps each streaming job name to its source table and the function that starts it.
STREAMS: dict[str, tuple[str, Callable[..., StreamingQuery]]] = {
    "ingest": ("feed_responses", stream_ingest),
    "events": ("change_feed", stream_events),
    "change-counts": ("change_feed", stream_daily_counts),
    "prices": ("raw_price_snapshots", stream_latest_prices),
    "sentiment": ("raw_news_articles", stream_sentiment),
    "index": ("raw_news_articles", stream_index),
    "watchlists": ("tool_calls", stream_watchlist_calls),
}

_SHARED_ARGUMENTS = {
    "--input": {"required": True, "help": "the folder of input tables"},
    "--lake": {"required": True, "help": "the root folder of the stored tables"},
    "--landing": {
        "help": "a folder of JSON Lines responses to ingest instead of the input's"
    },
    "--encoder": {
        "nargs": 3,
        "metavar": ("NAME", "ONNX", "TOKENIZER"),
        "help": "a pretrained encoder and its files",
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "table": {
        "choices": [table for tables in LAYERS.values() for table in tables],
        "metavar": "table",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query and show its first rows or write the full result to Parquet."""
    result_df = QUERIES[options.name](build_session(options.master), options.input)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.rows)


def _load_registry(options: argparse.Namespace) -> None:
    """Overwrite the lake's registry with the input ticker list."""
    load_registry(
        _open_lake(options), _open_inputs(options).read("ticker_config"), Run.now()
    )


def _track(options: argparse.Namespace) -> None:
    """Enable or disable tracking for a sector, a ticker or the whole registry."""
    set_tracking(
        _open_lake(options), options.state == "on", options.sector, options.ticker
    )


def _refresh(options: argparse.Namespace) -> None:
    """Run the daily job. To resume an interrupted run, pass the same run time."""
    spark = build_session(options.master)
    encoder = _resolve_encoder(options)
    responses_df = read_responses(spark, options.landing) if options.landing else None
    refresh_lake(
        spark,
        options.input,
        options.lake,
        options.run_time,
        encoder,
        responses_df,
        options.rebuild_index,
    )


def _capture_changes(options: argparse.Namespace) -> None:
    """Log the input change feed records newer than each watermark. Use a separate lake from the daily job's."""
    inputs = _open_inputs(options)
    lake = _open_lake(options)
    lake.adopt(inputs, "cdf_watermarks")
    capture_feed(lake, inputs.read("change_feed"), Run.now())


def _backfill_history(options: argparse.Namespace) -> None:
    """Backfill the ticker summary for every trading day in a refreshed lake."""
    lake = _open_lake(options)
    backfill_history(
        lake,
        lake.read("price_snapshots"),
        lake.read("raw_companies"),
        lake.read("news_articles"),
    )


def _train_encoder(options: argparse.Namespace) -> None:
    """Train a text encoder on a refreshed lake's corpus and rebuild the search index to use it."""
    lake = _open_lake(options)
    corpus = lake.table("news_for_search")
    train_encoder(lake, corpus.read())
    refresh_search(
        lake, Run.at(corpus.notes()["run_time"]), load_encoder(lake), rebuild=True
    )


def _fill_sentiment(options: argparse.Namespace) -> None:
    """Train a sentiment model on a refreshed lake's articles and predict a label for each article."""
    lake = _open_lake(options)
    fill_sentiment(lake, lake.read("news_articles"), options.test_from)


def _answer_calls(options: argparse.Namespace) -> None:
    """Answer the logged read requests from a refreshed lake."""
    inputs = _open_inputs(options)
    lake = _open_lake(options)
    vectors_df = (
        inputs.read("article_vectors") if inputs.has("article_vectors") else None
    )
    tables = ResearchTables.stored(
        lake, current_registry(lake, inputs), vectors_df, _resolve_encoder(options)
    )
    answer_read_calls(lake, tables, inputs.read("tool_calls"))


def _apply_calls(options: argparse.Namespace) -> None:
    """Apply watchlist, note and report requests from the call log and the lake's inbox, and log the changes."""
    inputs = _open_inputs(options)
    lake = _open_lake(options)
    lake.adopt(inputs, *USER_TABLES)
    logged_call_dfs = [inputs.read("tool_calls")] if inputs.has("tool_calls") else []
    capture_write_calls(
        lake,
        union_all([*logged_call_dfs, read_posted_calls(lake)]),
        options.model,
        Run.now(),
    )


def _stream(options: argparse.Namespace) -> None:
    """Stream an input table until all available data is processed, or indefinitely if an interval is set."""
    inputs = _open_inputs(options)
    lake = _open_lake(options)
    source_table, start = STREAMS[options.name]
    use_landing = options.landing and start is stream_ingest
    source_df = (
        stream_responses(lake.spark, options.landing)
        if use_landing
        else inputs.stream(source_table)
    )
    if start is stream_ingest:
        lake.adopt(inputs, *RAW_KEYS)
        start = partial(start, registry=current_registry(lake, inputs))
    elif start is stream_index:
        start = partial(start, encoder=_resolve_encoder(options))
    elif start is stream_watchlist_calls:
        lake.adopt(inputs, "watchlists")
    start(source_df, lake=lake, interval=options.interval).awaitTermination()


def _clear_backlog(options: argparse.Namespace) -> None:
    """Deduplicate the raw tables, keeping the earliest ingested row for each key."""
    logger.info(
        "The versions before the cleanup are %s", dedup_raw_tables(_open_lake(options))
    )


def _delete_untracked(options: argparse.Namespace) -> None:
    """Delete the companies that the lake's registry no longer tracks, with their bars, news, notes and reports."""
    lake = _open_lake(options)
    delete_untracked_companies(
        lake, lake.read_all(*COMPANY_TABLES), lake.read("ticker_config")
    )


def _show(options: argparse.Namespace) -> None:
    """Show the first rows of a stored table or report."""
    table = _open_lake(options).table(options.table)
    version = options.version or table.version()
    with_run_columns_for_version(table, version, table.read(version)).show(options.rows)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the stored tables."""
    lake = _open_lake(options)
    lake.create_views()
    lake.spark.sql(options.query).show(options.rows)


def _restore(options: argparse.Namespace) -> None:
    """Restore a table to an earlier version."""
    _open_lake(options).table(options.table).restore(options.version)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table into fewer files."""
    _open_lake(options).table(options.table).compact()


def _resolve_encoder(options: argparse.Namespace) -> Encoder:
    lake = _open_lake(options)
    return (
        onnx_encoder(lake.spark, *options.encoder)
        if options.encoder
        else current_encoder(lake)
    )


def _open_inputs(options: argparse.Namespace) -> Inputs:
    return Inputs(build_session(options.master), options.input)


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(build_session(options.master), options.lake)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="afterbell", description="End-of-day market analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, handler: Callable[[argparse.Namespace], None], *shared_args: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for argument in shared_args:
            subparser.add_argument(argument, **_SHARED_ARGUMENTS[argument])
        return subparser

    add("list", _list)
    query = add("query", _query, "--input", "--rows")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--output", help="a new folder to write the result to, as Parquet"
    )

    add("load-registry", _load_registry, "--input", "--lake")
    track = add("track", _track, "--lake")
    track.add_argument("state", choices=("on", "off"))
    track.add_argument("--sector")
    track.add_argument("--ticker")

    refresh = add("refresh", _refresh, "--input", "--lake", "--landing", "--encoder")
    refresh.add_argument(
        "--rebuild-index",
        action="store_true",
        help="encode everything anew, as for another encoder",
    )
    refresh.add_argument(
        "--run-time", required=True, type=Run.at, help="an ISO 8601 date or time"
    )
    add("capture-changes", _capture_changes, "--input", "--lake")
    add("backfill-history", _backfill_history, "--lake")
    add("train-encoder", _train_encoder, "--lake")
    sentiment = add("fill-sentiment", _fill_sentiment, "--lake")
    sentiment.add_argument(
        "--test-from",
        required=True,
        type=date.fromisoformat,
        help="the first day to hold out",
    )

    add("answer-calls", _answer_calls, "--input", "--lake", "--encoder")
    apply_calls = add("apply-calls", _apply_calls, "--input", "--lake")
    apply_calls.add_argument(
        "--model", required=True, help="the name of the model that wrote the reports"
    )

    stream = add("stream", _stream, "--input", "--lake", "--landing", "--encoder")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--interval", help="the time between batches, such as '5 minutes'"
    )

    add("show", _show, "table", "--lake", "--rows").add_argument(
        "--version", type=int, help="an earlier version"
    )
    add("sql", _sql, "--lake", "--rows").add_argument("query")
    add("restore", _restore, "table", "--lake").add_argument(
        "--version", required=True, type=int
    )
    add("compact", _compact, "table", "--lake")
    add("clear-backlog", _clear_backlog, "--lake")
    add("delete-untracked", _delete_untracked, "--lake")
    return parser
