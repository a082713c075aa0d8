"""The daily pipeline, from landed responses to the gold tables, change log and search index."""

from collections.abc import Callable
from datetime import UTC
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from afterbell.functions.models import Encoder
from afterbell.operators.corpus import search_corpus
from afterbell.plans.bronze import ingest_responses, refresh_batch_report
from afterbell.plans.changes import capture_silver
from afterbell.plans.gold import rebuild_gold
from afterbell.plans.models import current_encoder
from afterbell.plans.registry import current_registry
from afterbell.plans.reports import logger, store_report
from afterbell.plans.search import (
    check_encoder,
    refresh_approximate_index,
    refresh_index,
)
from afterbell.plans.silver import refresh_silver, silver_sizes
from afterbell.run import Run
from afterbell.schemas import RAW_KEYS
from afterbell.session import run_concurrently
from afterbell.sources.files import Folder
from afterbell.sources.inputs import Inputs
from afterbell.sources.lake import PROFILE_PARTITION, Lake


def refresh_lake(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run: Run,
    encoder: Encoder | None = None,
    responses: DataFrame | None = None,
    rebuild_index: bool = False,
) -> Lake:
    """Refresh the lake in ``output_folder`` from ``responses``, which default to those in ``input_folder``.

    Missing raw tables are seeded from the input's raw tables, if any. The lake's registry takes precedence over
    the input's, and ``encoder`` defaults to the lake's encoder. A retry with the same run time skips the stages
    that an interrupted attempt completed. A rerun after a successful attempt executes every stage without
    creating duplicates.

    After the first run, only the days and keys affected by the responses are cleaned, diffed and indexed. The
    job fails fast if the encoder does not match the index's encoder, unless ``rebuild_index`` is set.
    """
    inputs = Inputs(spark, input_folder)
    lake = Lake(spark, output_folder)
    registry, encoder = current_registry(lake, inputs), encoder or current_encoder(lake)
    if not rebuild_index:
        check_encoder(lake.table("search_index"), encoder)

    def bronze() -> None:
        lake.adopt(inputs, *RAW_KEYS)
        ingest_responses(
            lake,
            inputs.read("feed_responses") if responses is None else responses,
            registry,
        )

    def silver() -> None:
        refresh_silver(lake, run)

    def changes() -> None:
        capture_silver(lake, run)

    def gold() -> None:
        prices, companies, news = map(
            lake.read, ("price_snapshots", "companies", "news_articles")
        )
        rebuild_gold(lake, prices, companies, news, registry, run)

    def search() -> None:
        refresh_search(lake, run, encoder, rebuild_index)

    def sizes() -> None:
        raw_counts = refresh_batch_report(lake).selectExpr(
            "table_name", "batch_rows AS row_count"
        )
        store_report(lake, "silver_sizes", silver_sizes(lake, raw_counts))

    attempt = _RunAttempt(
        Folder(spark, lake.path("runs", f"{run.time.astimezone(UTC):%Y%m%dT%H%M%S}"))
    )
    attempt.run(bronze)
    attempt.run(silver)
    run_concurrently(
        spark, [partial(attempt.run, stage) for stage in (gold, changes, search, sizes)]
    )
    attempt.finish()
    return lake


def refresh_search(
    lake: Lake, run: Run, encoder: Encoder, rebuild: bool = False
) -> None:
    """Sync the corpus and both indexes with the silver tables, covering all profiles and changed news partitions."""
    news = lake.table("news_articles")
    synced_versions = [
        lake.table(name).notes().get("news_version")
        for name in ("news_for_search", "search_index")
    ]
    partitions = None
    if not rebuild and None not in synced_versions:
        partitions = {
            PROFILE_PARTITION,
            *(
                day
                for version in synced_versions
                for day in news.changed_partitions(version)
            ),
        }
    corpus = search_corpus(
        news.read(partitions=partitions), lake.read("companies"), run
    )
    refresh_index(
        lake,
        corpus,
        encoder,
        rebuild,
        partitions,
        news_version=news.version(),
        run_time=run.time.isoformat(),
    )
    refresh_approximate_index(lake, encoder)


class _RunAttempt:
    """Tracks the first unfinished attempt of a run, writing a marker file for each completed stage."""

    def __init__(self, marker_folder: Folder) -> None:
        self._markers = marker_folder
        self._number = len(marker_folder.names("*-finished")) + 1

    def run(self, stage: Callable[[], None]) -> None:
        marker = f"{self._number}-{stage.__name__}"
        if self._markers.names(marker):
            logger.info("Stage %s was completed before the stop", stage.__name__)
            return
        stage()
        self._markers.publish_text(marker, "")
        logger.info("Stage %s is complete", stage.__name__)

    def finish(self) -> None:
        self._markers.publish_text(f"{self._number}-finished", "")
