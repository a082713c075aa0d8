"""Parse landed API responses into raw (bronze) rows.

Payload fields are read as strings and cast afterwards, because the feeds send numbers as ``3``,
``3.0`` or ``"3"``. Every row keeps its full payload element in ``raw_json`` and its source ``response_id``.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.numbers import parse_double, parse_long
from afterbell.functions.payloads import is_json_object, results_array, results_object
from afterbell.operators.dedup import keep_earliest, keep_latest
from afterbell.operators.joins import null_safe_join
from afterbell.operators.registry import active_tickers
from afterbell.schemas import RAW_KEYS

PROFILE_FIELDS = """
    name string, primary_exchange string, market_cap string, description string, homepage_url string,
    total_employees string, list_date string, sic_code string, sic_description string, locale string,
    currency_name string, active string, type string"""
BAR_FIELDS = (
    "o string, h string, l string, c string, v string, vw string, n string, t string"
)
ARTICLE_FIELDS = """
    id string, title string, author string, published_utc string, article_url string, description string,
    keywords string, publisher struct<name: string>, insights array<string>"""


def ingest_companies(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse usable company profile responses for active tickers into one row per response."""
    profiles = _explode_results(responses, registry, "companies", PROFILE_FIELDS)
    return _select_raw_columns(
        profiles,
        "name",
        F.expr("primary_exchange AS exchange"),
        F.nullif(parse_double(F.col("market_cap")), F.lit(0.0)).alias("market_cap"),
        "description",
        "homepage_url",
        parse_long(F.col("total_employees")).alias("total_employees"),
        F.regexp_substr("list_date", F.lit(r"^\d{4}-\d\d-\d\d\z"))
        .try_cast("date")
        .alias("list_date"),
        F.regexp_replace("sic_code", r"^(\d+)\.0+\z", "$1").alias("sic_code"),
        "sic_description",
        "locale",
        "currency_name",
        # A missing flag defaults to true; an explicit null is treated as false.
        F.expr(
            "coalesce(try_cast(active AS boolean), NOT array_contains(json_object_keys(raw_json), 'active'))"
        ).alias("active"),
        "type",
    )


def ingest_prices(
    responses: DataFrame,
    registry: DataFrame,
    extra_fields: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse usable price responses for active tickers into one row per bar, with the run date as snapshot date.

    ``extra_fields`` maps additional bar fields to their data types. Values with a mismatched JSON type become null.
    """
    extra_fields = extra_fields or {}
    schema = ", ".join(
        [
            BAR_FIELDS,
            *(f"`{name}` {data_type}" for name, data_type in extra_fields.items()),
        ]
    )
    return _select_raw_columns(
        _explode_results(responses, registry, "prices", schema),
        F.expr("run_date AS snapshot_date"),
        parse_double(F.col("o")).alias("open"),
        parse_double(F.col("h")).alias("high"),
        parse_double(F.col("l")).alias("low"),
        parse_double(F.col("c")).alias("close"),
        parse_double(F.col("v")).alias("volume"),
        parse_double(F.col("vw")).alias("vwap"),
        parse_long(F.col("n")).alias("transactions"),
        parse_long(F.col("t")).alias("timestamp_ms"),
        *extra_fields,
    )


def ingest_news(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Parse usable news responses for active tickers into one row per article, with its first insight's sentiment."""
    return _select_raw_columns(
        _explode_results(responses, registry, "news", ARTICLE_FIELDS),
        F.expr("id AS article_id"),
        "title",
        "author",
        "published_utc",
        "article_url",
        "description",
        F.expr("if(json_array_length(keywords) IS NULL, '[]', keywords) AS keywords"),
        F.expr("publisher.name AS publisher_name"),
        F.expr(
            "from_json(get(insights, 0), 'sentiment string').sentiment AS sentiment"
        ),
    )


@dataclass(frozen=True)
class Feed:
    """A feed's response parser and the target table that its rows are merged into.

    With ``newest_wins``, a later record for a key overwrites the earlier one. Otherwise the earliest is kept.
    """

    name: str
    table: str
    parse: Callable[[DataFrame, DataFrame], DataFrame]
    newest_wins: bool

    @property
    def keys(self) -> tuple[str, ...]:
        """The natural key of the feed's table."""
        return RAW_KEYS[self.table]

    def batch(self, responses: DataFrame, registry: DataFrame) -> DataFrame:
        """Parse the responses and deduplicate the rows by natural key."""
        deduplicate = keep_latest if self.newest_wins else keep_earliest
        parsed = self.parse(responses, registry)
        return deduplicate(
            parsed, self.keys, "ingested_at", "response_id", "result_index"
        ).drop("result_index")


COMPANIES = Feed("companies", "raw_companies", ingest_companies, newest_wins=True)
PRICES = Feed("prices", "raw_price_snapshots", ingest_prices, newest_wins=True)
NEWS = Feed("news", "raw_news_articles", ingest_news, newest_wins=False)
FEEDS = (COMPANIES, PRICES, NEWS)


def extend_price_feed(**extra_fields: str) -> Feed:
    """Return the price feed with additional bar fields as columns, e.g. ``extend_price_feed(otc="boolean")``."""
    return replace(PRICES, parse=partial(ingest_prices, extra_fields=extra_fields))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace each response's body with its parsed ``results`` and ``outcome``.

    All functions in this module accept raw or parsed responses, so a job can read and parse the bodies once.
    """
    if "body" not in responses.columns:
        return responses
    body, feed = F.col("body"), F.col("feed")
    results = F.when(feed == COMPANIES.name, results_object(body)).otherwise(
        results_array(body)
    )
    outcome = (
        F.when(
            feed.isNull() | ~feed.isin([known_feed.name for known_feed in FEEDS]),
            "unknown_feed",
        )
        .when(F.expr("status IS DISTINCT FROM 200"), "bad_status")
        .when(
            F.array_size("results") >= F.when(feed == NEWS.name, 0).otherwise(1),
            "usable",
        )
        .when(is_json_object(body), "no_results")
        .otherwise("bad_body")
    )
    return (
        responses.withColumn("results", results)
        .withColumn("outcome", outcome)
        .drop("body")
    )


def classify_responses(responses: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each distinct response with its outcome (``usable`` or the first skip reason) and result count."""
    # Classify before deduplicating to avoid shuffling the response bodies.
    columns = (
        "response_id",
        "feed",
        "ticker",
        "run_date",
        "outcome",
        "array_size(results) AS result_count",
    )
    classified = parse_responses(responses).selectExpr(*columns).distinct()
    tracked_tickers = active_tickers(registry).withColumn("tracked", F.lit(True))
    return null_safe_join(classified, tracked_tickers, ["ticker"], "left").selectExpr(
        "response_id",
        "feed",
        "ticker",
        "run_date",
        "if(outcome = 'usable' AND tracked IS NULL, 'inactive_ticker', outcome) AS outcome",
        "if(outcome = 'usable' AND tracked, result_count, 0) AS result_count",
    )


def _explode_results(
    responses: DataFrame, registry: DataFrame, feed: str, schema: str
) -> DataFrame:
    """Explode ``results`` into one row per element, with the response's columns and the element's parsed fields."""
    successful = parse_responses(responses).filter(
        (F.col("feed") == feed) & (F.col("status") == 200)
    )
    tracked_responses = null_safe_join(
        successful, active_tickers(registry), ["ticker"], "left_semi"
    )
    exploded = tracked_responses.select(
        "*", F.posexplode_outer("results").alias("result_index", "raw_json")
    )
    # With an inner explode, Catalyst would infer a non-empty filter on results and parse each body twice.
    exploded = exploded.filter("result_index IS NOT NULL")
    return exploded.withColumn("fields", F.from_json("raw_json", schema)).select(
        "*", "fields.*"
    )


def _select_raw_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    return df.select(
        "batch_id",
        "run_date",
        "ticker",
        *columns,
        "raw_json",
        "ingested_at",
        "response_id",
        "result_index",
    )
