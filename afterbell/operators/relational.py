"""Relational schema and constraints that tables must satisfy before they are served from a database."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.functions.text import stable_uuid
from afterbell.operators.constraints import (
    Check,
    ForeignKey,
    Unique,
    decimal_range,
    max_length,
    not_null,
)
from afterbell.operators.dedup import keep_earliest
from afterbell.operators.joins import null_safe_join
from afterbell.operators.unions import union_with_table_name, union_all

# Not-null, length, decimal precision and uniqueness constraints for each table.
_PRICE_COLUMNS = ("open", "high", "low", "close")
_TICKER_LENGTH_CHECK = max_length("ticker", 10)
_EMAIL_LENGTH_CHECK = max_length("user_email", 255)
RULES = {
    "companies": (
        _TICKER_LENGTH_CHECK,
        not_null("name"),
        max_length("name", 255),
        max_length("exchange", 20),
        max_length("sic_description", 180),
        decimal_range("market_cap", 20, 2),
    ),
    "price_snapshots": (
        _TICKER_LENGTH_CHECK,
        *(decimal_range(price, 12, 4) for price in _PRICE_COLUMNS),
    ),
    "news_articles": (
        _TICKER_LENGTH_CHECK,
        not_null("published_ts"),
        max_length("title", 512),
        max_length("publisher_name", 120),
    ),
    "watchlists": (
        _TICKER_LENGTH_CHECK,
        _EMAIL_LENGTH_CHECK,
        not_null("watchlist"),
        max_length("watchlist", 120),
        Unique("ticker", within=("user_email", "watchlist")),
    ),
    "research_notes": (_TICKER_LENGTH_CHECK, _EMAIL_LENGTH_CHECK, not_null("note")),
    "analysis_reports": (
        _TICKER_LENGTH_CHECK,
        _EMAIL_LENGTH_CHECK,
        not_null("report_text"),
        max_length("agent_model", 80),
    ),
}

# Watchlists may contain any ticker, so they have no foreign key to companies.
COMPANY_FOREIGN_KEYS = tuple(
    ForeignKey(child, "ticker", "raw_companies", "ticker")
    for child in (
        "raw_price_snapshots",
        "raw_news_articles",
        "research_notes",
        "analysis_reports",
    )
)
COMPANY_TABLES = ("raw_companies", *(key.child for key in COMPANY_FOREIGN_KEYS))

USER_FOREIGN_KEYS = (
    ForeignKey("lists", "user_id", "users", "id"),
    ForeignKey("list_tickers", "list_id", "lists", "id"),
    ForeignKey("research_notes", "user_id", "users", "id"),
    ForeignKey("analysis_reports", "user_id", "users", "id"),
)

# Unique keys and foreign keys of the eight model tables.
MODEL_UNIQUE_KEYS = {
    "companies": ("ticker",),
    "price_snapshots": ("ticker", "snapshot_date"),
    "news_articles": ("article_id",),
    "users": ("id",),
    "watchlists": ("id",),
    "watchlist_tickers": ("list_id", "ticker"),
    "research_notes": ("id",),
    "analysis_reports": ("id",),
}
_COMPANY_CHILD_TABLES = (
    "price_snapshots",
    "news_articles",
    "research_notes",
    "analysis_reports",
)
MODEL_FOREIGN_KEYS = (
    *(
        ForeignKey(child, "ticker", "companies", "ticker")
        for child in _COMPANY_CHILD_TABLES
    ),
    *(
        ForeignKey(child, "user_id", "users", "id")
        for child in ("watchlists", "research_notes", "analysis_reports")
    ),
    ForeignKey("watchlist_tickers", "list_id", "watchlists", "id"),
)
# The column that identifies a row in reports, for tables that do not use id.
_ROW_KEYS = {
    "companies": "ticker",
    "price_snapshots": "snapshot_date",
    "news_articles": "article_id",
    "users": "user_email",
    "watchlists": "watchlist",
}
_RULE_ORDER = ("not_null", "max_length", "decimal_range")


def normalize_user_tables(user_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Normalize the three flat user tables into five: users, lists, list tickers, notes and reports.

    User and list ids are derived from natural keys, so foreign keys can be computed without a join. Every row
    also keeps the ``user_email`` of its owner.
    """
    user_id = stable_uuid("'user'", "user_email")
    list_id = _list_id()
    emails = union_all(
        df.select("user_email") for df in user_tables.values()
    ).distinct()
    entries = user_tables["watchlists"].filter("watchlist IS NOT NULL")
    lists = entries.select("user_email", "watchlist").distinct()
    list_tickers = entries.select("user_email", "watchlist", "ticker").distinct()
    return {
        "users": emails.withColumn("id", user_id),
        "lists": lists.withColumns({"id": list_id, "user_id": user_id}),
        "list_tickers": list_tickers.select(
            list_id.alias("list_id"), "ticker", "user_email"
        ),
        "research_notes": user_tables["research_notes"].withColumn("user_id", user_id),
        "analysis_reports": user_tables["analysis_reports"].withColumn(
            "user_id", user_id
        ),
    }


def validate_rows(sources: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Add a validation ``outcome`` to the six tables in ``RULES`` and return them keyed by model table name.

    In order of precedence, the outcome is the first rule type violated, no_company if the referenced company is
    not loaded, duplicate if the row repeats an earlier watchlist entry, or loaded.
    """
    validated = {
        name: sources[name].withColumn("outcome", _first_violation(rules))
        for name, rules in RULES.items()
    }

    def flag_unmatched(
        df: DataFrame, reference: DataFrame, join_key: str, reason: str
    ) -> DataFrame:
        joined = null_safe_join(
            df,
            reference.select(join_key, F.lit(True).alias("_allowed")),
            [join_key],
            "left",
        )
        outcome = F.when(
            F.expr("outcome = 'loaded' AND _allowed IS NULL"), reason
        ).otherwise(F.col("outcome"))
        return joined.withColumn("outcome", outcome).drop("_allowed")

    for name in _COMPANY_CHILD_TABLES:
        validated[name] = flag_unmatched(
            validated[name],
            _filter_valid_rows(validated["companies"]),
            "ticker",
            "no_company",
        )
    entries = validated.pop("watchlists")
    deduplicated = keep_earliest(
        _filter_valid_rows(entries),
        ["user_email", "watchlist", "ticker"],
        "added_at",
        "id",
    )
    return validated | {
        "watchlist_tickers": flag_unmatched(entries, deduplicated, "id", "duplicate")
    }


def build_model_tables(validated: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the eight model tables from valid rows, casting amounts to decimal and deriving users and watchlists."""
    valid_tables = {name: _filter_valid_rows(df) for name, df in validated.items()}
    entries = valid_tables["watchlist_tickers"]
    content_table_names = ("research_notes", "analysis_reports")
    user_tables = normalize_user_tables(
        {"watchlists": entries}
        | {name: valid_tables[name] for name in content_table_names}
    )
    price_casts = {
        price: F.col(price).cast("decimal(12, 4)") for price in _PRICE_COLUMNS
    }
    return {
        "companies": valid_tables["companies"].withColumn(
            "market_cap", F.col("market_cap").cast("decimal(20, 2)")
        ),
        "price_snapshots": valid_tables["price_snapshots"].withColumns(price_casts),
        "news_articles": valid_tables["news_articles"],
        "users": user_tables["users"],
        "watchlists": user_tables["lists"],
        "watchlist_tickers": entries.withColumn("list_id", _list_id()),
        **{name: user_tables[name] for name in content_table_names},
    }


def build_quarantine(validated: Mapping[str, DataFrame]) -> DataFrame:
    """Return rejected rows, with the rejection reason in ``outcome`` and the full row as JSON in ``record``."""
    record = "to_json(struct(* EXCEPT (outcome))) AS record"
    rejected = {
        name: df.filter("outcome != 'loaded'").selectExpr("*", record)
        for name, df in validated.items()
    }
    return list_row_keys(rejected, "outcome", "record")


def list_row_keys(
    tables: Mapping[str, DataFrame], *extra_columns: Column | str
) -> DataFrame:
    """Return ``table_name``, ``row_key``, ``ticker``, ``user_email`` and ``extra_columns`` for every input row."""

    def select_keys(name: str, df: DataFrame) -> DataFrame:
        owner_columns = (
            key if key in df.columns else F.expr(f"string(NULL) AS {key}")
            for key in ("ticker", "user_email")
        )
        return df.select(
            F.col(_ROW_KEYS.get(name, "id")).cast("string").alias("row_key"),
            *owner_columns,
            *extra_columns,
        )

    return union_with_table_name(
        {name: select_keys(name, df) for name, df in tables.items()}
    )


def _first_violation(rules: tuple[Check | Unique, ...]) -> Column:
    checks = [
        rule
        for kind in _RULE_ORDER
        for rule in rules
        if isinstance(rule, Check) and rule.rule == kind
    ]
    return F.coalesce(
        *(F.when(F.expr(check.broken_if), check.rule) for check in checks),
        F.lit("loaded"),
    )


def _filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter("outcome = 'loaded'").drop("outcome")


def _list_id() -> Column:
    return stable_uuid("'list'", "user_email", "watchlist")
