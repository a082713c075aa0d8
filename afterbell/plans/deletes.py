"""Cascading deletes of companies and users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from afterbell.operators.constraints import cascade_delete
from afterbell.operators.registry import untracked_tickers
from afterbell.operators.relational import COMPANY_FOREIGN_KEYS, USER_FOREIGN_KEYS
from afterbell.plans.relational import store_and_verify
from afterbell.sources.lake import Lake


def delete_untracked_companies(
    lake: Lake, tables: Mapping[str, DataFrame], registry: DataFrame
) -> None:
    """Delete registered companies that are no longer active from the ``COMPANY_TABLES``.

    The parent table is written last, so a failure leaves no orphaned rows and a rerun completes the delete.
    """
    remaining = cascade_delete(
        tables, COMPANY_FOREIGN_KEYS, "raw_companies", untracked_tickers(registry)
    )
    companies = remaining.pop("raw_companies")
    lake.replace_all(remaining)
    lake.table("raw_companies").replace(companies)


def delete_idle_users(
    lake: Lake, model: Mapping[str, DataFrame], calls: DataFrame
) -> dict[str, DataFrame]:
    """Delete users with no calls from the ``normalize_user_tables`` output, then write, verify and return it."""
    idle_users = (
        model["users"]
        .select("user_email")
        .join(calls.select("user_email").distinct(), "user_email", "left_anti")
    )
    return store_and_verify(
        lake,
        cascade_delete(model, USER_FOREIGN_KEYS, "users", idle_users),
        USER_FOREIGN_KEYS,
        {},
    )
