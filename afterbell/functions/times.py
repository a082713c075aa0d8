"""Timestamp and date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"^\d{4}-\d\d-\d\d"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d\d:\d\d"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or datetime, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would accept input such as ``2025`` or ``12:30``, and would apply the session time zone.
    """
    return F.transform(F.array(_to_extended_format(text)), _parse_extended)[0]


def _to_extended_format(text: Column) -> Column:
    """Trim ``text``, convert ISO 8601 basic format to extended, and replace a decimal comma with a point."""
    text = F.regexp_replace(F.trim(text), r"^(\d{4})(\d\d)(\d\d)(?!\d)", "$1-$2-$3")
    text = F.regexp_replace(text, rf"({_DATE_PATTERN}T\d\d)(\d\d)", "$1:$2")
    text = F.regexp_replace(text, rf"({_MINUTE_PATTERN})(\d\d)", "$1:$2")
    return F.regexp_replace(text, rf"({_MINUTE_PATTERN}:\d\d),", "$1.")


def _parse_extended(text: Column) -> Column:
    normalized = (
        F.when(text.rlike(rf"{_SECOND_PATTERN}{_TIMEZONE_PATTERN}\z"), text)
        .when(text.rlike(rf"{_SECOND_PATTERN}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"{_DATE_PATTERN}\z"), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.rlike(rf"{_MINUTE_PATTERN}\z"), F.concat(text, F.lit(":00Z")))
        .when(
            text.rlike(rf"{_MINUTE_PATTERN}{_TIMEZONE_PATTERN}\z"),
            F.regexp_replace(text, _MINUTE_PATTERN, "$0:00"),
        )
    )
    return normalized.try_cast("timestamp")


def parse_local_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string, ignoring any time zone offset."""
    return F.substring(_to_extended_format(text), 1, 10).try_cast("date")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
