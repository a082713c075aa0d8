"""Numeric parsing, and deterministic sums and means that do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
_LARGE_EXPONENT_PATTERN = r"[eE][+-]?\d{4}"


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, returning null unless it is a finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_long(text: Column) -> Column:
    """Parse ``text`` as a long, accepting forms like ``3.0`` and ``1.7E12``. Return null for non-integers."""
    number = text.try_cast("decimal(38,10)")
    # Even ``try_cast`` fails on input such as 1e-999999999, because it tries to expand every digit.
    return F.when(text.rlike(_LARGE_EXPONENT_PATTERN), None).when(
        number % 1 == 0, number.try_cast("bigint")
    )


def clamp(value: Column, default: int, min_value: int, max_value: int) -> Column:
    """Clamp ``value`` to the given range, substituting ``default`` for null."""
    return F.least(
        F.greatest(F.coalesce(value, F.lit(default)), F.lit(min_value)),
        F.lit(max_value),
    )


def exact_sum(column: str, scale: int) -> Column:
    """Sum a column of doubles with at most 4 decimal places, rounding half away from zero."""
    return _rounded_ratio(column, "1", scale)


def exact_mean(column: str, scale: int) -> Column:
    """Average a column of doubles with at most 4 decimal places, rounding half away from zero."""
    return _rounded_ratio(column, f"count({column})", scale)


def _rounded_ratio(column: str, divisor: str, scale: int) -> Column:
    # Decimal sums are exact. Casting the total to precision 26 makes Spark give the quotient a scale of 16
    # rather than 6, avoiding double rounding. Fall back to doubles for values that overflow the decimal type.
    decimal_expr = f"try_cast({column} AS decimal(28,4))"
    quotient_expr = (
        f"try_divide(try_cast(try_sum({decimal_expr}) AS decimal(26,4)), {divisor})"
    )
    return F.expr(f"""coalesce(
            CASE WHEN count({decimal_expr}) = count({column}) THEN double(round({quotient_expr}, {scale})) END,
            round(try_divide(sum({column}), {divisor}), {scale}))""")
