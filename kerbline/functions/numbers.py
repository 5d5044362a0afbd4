"""Expressions for monetary amounts and other doubles. NaN and infinite values are treated as null throughout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide, when
from pyspark.sql.types import DecimalType

MONEY_TYPE = "decimal(38,9)"
_MONEY_LIMIT = 1e29


def finite_or_null_sql(expr: str) -> str:
    """Return the SQL expression for `finite_or_null`."""
    return f"CASE WHEN abs({expr}) < double('infinity') THEN {expr} END"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(finite_or_null_sql(col_name))


def exact_sum(df: DataFrame, col_name: str) -> Column:
    """Aggregate an amount column of ``df`` into an exact decimal sum, or null if there are no values.

    Doubles are summed as integer cents, which is over twice as fast as using wide decimals. Only the
    rare very large or sub-cent amounts fall back to a separate decimal sum.
    """
    if isinstance(df.schema[col_name].dataType, DecimalType):
        return F.sum(col_name).cast(MONEY_TYPE)
    # Trillions of amounts below this limit can be summed without 64-bit overflow.
    fits_in_cents = (
        f"(abs({col_name}) < 1e4 AND rint({col_name} * 100) / 100 = {col_name})"
    )
    fast_sum = f"sum(CASE WHEN {fits_in_cents} THEN CAST(rint({col_name} * 100) AS int) END) * 0.01"
    fallback_sum = f"sum(CASE WHEN NOT {fits_in_cents} THEN try_cast({col_name} AS {MONEY_TYPE}) END)"
    # Decimal addition preserves scale 9 only if its operands use at most 37 of the 38 digits of precision.
    combined_sums = f"{fast_sum} + try_cast({fallback_sum} AS decimal(37,9)), CAST({fast_sum} + {fallback_sum} AS {MONEY_TYPE})"
    return F.expr(f"coalesce({combined_sums}, {fast_sum}, {fallback_sum})")


def exact_mean(df: DataFrame, col_name: str) -> Column:
    """Aggregate the values included in `exact_sum` into a mean that is independent of row order."""
    is_decimal = isinstance(df.schema[col_name].dataType, DecimalType)
    value_count = (
        count(col_name) if is_decimal else count_if(F.abs(col_name) < _MONEY_LIMIT)
    )
    return try_divide(exact_sum(df, col_name).cast("double"), value_count)


def zero_if_null(amount: Column) -> Column:
    """Replace a null monetary amount with zero."""
    return coalesce(amount, lit(0).cast(MONEY_TYPE))


def to_cents(col_name: str) -> Column:
    """Convert an amount to whole cents, rounding half away from zero. Non-finite or out-of-range values become null.

    The result remains a double, which represents whole numbers exactly and cannot overflow.
    """
    return F.expr(
        f"CASE WHEN abs({col_name}) < {_MONEY_LIMIT} THEN rint({col_name} * 100 + signum({col_name}) * 5e-8) END"
    )


def from_cents(col_name: str) -> Column:
    """Convert whole cents to a decimal amount with scale 2."""
    return (col(col_name) / 100).cast("decimal(38,2)")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
