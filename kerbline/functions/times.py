"""Date and time expressions for trips and records, independent of the session time zone and DST transitions."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    to_date,
    trunc,
    unix_seconds,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(value: str | date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. A date is interpreted as midnight at the start of that day."""
    return lit(str(value)).cast("timestamp_ntz")


def truncate_to_month(col_name: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(col_name), "month")


def parse_month(col_name: str) -> Column:
    """Parse a ``yyyy-MM`` string as the first day of that month, returning null for any other input."""
    return when(col(col_name).rlike(r"\A\d{4}-\d\d\z"), col(col_name).try_cast("date"))


def epoch_seconds(col_name: str) -> Column:
    """Return seconds since the Unix epoch, rounded down even for timestamps before 1970."""
    pre_epoch_seconds = (
        f"CAST(floor(CAST({col_name} - {_EPOCH} AS decimal(19,6))) AS bigint)"
    )
    return expr(
        f"CASE WHEN {col_name} < {_EPOCH} THEN {pre_epoch_seconds} ELSE unix_timestamp({col_name}) END"
    )


def trip_duration_seconds() -> Column:
    """Return the trip duration, truncating pickup and dropoff to whole seconds first."""
    return epoch_seconds("dropoff_datetime") - epoch_seconds("pickup_datetime")


def has_valid_duration() -> Column:
    """Return whether the dropoff is after the pickup and at most 24 hours later."""
    return expr(
        "dropoff_datetime > pickup_datetime AND dropoff_datetime <= pickup_datetime + INTERVAL 24 HOURS"
    )


def epoch_hour(timestamp_col: str) -> Column:
    """Return whole hours since the Unix epoch, used as the partition key of streaming tables."""
    return floor(unix_seconds(timestamp_col) / SECONDS_PER_HOUR)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )
