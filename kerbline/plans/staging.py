"""Staging models: add a surrogate key to landed trips, standardize column names and cast to exact types.

Columns are defined as SQL expressions so that DataFrames and catalog views can share them.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from kerbline.feeds import DOUBLE, TAXI_FEEDS, STRING, TIMESTAMP_NTZ, BIGINT, Feed
from kerbline.functions.codes import payment_label_sql, surrogate_key_sql
from kerbline.functions.numbers import MONEY_TYPE

_PAYMENT_LABEL = "payment label"

# Defaults for feeds that lack these columns: a street hail with no e-hail fee.
_MISSING_COLUMN_DEFAULTS = {"trip_type": "1", "ehail_fee": "0D"}


def _taxi_column_mapping(feed: Feed) -> dict[str, tuple[str, str]]:
    """Map each staged taxi column after ``tripid`` to its source column and target type."""
    return {
        "vendorid": ("vendorid", BIGINT),
        "ratecodeid": ("ratecodeid", BIGINT),
        "pickup_locationid": ("pulocationid", BIGINT),
        "dropoff_locationid": ("dolocationid", BIGINT),
        "pickup_datetime": (feed.pickup, TIMESTAMP_NTZ),
        "dropoff_datetime": (feed.dropoff, TIMESTAMP_NTZ),
        "store_and_fwd_flag": ("store_and_fwd_flag", STRING),
        "passenger_count": ("passenger_count", BIGINT),
        "trip_distance": ("trip_distance", MONEY_TYPE),
        "trip_type": ("trip_type", BIGINT),
        "fare_amount": ("fare_amount", MONEY_TYPE),
        "extra": ("extra", MONEY_TYPE),
        "mta_tax": ("mta_tax", MONEY_TYPE),
        "tip_amount": ("tip_amount", MONEY_TYPE),
        "tolls_amount": ("tolls_amount", MONEY_TYPE),
        "ehail_fee": ("ehail_fee", MONEY_TYPE),
        "improvement_surcharge": ("improvement_surcharge", MONEY_TYPE),
        "total_amount": ("total_amount", MONEY_TYPE),
        "payment_type": ("payment_type", BIGINT),
        "payment_type_description": ("payment_type", _PAYMENT_LABEL),
        "congestion_surcharge": ("congestion_surcharge", MONEY_TYPE),
    }


# Maps each staged for-hire column after ``tripid`` to its source column and target type.
_FOR_HIRE_COLUMN_MAPPING = {
    "affiliated_base_number": ("affiliated_base_number", STRING),
    "dispatching_base_num": ("dispatching_base_num", STRING),
    "dropoff_locationid": ("dolocationid", BIGINT),
    "pickup_locationid": ("pulocationid", BIGINT),
    "dropoff_datetime": ("dropoff_datetime", TIMESTAMP_NTZ),
    "pickup_datetime": ("pickup_datetime", TIMESTAMP_NTZ),
    "sr_flag": ("sr_flag", BIGINT),
}

# SQL for columns derived from other staged columns. They can be recomputed instead of being shuffled.
DERIVED_TAXI_COLUMNS = {
    "tripid": surrogate_key_sql("vendorid", "pickup_datetime"),
    "payment_type_description": payment_label_sql("payment_type"),
}
DERIVED_FOR_HIRE_COLUMNS = {
    "tripid": surrogate_key_sql("dispatching_base_num", "pickup_datetime")
}


def _cast_sql(expression: str, target_type: str) -> str:
    if target_type == _PAYMENT_LABEL:
        return payment_label_sql(_cast_sql(expression, BIGINT))
    return f"try_cast({expression} AS {target_type})"


def _landed_column_sql(column: str, feed: Feed) -> str:
    return column if column in feed.names else _MISSING_COLUMN_DEFAULTS[column]


def _staged_columns_sql(feed: Feed) -> list[str]:
    """Return SQL for all staged columns, starting with ``tripid``, a surrogate key of operator and pickup time."""
    is_taxi = feed in TAXI_FEEDS
    operator_id_sql = (
        _cast_sql("vendorid", BIGINT)
        if is_taxi
        else _cast_sql("dispatching_base_num", STRING)
    )
    column_mapping = _taxi_column_mapping(feed) if is_taxi else _FOR_HIRE_COLUMN_MAPPING
    return [
        f"{surrogate_key_sql(operator_id_sql, _cast_sql(feed.pickup, TIMESTAMP_NTZ))} AS tripid",
        *[
            f"{_cast_sql(_landed_column_sql(source_col, feed), target_type)} AS {name}"
            for name, (source_col, target_type) in column_mapping.items()
        ],
    ]


def _dedup_row_number_sql(feed: Feed, columns: Sequence[str]) -> str:
    """Return SQL that numbers the rows for each vendor and pickup time, in ascending order of ``columns``.

    When only the first row is kept, Spark also applies the limit before the shuffle, so a heavily
    duplicated key cannot overload a single task.
    """
    order_by = ", ".join(
        f"{name} NULLS LAST"
        for name in columns
        if name not in ("vendorid", feed.pickup)
    )
    return f"row_number() OVER (PARTITION BY {feed.pickup}, vendorid ORDER BY {order_by}) AS version_no"


def deduplicate_trips(
    trips: DataFrame, feed: Feed, columns: Sequence[str]
) -> DataFrame:
    """Deduplicate taxi trips by non-null vendor and pickup time, selecting ``columns``, a prefix of the landed schema."""
    ranked = trips.filter("vendorid IS NOT NULL").selectExpr(
        *columns, _dedup_row_number_sql(feed, columns)
    )
    return ranked.filter("version_no = 1").drop("version_no")


def stage(trips: DataFrame, feed: Feed) -> DataFrame:
    """Build the staging model for ``feed`` from landed trips.

    Taxi trips must have a vendor and are deduplicated by vendor and pickup time. All for-hire trips are kept.
    """
    retained_trips = (
        deduplicate_trips(trips, feed, feed.names) if feed in TAXI_FEEDS else trips
    )
    return retained_trips.selectExpr(*_staged_columns_sql(feed))


def stage_selected_columns(
    trips: DataFrame, feed: Feed, columns: Collection[str]
) -> DataFrame:
    """Build a taxi staging model with only the given ``columns``, leaving amounts as doubles.

    Duplicates are ranked by their columns in schema order, so columns after the last requested one
    cannot affect the result. They are pruned from both the scan and the shuffle.
    """
    column_mapping = {
        name: spec
        for name, spec in _taxi_column_mapping(feed).items()
        if name in columns
    }
    required_columns = {
        feed.dropoff,
        *(source_col for source_col, _ in column_mapping.values()),
    }
    last_index = max(
        index
        for index, source_col in enumerate(feed.names)
        if source_col in required_columns
    )
    select_exprs = [
        f"{_cast_sql(_landed_column_sql(source_col, feed), DOUBLE if target_type == MONEY_TYPE else target_type)} AS {name}"
        for name, (source_col, target_type) in column_mapping.items()
    ]
    return deduplicate_trips(trips, feed, feed.names[: last_index + 1]).selectExpr(
        *select_exprs
    )


def build_staging_sql(source_table: str, feed: Feed, limit: int | None = None) -> str:
    """Return the SQL equivalent of `stage`, for a view over ``source_table``.

    With ``limit``, the view returns a deterministic sample of that many rows from across the table.
    """
    subquery = f"SELECT * FROM {source_table}"
    sample_key = ", ".join(feed.names)
    if feed in TAXI_FEEDS:
        ranked_sql = f"SELECT *, {_dedup_row_number_sql(feed, feed.names)} FROM {source_table} WHERE vendorid IS NOT NULL"
        subquery = f"SELECT * FROM ({ranked_sql}) WHERE version_no = 1"
        sample_key = f"vendorid, {feed.pickup}"
    if limit is not None:
        subquery += f" ORDER BY xxhash64({sample_key}), {sample_key} LIMIT {limit:d}"
    return f"SELECT {', '.join(_staged_columns_sql(feed))} FROM ({subquery})"
