"""Row-level validation rules for taxi trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    find_in_set,
    lit,
    when,
)

from kerbline.feeds import CHARGE_COLUMNS
from kerbline.functions.evaluation import with_pushdown_barrier
from kerbline.functions.numbers import to_cents, finite_or_null
from kerbline.functions.times import parse_month, truncate_to_month
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.services import union_by_name
from kerbline.session import run_concurrently
from kerbline.sources import catalog


def _is_false_or_null(condition: Column) -> Column:
    """Return true where ``condition`` evaluates to false or null."""
    return ~coalesce(condition, lit(False))


def _failure_conditions() -> dict[str, Column]:
    """Map each check name to the condition under which a trip fails it."""
    total_charges = sum(
        coalesce(to_cents(column), lit(0.0)) for column in CHARGE_COLUMNS
    )
    return {
        "missing_vendor": col("vendorid").isNull(),
        "bad_times": _is_false_or_null(
            col("dropoff_datetime") >= col("pickup_datetime")
        ),
        "future_pickup": truncate_to_month("pickup_datetime")
        > parse_month("source_month"),
        "bad_location": _is_false_or_null(col("pickup_listed") & col("dropoff_listed")),
        "bad_distance": _is_false_or_null(finite_or_null("trip_distance") >= 0),
        "bad_amount": _is_false_or_null(
            (finite_or_null("fare_amount") >= 0) & (finite_or_null("total_amount") >= 0)
        ),
        "total_mismatch": to_cents("total_amount") != total_charges,
    }


def with_failed_checks(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``failed_checks``, a comma-separated list of failed check names, to the unioned taxi trips."""
    zone_lookup = broadcast_if_small(zones.select("locationid", lit(True)))
    joined = trips.join(
        zone_lookup.toDF("pulocationid", "pickup_listed"), "pulocationid", "left"
    ).join(zone_lookup.toDF("dolocationid", "dropoff_listed"), "dolocationid", "left")
    missing_cols = {
        column: lit(None).cast("double")
        for column in CHARGE_COLUMNS
        if column not in trips.columns
    }
    failed = concat_ws(
        ",",
        *[when(condition, name) for name, condition in _failure_conditions().items()],
    )
    return joined.withColumns(missing_cols).select(
        *trips.columns, with_pushdown_barrier(failed).alias("failed_checks")
    )


def validate_trips(
    trips: DataFrame, zones: DataFrame, accepted_table: str, quarantine_table: str
) -> DataFrame:
    """Write each trip to the accepted or quarantine table and return failure counts per service and source month."""
    checked = with_failed_checks(trips, zones)
    is_valid = col("failed_checks") == ""
    accepted, quarantined = run_concurrently(
        trips.sparkSession,
        [
            partial(
                catalog.replace_table,
                checked.filter(is_valid).drop("failed_checks"),
                accepted_table,
            ),
            partial(catalog.replace_table, checked.filter(~is_valid), quarantine_table),
        ],
    )
    return (
        union_by_name([accepted, quarantined])
        .groupBy("service_type", "source_month")
        .agg(
            count("*").alias("row_count"),
            *[
                count_if(find_in_set(lit(name), "failed_checks") > 0).alias(name)
                for name in _failure_conditions()
            ],
            count_if(col("failed_checks").isNull()).alias("accepted"),
        )
    )
