"""Scores taxi trips by their deviation from comparable trips, to flag meter faults and fraud for review."""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    hour,
    isnull,
    lit,
    rint,
    sqrt,
    when,
    xxhash64,
)

from kerbline.feeds import CHARGE_COLUMNS
from kerbline.functions.numbers import finite_or_null
from kerbline.functions.times import trip_duration_seconds
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.ranking import exact_quantiles
from kerbline.workspace import stored

# Metrics are quantized into levels: steps of about 5% for large values, and of 1/20 of a unit near zero.
_LEVELS = 20
_LEVELS_PER_BAND = 5
_MIN_SPREAD = 3

# Interdecile range (middle 80%) of a normal distribution, in standard deviations.
_INTERDECILE_SIGMAS = 2.563

_OUTPUT_COLUMNS = (
    "service_type",
    "source_month",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "total_amount",
)


class _Signal(NamedTuple):
    """A trip metric and the columns that define its peer group."""

    level: str
    peers: list[str | Column]


def _log_level(value: Column, unit: float) -> Column:
    """Quantize on an asinh scale, which is logarithmic for large values but defined for zero and negative ones."""
    return rint(asinh(value / unit) * _LEVELS).try_cast("int")


def _level_columns() -> dict[str, Column]:
    charges = {
        name: coalesce(finite_or_null(name), lit(0.0)) for name in CHARGE_COLUMNS
    }
    return {
        "distance": _log_level(finite_or_null("trip_distance"), unit=1),
        "duration": _log_level(trip_duration_seconds(), unit=240),
        "fare": _log_level(finite_or_null("fare_amount"), unit=4),
        "tip": _log_level(finite_or_null("tip_amount"), unit=4),
        "surcharges": _log_level(
            sum(charges.values()) - charges["fare_amount"] - charges["tip_amount"],
            unit=12,
        ),
        "unexplained": _log_level(
            finite_or_null("total_amount") - sum(charges.values()), unit=2
        ),
    }


def _build_signals() -> dict[str, _Signal]:
    def to_band(level: str) -> Column:
        return floor(col(level) / _LEVELS_PER_BAND)

    route = ["pulocationid", "dolocationid"]
    return {
        "distance_for_route": _Signal("distance", route),
        "duration_for_distance_and_hour": _Signal(
            "duration", [to_band("distance"), hour("pickup_datetime")]
        ),
        "fare_for_meter": _Signal(
            "fare", ["ratecodeid", to_band("distance"), to_band("duration")]
        ),
        "tip_for_fare": _Signal("tip", ["payment_type", to_band("fare")]),
        "surcharges_for_route": _Signal("surcharges", route),
        "total_for_charges": _Signal("unexplained", ["vendorid"]),
    }


def _with_levels_and_peer_keys(
    trips: DataFrame, signals: dict[str, _Signal]
) -> DataFrame:
    """Add the level columns and, for each signal, a peer group key column named after it."""
    peer_keys = {
        name: xxhash64(
            lit(name), *[coalesce(peer_col, lit(-1)) for peer_col in signal.peers]
        )
        for name, signal in signals.items()
    }
    return trips.withColumns(_level_columns()).withColumns(peer_keys)


def _compute_peer_stats(
    features: DataFrame, signals: dict[str, _Signal], min_peers: int
) -> DataFrame:
    """Compute each signal's ``median`` and ``spread`` per peer group. Rows with null ``peers`` hold global stats."""
    stack_args = ", ".join(
        f"'{name}', {name}, {signal.level}" for name, signal in signals.items()
    )
    counts = (
        features.selectExpr(
            f"stack({len(signals)}, {stack_args}) AS (signal, peers, level)"
        )
        .groupBy("signal", "peers", "level")
        .count()
        .withColumn("peers", explode(array("peers", lit(None))))
    )
    deciles = {
        "low": Fraction(1, 10),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    spread = greatest(
        (col("high") - col("low")) / _INTERDECILE_SIGMAS, lit(_MIN_SPREAD)
    )
    return (
        exact_quantiles(counts, ["peers", "signal"], "level", deciles, repeats="count")
        .filter((col("value_count") >= min_peers) | isnull("peers"))
        .select("signal", "peers", "median", spread.alias("spread"))
    )


def score_anomalies(trips: DataFrame, min_peers: int = 20) -> DataFrame:
    """Return the combined taxi trips, each with an ``anomaly_score`` and its top contributor, ``main_signal``.

    Each signal is the absolute robust z-score of one metric relative to the trip's peer group median.
    Groups smaller than ``min_peers`` fall back to global statistics. The score is the L2 norm of the
    signals, so typical trips score below about 4. A null metric contributes zero.
    """
    signals = _build_signals()
    features = _with_levels_and_peer_keys(trips, signals)
    stats = stored(_compute_peer_stats(features, signals, min_peers), "trip-norms")
    # Collects only one row per signal.
    global_stats = {
        row.signal: (row.median, row.spread)
        for row in stats.filter(isnull("peers")).collect()
    }
    peer_stats = broadcast_if_small(stats.drop("signal"))
    for name, signal in signals.items():
        median, spread = global_stats.get(name, (0, 1))
        z_score = expr(
            f"nvl(abs({signal.level} - nvl(median, {median})) / nvl(spread, {spread}D), 0)"
        )
        joined = features.join(
            peer_stats.withColumnRenamed("peers", name), name, "left"
        )
        features = joined.withColumn(name, z_score).drop("median", "spread")

    main_signal = coalesce(
        *[when(col(name) == greatest(*signals), name) for name in signals]
    )
    score = sqrt(sum(col(name) * col(name) for name in signals))
    return features.select(
        *_OUTPUT_COLUMNS, score.alias("anomaly_score"), main_signal.alias("main_signal")
    )
