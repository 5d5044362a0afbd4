"""Estimate taxi tariffs from metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, year

from kerbline.learning.features import filter_plausible_trips

# Distance and duration are treated as collinear when their unshared variance (1 - r^2) is within this tolerance.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit the base fare, per-mile rate and per-minute rate by least squares for each service and year.

    A single aggregation computes the means and covariances of all groups, and each fit is solved in closed form.
    The fit is null if distance and duration are collinear or either is constant.
    """
    metered_trips = filter_plausible_trips(trips).filter(
        "ratecodeid = 1 AND fare_amount > 0 AND fare_amount <= 500"
    )
    terms = {"d": "trip_distance", "m": "minutes", "f": "fare_amount"}
    moments = metered_trips.groupBy(
        "service_type", year("pickup_datetime").alias("pickup_year")
    ).agg(
        count("*").alias("trip_count"),
        expr(
            "min(trip_distance) < max(trip_distance) AND min(minutes) < max(minutes)"
        ).alias("both_vary"),
        *[avg(column).alias(term) for term, column in terms.items()],
        *[
            covar_pop(terms[x], terms[y]).alias(x + y)
            for x, y in ("dd", "dm", "mm", "df", "mf", "ff")
        ],
    )
    return (
        moments.filter(col("trip_count") >= min_trips)
        .withColumn("det", expr("dd * mm - dm * dm"))
        .withColumn(
            "det",
            expr(
                f"IF(both_vary AND det > {_COLLINEARITY_TOLERANCE} * dd * mm, det, NULL)"
            ),
        )
        .withColumn("per_mile", expr("(df * mm - mf * dm) / det"))
        .withColumn("per_minute", expr("(mf * dd - df * dm) / det"))
        .selectExpr(
            "service_type",
            "pickup_year",
            "trip_count",
            "f - per_mile * d - per_minute * m AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(abs(ff - per_mile * df - per_minute * mf)) AS rmse",
        )
    )
