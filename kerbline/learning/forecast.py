"""Forecast daily pickups per zone from the level, trend and weekday seasonality of its full history."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    sequence,
)

from kerbline.reports.demand import daily_pickups
from kerbline.workspace import stored

# Weight, in pickups, of the citywide prior that each zone's trend and weekday seasonality are shrunk towards.
_PRIOR_PICKUPS = 1000

# A day above this multiple of the centred rolling median is treated as a spike and scaled down.
_SPIKE_FACTOR = 3
_BASELINE_WINDOW_DAYS = 28

# Daily totals up to this threshold are treated as noise rather than spikes.
_MIN_SPIKE_PICKUPS = 30

# Half-life multiplier for weekday seasonality, which changes more slowly than the demand level.
_PATTERN_MEMORY = 8


def _remove_demand_spikes(
    history: DataFrame, num_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return citywide daily pickups with spikes removed, and the daily scale factors that remove them."""
    pickups_by_day = dict(history.groupBy("day").sum("pickups").collect())
    totals = np.array([pickups_by_day.get(day, 0) for day in range(num_days)], float)
    baseline = np.array(
        [
            np.median(
                totals[
                    max(day - _BASELINE_WINDOW_DAYS, 0) : day
                    + _BASELINE_WINDOW_DAYS
                    + 1
                ]
            )
            for day in range(num_days)
        ]
    )
    adjusted = np.where(
        totals > np.maximum(_SPIKE_FACTOR * baseline, _MIN_SPIKE_PICKUPS),
        baseline,
        totals,
    )
    return adjusted, adjusted / np.maximum(totals, 1)


def _fit_zone_trends(
    history: DataFrame, num_days: int, half_life_weeks: float
) -> DataFrame:
    """Return each zone's latest ``weekly`` level, weekly ``growth``, weekday ``pattern`` and ``last_week`` pickups."""
    city_pickups, scale_factors = _remove_demand_spikes(history, num_days)
    day_indices = np.arange(num_days)
    week_offsets = -((num_days - 1 - day_indices) // 7)
    trend_weights, seasonal_weights = (
        2 ** (week_offsets / half_life)
        for half_life in (half_life_weeks, _PATTERN_MEMORY * half_life_weeks)
    )

    def weighted_sum(day_weights: np.ndarray) -> Column:
        weights_sql = ", ".join(
            f"{value!r}D" for value in (day_weights * scale_factors).tolist()
        )
        return expr(f"sum(pickups * array({weights_sql})[day])")

    def smoothed_mean(values: np.ndarray, weights: np.ndarray) -> Column:
        city_mean = np.average(
            values, weights=weights * (city_pickups + _PRIOR_PICKUPS / weights.sum())
        )
        return (weighted_sum(weights * values) + float(_PRIOR_PICKUPS * city_mean)) / (
            weighted_sum(weights) + _PRIOR_PICKUPS
        )

    # Derive the weighted least-squares slope from the pickup-weighted mean week minus the overall mean week.
    mean_week = float(np.average(week_offsets, weights=trend_weights))
    week_variance = max(
        float(np.average((week_offsets - mean_week) ** 2, weights=trend_weights)), 1
    )
    level = weighted_sum(trend_weights) * 7 / float(trend_weights.sum())
    growth = (
        level * (smoothed_mean(week_offsets, trend_weights) - mean_week) / week_variance
    )
    last_week = [
        expr(f"sum(IF(day >= {num_days - 7} AND day % 7 = {weekday}, pickups, 0))")
        for weekday in range(7)
    ]
    return history.groupBy("locationid").agg(
        (level - growth * mean_week).alias("weekly"),
        growth.alias("growth"),
        array(
            *[
                smoothed_mean(day_indices % 7 == weekday, seasonal_weights)
                for weekday in range(7)
            ]
        ).alias("pattern"),
        array(*last_week).alias("last_week"),
    )


def forecast_demand(
    trips: DataFrame,
    zones: DataFrame,
    first_day: date,
    last_day: date,
    horizon_days: int = 28,
    half_life_weeks: float = 4,
) -> DataFrame:
    """Fit on ``first_day`` to ``last_day`` and return forecast and actual pickups for the following days.

    Each zone gets a linear trend, with weights that halve every ``half_life_weeks``, multiplied by its
    weekday seasonality. Low-volume zones are shrunk towards the citywide trend and seasonality.
    ``naive_pickups`` is a seasonal naive baseline that repeats the last week of the history.
    """
    day = col("day")
    num_days = (last_day - first_day).days + 1
    counts = daily_pickups(
        trips, zones, first_day, last_day + timedelta(days=horizon_days)
    )
    daily = stored(
        counts.withColumn("day", datediff("pickup_date", lit(first_day))),
        "daily-pickups",
    )

    weekly_forecast = greatest(
        col("weekly") + col("growth") * (floor((day - num_days) / 7) + 1), lit(0)
    )
    return (
        _fit_zone_trends(daily.filter(day < num_days), num_days, half_life_weeks)
        .withColumn(
            "day", explode(sequence(lit(num_days), lit(num_days + horizon_days - 1)))
        )
        .join(daily.filter(day >= num_days), ["locationid", "day"], "left")
        .select(
            "locationid",
            date_add(lit(first_day), day).alias("forecast_date"),
            coalesce("pickups", lit(0)).alias("actual_pickups"),
            get("last_week", day % 7).alias("naive_pickups"),
            (weekly_forecast * get("pattern", day % 7)).alias("forecast_pickups"),
        )
    )
