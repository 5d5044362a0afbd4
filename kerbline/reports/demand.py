"""Trip demand reports. Window functions run on aggregated counts, bounded by the number of periods and zones."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    hour,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    to_date,
    weekday,
    when,
    year,
)

from kerbline.feeds import FHV, MODELLED_FEEDS
from kerbline.functions.numbers import safe_divide
from kerbline.functions.times import truncate_to_month, timestamp_ntz_literal
from kerbline.operators.joins import filter_known_zones, with_known_zone
from kerbline.operators.ranking import share_of_group_total
from kerbline.operators.services import explode_trip_endpoints


def monthly_service_share(
    taxi_facts: DataFrame, for_hire_facts: DataFrame
) -> DataFrame:
    """Compute each service's trip count and share of all trips, per month and pickup borough."""
    columns = ["pickup_datetime", "pickup_borough", "service_type"]
    trips = taxi_facts.select(columns).union(
        for_hire_facts.withColumn("service_type", lit(FHV.label))[columns]
    )
    return (
        trips.filter(col("pickup_datetime").isNotNull())
        .groupBy(
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "pickup_borough",
            "service_type",
        )
        .agg(count("*").alias("trip_count"))
        .withColumn(
            "trip_share",
            share_of_group_total("trip_count", "pickup_month", "pickup_borough"),
        )
    )


def filter_known_zone_pickups(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Keep trips with a pickup time and a known pickup zone, renaming ``pulocationid`` to ``locationid``."""
    pickups = trips.filter(col("pickup_datetime").isNotNull()).withColumnRenamed(
        "pulocationid", "locationid"
    )
    return filter_known_zones(pickups, zones, "locationid")


def weekly_demand_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each service's pickups per zone, weekday and hour, with that hour's share of the zone's total."""
    service_filters = {
        f"{feed.service}_pickups": col("service_type") == feed.label
        for feed in MODELLED_FEEDS
    }
    return (
        filter_known_zone_pickups(trips, zones)
        .groupBy(
            "locationid",
            (weekday("pickup_datetime") + 1).alias("iso_weekday"),
            hour("pickup_datetime").alias("pickup_hour"),
        )
        .agg(
            *[
                count_if(is_service).alias(name)
                for name, is_service in service_filters.items()
            ]
        )
        .withColumn(
            "zone_share",
            share_of_group_total(sum(map(col, service_filters)), "locationid"),
        )
    )


def daily_pickups(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count ``pickups`` per known ``locationid`` and ``pickup_date`` in the period, omitting days with none."""
    pickup = col("pickup_datetime")
    in_period = trips.filter(
        (pickup >= timestamp_ntz_literal(first_day))
        & (pickup < timestamp_ntz_literal(last_day + timedelta(days=1)))
    )
    grouped = filter_known_zone_pickups(in_period, zones).groupBy(
        "locationid", to_date(pickup).alias("pickup_date")
    )
    return grouped.agg(count("*").alias("pickups"))


def daily_demand_trend(
    trips: DataFrame, zones: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return gap-filled daily pickups per borough, with a 7-day moving average and a 4-week same-weekday baseline."""
    counts = (
        with_known_zone(
            daily_pickups(trips, zones, first_day, last_day),
            zones,
            "locationid",
            "pickup",
        )
        .groupBy(
            col("pickup_borough").alias("borough"),
            col("pickup_date").alias("busy_date"),
        )
        .agg(F.sum("pickups").alias("pickups"))
    )
    # Fill date gaps: each row generates the missing dates after it, and the first row also those before it.
    gap_window = Window.partitionBy("borough").orderBy("busy_date")
    date_ranges = counts.withColumns(
        {
            "since": when(row_number().over(gap_window) == 1, first_day).otherwise(
                col("busy_date")
            ),
            "until": coalesce(
                date_sub(lead("busy_date").over(gap_window), 1), lit(last_day)
            ),
        }
    )
    series = date_ranges.withColumn(
        "pickup_date", explode(sequence("since", "until"))
    ).selectExpr(
        "borough", "pickup_date", "IF(pickup_date = busy_date, pickups, 0) AS pickups"
    )

    daily_window = Window.partitionBy("borough").orderBy("pickup_date")
    ytd_window = Window.partitionBy("borough", year("pickup_date")).orderBy(
        "pickup_date"
    )
    baseline = (
        sum(lag("pickups", offset).over(daily_window) for offset in (7, 14, 21, 28)) / 4
    )
    return series.withColumns(
        {
            "avg_7_days": avg("pickups").over(daily_window.rowsBetween(-6, 0)),
            "usual_pickups": baseline,
        }
    ).withColumns(
        {
            "demand_ratio": safe_divide(col("pickups"), col("usual_pickups")),
            "year_to_date": F.sum("pickups").over(ytd_window),
        }
    )


def zone_hourly_net_flow(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count departures and arrivals per known zone and hour, with the cumulative net flow since midnight."""
    hourly = (
        filter_known_zones(explode_trip_endpoints(trips), zones, "locationid")
        .filter(col("moment").isNotNull())
        .groupBy(
            "locationid", to_date("moment").alias("day"), hour("moment").alias("hour")
        )
        .agg(
            count_if("is_pickup").alias("departures"),
            count_if(~col("is_pickup")).alias("arrivals"),
        )
        .withColumn("net_flow", col("arrivals") - col("departures"))
    )
    return hourly.select(
        "locationid",
        expr("CAST(day AS timestamp_ntz) + make_dt_interval(0, hour)").alias(
            "hour_start"
        ),
        "departures",
        "arrivals",
        "net_flow",
        F.sum("net_flow")
        .over(Window.partitionBy("day", "locationid").orderBy("hour"))
        .alias("net_flow_today"),
    )
