"""Revenue reports. Each aggregates the taxi facts (the stored table or a narrow projection) in a single pass."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    month,
    row_number,
    when,
    year,
)

from kerbline.functions.numbers import exact_sum, zero_if_null, safe_divide
from kerbline.functions.times import truncate_to_month
from kerbline.operators.ranking import share_of_group_total


def borough_revenue_subtotals(facts: DataFrame) -> DataFrame:
    """Roll up trips, revenue and tips by service, pickup borough and zone, with subtotals and a grand total."""
    keys = ["service_type", "pickup_borough", "pickup_zone"]
    by_zone = facts.groupBy(*keys).agg(
        count("*").alias("trip_count"),
        exact_sum(facts, "total_amount").alias("total_amount"),
        exact_sum(facts, "tip_amount").alias("tip_amount"),
    )
    measures = ["trip_count", "total_amount", "tip_amount"]
    grain = expr(
        "CASE grouping_id() WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' WHEN 3 THEN 'service' ELSE 'all' END"
    )
    totals = by_zone.rollup(*keys).agg(
        grain.alias("grain"), *[F.sum(name).alias(name) for name in measures]
    )
    return totals.select("grain", *keys, *measures)


def zone_revenue_year_over_year(facts: DataFrame) -> DataFrame:
    """Compare monthly revenue per zone name and service with the revenue one and twelve months earlier."""
    monthly = (
        facts.filter(col("pickup_datetime").isNotNull())
        .groupBy(
            col("pickup_zone").alias("revenue_zone"),
            "service_type",
            truncate_to_month("pickup_datetime").alias("revenue_month"),
        )
        .agg(zero_if_null(exact_sum(facts, "total_amount")).alias("revenue"))
    )
    month_index = year("revenue_month") * 12 + month("revenue_month")
    monthly_window = Window.partitionBy("revenue_zone", "service_type").orderBy(
        "month_no"
    )

    def lag_revenue(months: int) -> Column:
        return F.max("revenue").over(monthly_window.rangeBetween(-months, -months))

    lagged = monthly.withColumn("month_no", month_index).withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
        }
    )
    last_year = col("previous_year_revenue").cast("double")
    return lagged.withColumn(
        "year_growth", safe_divide(col("revenue") - last_year, last_year)
    ).drop("month_no")


def payment_tip_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment method's trip share and tip-to-fare ratio, per service and month."""
    by_payment_type = (
        facts.filter(col("pickup_datetime").isNotNull())
        .groupBy(
            "service_type",
            truncate_to_month("pickup_datetime").alias("pickup_month"),
            "payment_type_description",
        )
        .agg(
            count("*").alias("trip_count"),
            zero_if_null(exact_sum(facts, "fare_amount")).alias("fare_amount"),
            zero_if_null(exact_sum(facts, "tip_amount")).alias("tip_amount"),
        )
    )
    return by_payment_type.select(
        "service_type",
        "pickup_month",
        "payment_type_description",
        "trip_count",
        share_of_group_total("trip_count", "service_type", "pickup_month").alias(
            "trip_share"
        ),
        "fare_amount",
        "tip_amount",
        safe_divide(col("tip_amount"), col("fare_amount")).alias("tip_rate"),
    )


def route_matrix(facts: DataFrame) -> DataFrame:
    """Return trips and revenue per route, with the reverse trip count and each destination's rank per origin."""
    route_keys = ["pickup_locationid", "dropoff_locationid"]
    routes = facts.groupBy(*route_keys, "pickup_zone", "dropoff_zone").agg(
        count("*").alias("trip_count"),
        exact_sum(facts, "total_amount").alias("total_amount"),
    )
    bidirectional_count = F.sum("trip_count").over(
        Window.partitionBy(least(*route_keys), greatest(*route_keys))
    )
    is_same_zone = col("pickup_locationid") == col("dropoff_locationid")
    rank_window = Window.partitionBy("pickup_locationid").orderBy(
        desc("trip_count"), "dropoff_locationid"
    )
    return routes.select(
        *route_keys,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        (
            bidirectional_count - when(is_same_zone, 0).otherwise(col("trip_count"))
        ).alias("reverse_trip_count"),
        "total_amount",
        share_of_group_total("trip_count", "pickup_locationid").alias("origin_share"),
        row_number().over(rank_window).alias("destination_rank"),
    )
