"""Checks for base number variants and reporting gaps in for-hire trips."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lag,
    min_by,
    struct,
    to_date,
)

from kerbline.functions.codes import base_number
from kerbline.functions.times import timestamp_ntz_literal


def build_base_directory(trips: DataFrame) -> DataFrame:
    """Return each base's most frequent spelling and trip counts by role, normalizing case and padding."""
    stack_sql = "stack(2, true, dispatching_base_num, false, affiliated_base_number)"
    base_references = trips.selectExpr(f"{stack_sql} AS (sent, spelling)")
    variant_counts = base_references.groupBy("spelling").agg(
        count("*").alias("uses"), count_if("sent").alias("dispatched")
    )
    return (
        variant_counts.groupBy(base_number("spelling").alias("base_number"))
        .agg(
            count("*").alias("spellings"),
            min_by("spelling", struct(-col("uses"), "spelling")).alias(
                "usual_spelling"
            ),
            F.sum("dispatched").alias("dispatched_trips"),
            F.sum(col("uses") - col("dispatched")).alias("affiliated_trips"),
        )
        .filter(col("base_number").isNotNull())
    )


def find_reporting_gaps(trips: DataFrame, year: int, min_days: int = 7) -> DataFrame:
    """Find gaps of at least ``min_days`` days without trips between a base's active days in ``year``."""
    pickup_time = col("pickup_datetime")
    active_days = (
        trips.filter(
            (pickup_time >= timestamp_ntz_literal(date(year, 1, 1)))
            & (pickup_time < timestamp_ntz_literal(date(year + 1, 1, 1)))
        )
        .select(
            base_number("dispatching_base_num").alias("base_number"),
            to_date(pickup_time).alias("day"),
        )
        .filter(col("base_number").isNotNull())
        .distinct()
    )
    previous_active_day = lag("day").over(
        Window.partitionBy("base_number").orderBy("day")
    )
    gaps = active_days.withColumns(
        {"gap_start": date_add(previous_active_day, 1), "gap_end": date_sub("day", 1)}
    ).drop("day")
    return gaps.withColumn("gap_days", datediff("gap_end", "gap_start") + 1).filter(
        col("gap_days") >= min_days
    )
