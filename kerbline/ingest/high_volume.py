"""Parquet conversion and three standard reports for the high-volume ride feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, from_csv, lit, row_number

from kerbline.feeds import HIGH_VOLUME
from kerbline.functions.csv_lines import escape_for_parser, unescape_parsed_field
from kerbline.operators.services import union_by_name
from kerbline.reports import trips
from kerbline.sources import filesystem, trip_files
from kerbline.sources.zones import read_zone_file
from kerbline.workspace import stored

ZONE_FILE = "zone_lookup.csv"

_RIDE_SCHEMA = (
    "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "pulocationid int, dolocationid int, sr_flag int, affiliated_base_number string"
)
_RIDE_OPTIONS = {"escape": '"', "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}


def read_rides(spark: SparkSession, source: str) -> DataFrame:
    """Parse every line of the feed's files in ``source`` by position. Missing or malformed fields become null."""
    lines = trip_files.read_lines(
        spark, trip_files.find_files(spark, source, HIGH_VOLUME)
    )
    escaped_line = escape_for_parser(
        col("line_text"), len(HIGH_VOLUME.columns), _RIDE_OPTIONS["escape"]
    )
    rides = lines.select(
        from_csv(escaped_line, _RIDE_SCHEMA, _RIDE_OPTIONS).alias("ride")
    ).select("ride.*")
    return rides.select(
        *[
            unescape_parsed_field(col(name), dtype).alias(name)
            for name, dtype in rides.dtypes
        ]
    )


def export_to_parquet(
    rides: DataFrame, destination: str, num_files: int = 12
) -> DataFrame:
    """Overwrite ``destination`` with ``num_files`` evenly sized Parquet files, and read them back."""
    rides.repartition(num_files).write.parquet(destination, mode="overwrite")
    return rides.sparkSession.read.schema(rides.schema).parquet(destination)


def build_standard_reports(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Union three reports: rides on the 15th, the four days with the longest trips and the top five pickup zones."""
    top_zones = (
        trips.top_pickup_zones(rides, zones, 5)
        .withColumnRenamed("location_count", "rides")
        .drop("pulocationid")
    )
    reports = {
        "rides_on_day": trips.rides_on_day(rides, 15).toDF("day_of_month", "rides"),
        "longest_trips": trips.longest_trip_by_day(rides, 4).toDF(
            "day_of_month", "longest_hours"
        ),
        "top_zones": top_zones,
    }
    combined = union_by_name(
        report.withColumn("report", lit(name)) for name, report in reports.items()
    )
    sort_order = [desc("rides"), desc("longest_hours"), "day_of_month", "locationid"]
    rank_window = Window.partitionBy("report").orderBy(*sort_order)
    return combined.select(
        "report",
        row_number().over(rank_window).alias("place"),
        *combined.drop("report").columns,
    )


def run(
    spark: SparkSession,
    source: str,
    analyse: bool = True,
    destination: str | None = None,
    num_files: int = 12,
    zone_file: str = ZONE_FILE,
) -> DataFrame:
    """Read the rides in ``source`` and export them to ``destination`` if one is given.

    With ``analyse``, register the temporary views ``rides`` and ``zones`` and return the reports;
    otherwise return the rides. With or without an export, the CSV files are parsed once and the
    reports read Parquet.
    """
    rides = read_rides(spark, source)
    if destination:
        if filesystem.is_within(spark, source, destination):
            raise ValueError(
                f"exporting to {destination} would replace the source files"
            )
        rides = export_to_parquet(rides, destination, num_files)
    if not analyse:
        return rides
    (rides if destination else stored(rides, "rides")).createOrReplaceTempView("rides")
    read_zone_file(spark, f"{source}/{zone_file}").createOrReplaceTempView("zones")
    return build_standard_reports(spark.table("rides"), spark.table("zones"))
