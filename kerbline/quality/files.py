"""Line-level validation of the monthly CSV files before loading."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    every,
    explode,
    expr,
    get,
    isnull,
    lag,
    lit,
    lower,
    posexplode,
    regexp_replace,
    size,
    when,
)

from kerbline.feeds import ALL_FEEDS, DOUBLE, STRING, BIGINT, Feed
from kerbline.functions import csv_lines
from kerbline.functions.times import parse_month
from kerbline.operators.joins import broadcast_if_small
from kerbline.sources.trip_files import CSV_SUFFIX


def _is_csv() -> Column:
    return col("file_name").rlike(rf"{CSV_SUFFIX}\z")


def _filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(_is_csv()).select("file_name", "service", "header_line")


def _case_by_service(build_expr: Callable[[Feed], Column]) -> Column:
    """Apply ``build_expr`` to the feed named in the ``service`` column; return null for unknown services."""
    return coalesce(
        *[when(col("service") == feed.service, build_expr(feed)) for feed in ALL_FEEDS]
    )


def find_rejected_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return non-empty lines that cannot be loaded, with the rejection reason and, for a bad value, its position."""
    lines_with_metadata = lines.filter(col("line_text") != "").join(
        broadcast_if_small(_filter_csv_files(files)), "file_name", "left"
    )
    is_valid = _case_by_service(
        lambda feed: expr(csv_lines.is_valid_line_sql("line_text", feed))
    )
    is_header = lower("line_text") == lower("header_line")
    parse_error = _case_by_service(
        lambda feed: csv_lines.fault("line_text", "fields", col("header_line"), feed)
    )
    return (
        lines_with_metadata.filter(~coalesce(is_valid, lit(False)) | is_header)
        .withColumn("fields", csv_lines.split_fields("line_text"))
        .withColumn("fault", parse_error)
        .selectExpr(
            "file_name",
            "line_no",
            "nvl(fault.reason, 'bad_file') AS reason",
            "fault.field_no",
            "line_text",
        )
    )


def infer_schemas(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each file's column types as a schemaless reader would, and flag schema drift across months.

    Such readers widen an integer column to double if it has a single empty value, making files of
    the same service incompatible. The inferred type does not depend on the actual digits, so lines
    are reduced to digit-masked patterns and counted first. Only the few distinct patterns are split.
    """
    pattern_counts = lines.groupBy(
        "file_name", regexp_replace("line_text", "[0-9]+", "0").alias("shape")
    ).count()
    headers = broadcast_if_small(
        _filter_csv_files(files).withColumn(
            "names", csv_lines.split_fields("header_line")
        )
    )
    fields = (
        pattern_counts.join(headers, "file_name")
        .withColumn("fields", csv_lines.split_fields("shape"))
        .filter(size("fields") == size("names"))
        .select("*", posexplode("fields").alias("position", "field"))
        .withColumn("field", csv_lines.unquote(col("field")))
    )
    inferred_type = (
        when(every(col("field").isin("0", "-0")), BIGINT)
        .when(every(col("field").isin("", "0", "-0", "0.0", "-0.0")), DOUBLE)
        .otherwise(STRING)
    )
    column_types = fields.groupBy(
        "service",
        "file_name",
        (col("position") + 1).alias("column_no"),
        lower(csv_lines.unquote(get("names", "position"))).alias("column_name"),
    ).agg(
        inferred_type.alias("inferred_type"),
        expr("sum(IF(field = '', count, 0))").alias("empty_values"),
    )
    column_window = Window.partitionBy("service", "column_name")
    has_schema_drift = F.min("inferred_type").over(column_window) != F.max(
        "inferred_type"
    ).over(column_window)
    return column_types.withColumn("drifts", has_schema_drift).drop("service")


def check_feed_completeness(
    files: DataFrame, lines: DataFrame, min_volume_ratio: float = 0.5
) -> DataFrame:
    """Report the completeness status of every month between a service's first and last file.

    A month is ``missing`` if it has no files, ``broken`` if none can be loaded, ``empty`` if it has no lines,
    ``thin`` if its line count is below ``min_volume_ratio`` times the previous month's, and ``ok`` otherwise.
    """
    line_counts = lines.filter(col("line_text") != "").groupBy("file_name").count()
    monthly_counts = (
        files.join(line_counts, "file_name", "left")
        .groupBy("service", parse_month("source_month").alias("month"))
        .agg(
            count_if(_is_csv()).alias("files"),
            F.sum(when(_is_csv(), col("count"))).alias("lines"),
        )
    )
    calendar = monthly_counts.groupBy("service").agg(
        expr("sequence(min(month), max(month), INTERVAL 1 MONTH) AS months")
    )
    all_months = (
        calendar.select("service", explode("months").alias("month"))
        .join(monthly_counts, ["service", "month"], "left")
        .fillna(0, "lines")
        .withColumn(
            "previous_lines",
            lag("lines").over(Window.partitionBy("service").orderBy("month")),
        )
    )
    state = (
        when(isnull("files"), "missing")
        .when(col("files") == 0, "broken")
        .when(col("lines") == 0, "empty")
        .when(col("lines") < min_volume_ratio * col("previous_lines"), "thin")
        .otherwise("ok")
    )
    return all_months.withColumn("state", state).fillna(0, "files")
