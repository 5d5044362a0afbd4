"""Reader for the zone lookup file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"


def read_zone_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from a CSV file with a header, failing on malformed lines.

    An empty field is read as null and ``""`` as an empty string. Values such as ``NA`` and ``n/a`` remain strings.
    """
    # Override nullValue because its default would also convert quoted empty strings to null.
    options = {
        "escape": '"',
        "multiLine": "true",
        "nullValue": "\x00",
        "mode": "FAILFAST",
    }
    return spark.read.options(**options).csv(path, schema=ZONE_SCHEMA, header=True)
