"""Helpers for building test DataFrames and comparing results."""

from __future__ import annotations

import gzip
import math
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from kerbline.definitions import load_sql_definition
from kerbline.feeds import DOUBLE, STRING, TIMESTAMP_NTZ, BIGINT, Feed
from kerbline.session import create_small_dataframe
from kerbline.sources.zones import ZONE_SCHEMA
from tests.awkward import ZONES


def make_trips_df(spark: SparkSession, feed: Feed, trips: Iterable[dict]) -> DataFrame:
    """Build a trips DataFrame with the feed's landed schema.

    The ``pickup`` and ``dropoff`` keys map to the feed's timestamp columns. Omitted feed columns are null.
    """
    keys = [
        {feed.pickup: "pickup", feed.dropoff: "dropoff"}.get(name, name)
        for name in feed.names
    ]
    rows = [
        (*map(trip.get, keys), trip.get("source_month", "2019-01")) for trip in trips
    ]
    return create_small_dataframe(spark, rows, feed.landed_schema)


def make_zones_df(spark: SparkSession) -> DataFrame:
    return create_small_dataframe(spark, ZONES, ZONE_SCHEMA)


def make_csv_line(feed: Feed, **fields: str) -> str:
    """Build a CSV line for the feed from valid defaults, overridden by ``fields``."""
    defaults = {
        STRING: "N",
        BIGINT: "1",
        DOUBLE: "2.5",
        TIMESTAMP_NTZ: "2019-01-15 08:00:00",
    }
    overrides = {
        {"pickup": feed.pickup, "dropoff": feed.dropoff}.get(key, key): text
        for key, text in fields.items()
    }
    return ",".join(
        overrides.get(name, defaults[data_type]) for name, data_type in feed.columns
    )


def write_monthly_file(
    directory: Path,
    feed: Feed,
    month: str,
    lines: Iterable[str],
    suffix: str = ".csv.gz",
) -> str:
    """Write a monthly file with a mixed-case header and return its path."""
    directory.mkdir(exist_ok=True)
    path = directory / f"{feed.service}_tripdata_{month}{suffix}"
    content = "".join(
        f"{line}\n" for line in [",".join(feed.names).title(), *lines]
    ).encode()
    path.write_bytes(gzip.compress(content) if suffix.endswith(".gz") else content)
    return str(path)


def write_zones(path: Path) -> str:
    lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,"North","Quay, Old","Boro Zone"',
        "2,Unknown,NA,",
    ]
    path.write_text("".join(f"{line}\r\n" for line in lines))
    return str(path)


def list_parquet_files(directory: str | Path) -> list[Path]:
    return sorted(Path(urlparse(str(directory)).path).rglob("*.parquet"))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def get_reference_rows(name: str, data_dir: str) -> list[dict]:
    """Run the named SQL definition in DuckDB and return its rows as dicts."""
    return run_sql(load_sql_definition(name), data_dir).to_pylist()


def _to_tuples(table: pa.Table) -> list[tuple]:
    """Convert rows to tuples, normalizing timestamps to UTC regardless of the engine's time zone."""
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*[column.to_pylist() for column in columns], strict=True))


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.6e}" if isinstance(value, float) else repr(value)
        for value in row
    )


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the DataFrame's rows as tuples in a deterministic order."""
    return sorted(
        _to_tuples(df.toArrow()),
        key=lambda row: [(value is None, value) for value in row],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return type(got) is type(wanted) and got == wanted


def assert_same_rows(df: DataFrame, expected: pa.Table, ordered: bool = False) -> None:
    """Assert that the DataFrame has the expected columns and rows, within floating-point tolerance."""
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    actual_rows = _to_tuples(df.toArrow())
    expected_rows = _to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def get_physical_plan(df: DataFrame) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
