"""Schemas of the trip feeds."""

from __future__ import annotations

from dataclasses import dataclass, replace

STRING = "string"
BIGINT = "bigint"
DOUBLE = "double"
TIMESTAMP_NTZ = "timestamp_ntz"


@dataclass(frozen=True)
class Feed:
    """A trip feed definition: the service name used in file names, the report label and the schema."""

    service: str
    label: str
    columns: tuple[tuple[str, str], ...]
    time_prefix: str = ""

    @property
    def names(self) -> list[str]:
        return [name for name, _ in self.columns]

    @property
    def pickup(self) -> str:
        """The name of the pickup time column."""
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff(self) -> str:
        """The name of the dropoff time column."""
        return f"{self.time_prefix}dropoff_datetime"

    @property
    def source_table(self) -> str:
        """The name of the warehouse table containing all months of the feed."""
        return f"{self.service}_all"

    @property
    def landed_schema(self) -> str:
        """The DDL schema of the landed table: the file's columns followed by its ``source_month``."""
        return ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (*self.columns, ("source_month", STRING))
        )

    def with_types(self, **overrides: str) -> Feed:
        """Return a copy of the feed with the given column types overridden."""
        return replace(
            self,
            columns=tuple(
                (name, overrides.get(name, dtype)) for name, dtype in self.columns
            ),
        )


def _build_taxi_feed(
    service: str, time_prefix: str, lacks: tuple[str, ...] = ()
) -> Feed:
    # The fields of a metered taxi file, in file order.
    columns = (
        ("vendorid", BIGINT),
        (f"{time_prefix}pickup_datetime", TIMESTAMP_NTZ),
        (f"{time_prefix}dropoff_datetime", TIMESTAMP_NTZ),
        ("store_and_fwd_flag", STRING),
        ("ratecodeid", BIGINT),
        ("pulocationid", BIGINT),
        ("dolocationid", BIGINT),
        ("passenger_count", DOUBLE),
        ("trip_distance", DOUBLE),
        ("fare_amount", DOUBLE),
        ("extra", DOUBLE),
        ("mta_tax", DOUBLE),
        ("tip_amount", DOUBLE),
        ("tolls_amount", DOUBLE),
        ("ehail_fee", DOUBLE),
        ("improvement_surcharge", DOUBLE),
        ("total_amount", DOUBLE),
        ("payment_type", BIGINT),
        ("trip_type", BIGINT),
        ("congestion_surcharge", DOUBLE),
    )
    included_columns = tuple(column for column in columns if column[0] not in lacks)
    return Feed(service, service.capitalize(), included_columns, time_prefix)


# The fields of a for-hire file, in file order.
_FOR_HIRE_COLUMNS = (
    ("dispatching_base_num", STRING),
    ("pickup_datetime", TIMESTAMP_NTZ),
    ("dropoff_datetime", TIMESTAMP_NTZ),
    ("pulocationid", BIGINT),
    ("dolocationid", BIGINT),
    ("sr_flag", DOUBLE),
    ("affiliated_base_number", STRING),
)

# The charges that should sum to a taxi trip's total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

GREEN = _build_taxi_feed("green", "lpep_")
YELLOW = _build_taxi_feed("yellow", "tpep_", lacks=("ehail_fee", "trip_type"))
FHV = Feed("fhv", "FHV", _FOR_HIRE_COLUMNS)
HIGH_VOLUME = Feed("fhvhv", "FHVHV", _FOR_HIRE_COLUMNS)

TAXI_FEEDS = (GREEN, YELLOW)
MODELLED_FEEDS = (GREEN, YELLOW, FHV)
ALL_FEEDS = (*MODELLED_FEEDS, HIGH_VOLUME)


def get_feed(service: str) -> Feed:
    """Return the feed for a service name, raising ``ValueError`` if it is unknown."""
    for feed in ALL_FEEDS:
        if feed.service == service:
            return feed
    known_services = ", ".join(feed.service for feed in ALL_FEEDS)
    raise ValueError(f"unknown service {service!r}; expected one of {known_services}")
