"""Small synthetic landed tables for testing edge cases.

Values are sampled from short lists to produce key collisions, boundary timestamps and frequent nulls.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from kerbline.feeds import (
    ALL_FEEDS,
    MODELLED_FEEDS,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    BIGINT,
    Feed,
)
from kerbline.sources.tables import FILE_LINE_SCHEMA, FILE_SCHEMA
from kerbline.sources.topics import RECORD_SCHEMA
from kerbline.sources.zones import ZONE_SCHEMA

ARROW_TYPES = {
    STRING: pa.string(),
    BIGINT: pa.int64(),
    DOUBLE: pa.float64(),
    TIMESTAMP_NTZ: pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}

ZONES = [
    (1, "North", "Astoria", "Outer Boro"),
    (2, "North", "Astoria", "Boro-to-Boro"),
    (3, "South", 'Old Quay, "Señorío"', None),
    (4, "south", None, ""),
    (5, "Unknown", "none", "n/a"),
    (6, "unknown", " astoria\\ ", "NA"),
    (7, "East", "Two\nlines", "boro"),
]

# Covers day boundaries, a daylight saving time gap, a leap day and outlier dates.
_START_TIMES = [
    datetime(2019, 1, 1),
    datetime(2019, 1, 15, 23, 55),
    datetime(2019, 1, 16, 23, 0),
    datetime(2019, 1, 25, 5, 55),
    datetime(2019, 3, 10, 1, 55),
    datetime(2019, 3, 31),
    datetime(2019, 12, 31, 23, 55),
    datetime(2020, 2, 29, 12),
    datetime(2020, 12, 3, 23, 55),
    datetime(1969, 12, 31, 23, 55),
    datetime(2044, 5, 15),
]
_START_OFFSETS = [
    0,
    0,
    0.5,
    1,
    299.999999,
    300,
    300.000001,
    600,
    601,
    1800,
    2100,
    3600,
    3900.25,
    3901,
]
_DURATIONS = [-60, 0, 0.5, 60, 300, 300, 300, 600, 600, 1800, 3600, 86_400, 86_400.5]
_LOCATIONS = [1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 999, -1, 2**40, None]
_AMOUNTS = [
    0.0,
    0.3,
    2.5,
    2.5,
    2.5,
    2.5,
    3.0,
    3.0,
    12.55,
    -2.5,
    0.125,
    1e-9,
    10_000.0,
    987_654_321.01,
    1e30,
]
_AMOUNTS += [math.nan, math.inf, -math.inf, None, None]
_BASES = [
    "Q1",
    "Q1",
    "Q1",
    "Q1",
    " q1  ",
    "Q2",
    "q3",
    "Q04",
    "R5",
    "",
    " ",
    "Ünï, cab",
    'the "late" line',
    "#7",
    None,
]
_MONTHS = ["2019-01", "2019-02", "2019-09", "2020-01", "2019-13", "n/a [50%]"]


def _add_random_offset(
    rng: Random, timestamp: datetime | None, offset_seconds: list[float]
) -> datetime | None:
    return (
        None
        if timestamp is None or rng.random() < 0.04
        else timestamp + timedelta(seconds=rng.choice(offset_seconds))
    )


def _generate_trip(rng: Random, feed: Feed) -> dict:
    choices = {
        "vendorid": [1, 2, 2, 4, None],
        "store_and_fwd_flag": ["N", "Y", "n", "", None],
        "ratecodeid": [1, 1, 1, 2**60, 2**60 + 1, None],
        "pulocationid": _LOCATIONS,
        "dolocationid": _LOCATIONS,
        "passenger_count": [0.0, -0.0, 1.0, 2.0, 2.7, 3.0, -1.5, 1e30, math.nan, None],
        "payment_type": [0, 1, 1, 1, 2, 3, 4, 5, 6, 7, None],
        "trip_type": [1, 2, None],
        "sr_flag": [1.0, 1.0, 1.0, 1.5, math.nan, None],
        "dispatching_base_num": _BASES,
        "affiliated_base_number": _BASES,
    }
    trip = {name: rng.choice(choices.get(name, _AMOUNTS)) for name in feed.names}
    trip[feed.pickup] = _add_random_offset(
        rng, rng.choice(_START_TIMES), _START_OFFSETS
    )
    trip[feed.dropoff] = _add_random_offset(
        rng, trip[feed.pickup] or _START_TIMES[0], _DURATIONS
    )
    return trip


def _trips(rng: Random, feed: Feed, rows: int) -> list[tuple]:
    """Generate trip rows: a third duplicate one trip, and a third copy a row with one column resampled."""
    trips = [_generate_trip(rng, feed) for _ in range(rows // 3)]
    for trip in list(trips):
        name = rng.choice(feed.names)
        trips += [{**trip, name: _generate_trip(rng, feed)[name]}, trips[0]]
    rng.shuffle(trips)
    return [(*trip.values(), rng.choice(_MONTHS)) for trip in trips]


def _generate_csv_line(rng: Random, feed: Feed, header: str) -> str:
    """Generate a CSV line that is either valid or deliberately malformed."""
    valid_values = {
        STRING: [
            "N",
            "Q1",
            " q1 ",
            "",
            '""',
            '"Ünï, cab"',
            '"the ""late"" line"',
            "#7",
            "back\\slash",
        ],
        BIGINT: ["1", "1", "2.0", "3", "003", "", '"2"', "5", "-1"],
        DOUBLE: ["1", "2.50", "-0.3", "", "12345.678", '"7"'],
        TIMESTAMP_NTZ: [
            "",
            *[
                f"{start + timedelta(seconds=rng.randrange(9)):%Y-%m-%d %H:%M:%S}"
                for start in _START_TIMES
            ],
        ],
    }
    corrupt_values = [
        "x7",
        "12.5",
        "+1",
        " 1",
        "1e3",
        '"12,50"',
        "9" * 19,
        "2019-02-29 00:00:00",
        "2019-01-01T00:00:00",
    ]
    fields = [rng.choice(valid_values[data_type]) for _, data_type in feed.columns]
    if rng.random() < 0.2:
        fields[rng.randrange(len(fields))] = rng.choice(corrupt_values)
    line = ",".join(fields)
    return rng.choice(
        [line] * 30
        + [",".join(fields[:4]), f"{line},", "", "  ", header.upper(), "noise" * 2000]
    )


def _files(rng: Random, rows: int) -> tuple[list[tuple], list[tuple]]:
    suffixes = [
        ("2019-01", ".csv.gz"),
        ("2019-01", ".csv.tmp"),
        ("2019-09", ".csv"),
        ("2020-01", ".csv.gz"),
    ]
    files = [
        ("tram_tripdata_2019-01.csv", "tram", "2019-01", "stop,seats"),
        ("tram.tmp", "tram", "2019-02", "stop"),
    ]
    lines = []
    for feed in ALL_FEEDS:
        header = ",".join(feed.names).title()
        files.append(
            (f"{feed.service}_tripdata_2019-02.csv.gz", feed.service, "2019-02", header)
        )
        for month, suffix in suffixes:
            name = f"{feed.service}_tripdata_{month}{suffix}"
            files.append((name, feed.service, month, header))
            lines += [
                (name, 3 * i, _generate_csv_line(rng, feed, header))
                for i in range(rows // 10)
            ]
    unmatched_lines = [
        ("tram_tripdata_2019-01.csv", 1, "7,40"),
        ("unlisted.csv", 1, "1,2"),
    ]
    return files, lines + unmatched_lines[:rows]


def _generate_schema_drift_files(
    rng: Random, rows: int
) -> tuple[list[tuple], list[tuple]]:
    """Generate files with reordered, missing, duplicate and extra columns."""
    files, lines = [], []
    for feed in MODELLED_FEEDS:
        for month, suffix in [
            ("2021-01", ".csv.gz"),
            ("2021-01", "_b.csv"),
            ("2021-02", ".csv.part"),
        ]:
            columns = [
                *rng.sample(feed.columns, len(feed.columns) - 2),
                ('"Note, ""é`"', STRING),
                (" extra", STRING),
            ]
            rng.shuffle(columns)
            drifted_feed = Feed(
                feed.service, feed.label, (*columns, (columns[0][0], STRING))
            )
            name, header = (
                f"{feed.service}_tripdata_{month}{suffix}",
                ",".join(drifted_feed.names).upper(),
            )
            files.append((name, feed.service, month, header))
            lines += [
                (name, i, _generate_csv_line(rng, drifted_feed, header))
                for i in range(rows // 10)
            ]
    return files, lines


def _generate_records(rng: Random, rows: int) -> list[tuple]:
    """Generate topic records, including late, duplicate and malformed messages."""

    def format_timestamp(timestamp: datetime | None) -> str:
        return (
            f"{timestamp.isoformat(timespec='milliseconds')}Z"
            if timestamp
            else rng.choice(["", "pending"])
        )

    bases = [
        "Q1",
        "Q1",
        "Q1",
        " q1 ",
        "Q2",
        "",
        '""',
        '"Ünï, cab"',
        '"the \\"late\\" line"',
    ]
    locations = ["1", "1", "1", "2", "3", "4", "5", "999", "", "12.0", "99999999999"]
    records = []
    for offset in range(rows):
        topic = rng.choice(
            ["rides"] * 7 + ["rides_metrics"] * 2 + ["rides_mirror", "other"]
        )
        pickup = _add_random_offset(rng, rng.choice(_START_TIMES[-5:]), _START_OFFSETS)
        dropoff = _add_random_offset(rng, pickup, _DURATIONS[3:7])
        fields = [
            format_timestamp(pickup),
            format_timestamp(dropoff),
            *rng.choices(locations, k=2),
        ]
        if topic != "rides_metrics":
            fields = [
                rng.choice(bases),
                *fields,
                rng.choice(["1.0", "", "NaN", "x"]),
                rng.choice(bases),
            ]
        value = ",".join(fields).encode()
        value = rng.choice(
            [value] * 20 + [value + b",more", ",".join(fields[:3]).encode(), b"", None]
        )
        msg_time = datetime(2022, 4, 12, 8, 58, tzinfo=timezone.utc) + timedelta(
            seconds=offset // 10 * 5
        )
        msg_time -= timedelta(
            seconds=rng.choice([0, 0, 0, 0.001, 15, 15.001, 20, 300, 3000])
        )
        key = rng.choice([b"Q1", " é ".encode(), b"#", b"", None])
        record = (topic, offset % 2, offset * 1000, msg_time, key, value)
        source_record = (
            rng.choice(records) if records and rng.random() < 0.15 else record
        )
        records.append((source_record[0], *record[1:3], *source_record[3:]))
    return records


def _write(output_dir: Path, table: str, schema: str, rows: list[tuple]) -> None:
    fields = [field.replace("`", "").split() for field in schema.split(",")]
    columns = {
        name: pa.array([row[i] for row in rows], ARROW_TYPES[data_type])
        for i, (name, data_type) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), output_dir / f"{table}.parquet")


def write_tables(output_dir: Path, rows: int, seed: int = 1) -> str:
    """Write all landed tables to ``output_dir``. Variable-size tables get about ``rows`` rows."""
    rng = Random(seed)
    for feed in MODELLED_FEEDS:
        _write(
            output_dir,
            f"{feed.service}_trips",
            feed.landed_schema,
            _trips(rng, feed, rows),
        )
    files, lines = _files(rng, rows)
    _write(output_dir, "zone_lookup", ZONE_SCHEMA, ZONES)
    _write(output_dir, "trip_files", FILE_SCHEMA, files)
    _write(output_dir, "trip_file_lines", FILE_LINE_SCHEMA, lines)
    _write(output_dir, "ride_messages", RECORD_SCHEMA, _generate_records(rng, rows))
    files, lines = _generate_schema_drift_files(rng, rows)
    _write(output_dir, "later_files", FILE_SCHEMA, files)
    _write(output_dir, "later_file_lines", FILE_LINE_SCHEMA, lines)
    return str(output_dir)
