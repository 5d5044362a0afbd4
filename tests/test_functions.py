"""Tests that compare column expressions with plain Python reference implementations."""

from __future__ import annotations

import math
import re
from datetime import datetime
from decimal import ROUND_HALF_UP, Context, Decimal, localcontext
from itertools import product

import pytest
from pyspark.sql.functions import count_distinct, expr

from kerbline.feeds import FHV, DOUBLE, STRING, TIMESTAMP_NTZ, BIGINT, Feed
from kerbline.functions import codes, messages, numbers, times
from kerbline.session import create_small_dataframe
from kerbline.sources.trip_files import bad_lines, parse_valid_trips
from tests.support import collect_sorted_rows


def make_lines_df(spark, lines):
    """Build a DataFrame of raw lines, copying each into ``source_month`` to trace parsed rows to their input."""
    rows = [("f.csv", line, line) for line in lines]
    return create_small_dataframe(
        spark, rows, "file_name string, line_text string, source_month string"
    )


def as_time(text):
    try:
        return (
            datetime.fromisoformat(text)
            if re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text)
            else None
        )
    except ValueError:
        return None


def as_whole(text):
    number = (
        int(text.removesuffix(".0")) if re.fullmatch(r"-?[0-9]+(\.0)?", text) else None
    )
    return number if number is not None and -(2**63) <= number < 2**63 else None


def as_number(text):
    return float(text) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


# Synthetic field values, most of them deliberately malformed.
NUMERIC_EDGE_CASES = [
    " 1",
    "1 ",
    *"- . 1. .5 +1 1e3 NaN 0x1 ١٢ 1.00 12.5 -0 --1 $9.50 7.5.0".split(),
]
DATE_EDGE_CASES = [
    f"{year}-{month:02d}-{day:02d} 00:00:00"
    for year, month, day in product(
        [1900, 2000, 2019, 2020], range(14), [0, 1, *range(28, 33)]
    )
]
TIME_EDGE_CASES = [
    f"2019-03-10 {h:02d}:{m:02d}:{s:02d}"
    for h, m, s in product([0, 2, 19, 23, 24], [0, 59, 60], [0, 59, 60])
]
BIGINT_EDGE_CASES = [
    str(sign * (2**63 + step * 10**power))
    for sign, power, step in product([1, -1], range(20), [1, -1, 0])
]


@pytest.mark.parametrize(
    ("kind", "read", "fields"),
    [
        (
            TIMESTAMP_NTZ,
            as_time,
            [
                *DATE_EDGE_CASES,
                *TIME_EDGE_CASES,
                "2019-01-01",
                "2019-1-1 0:0:0",
                "2019-01-01 00:00:00.5",
                "03/15/2019 10:22",
            ],
        ),
        (
            BIGINT,
            as_whole,
            [
                *BIGINT_EDGE_CASES,
                *[f"{limit}.0" for limit in BIGINT_EDGE_CASES],
                "0" * 30 + "7",
                "0",
                "12.0",
                *NUMERIC_EDGE_CASES,
            ],
        ),
        (DOUBLE, as_number, ["0", "-12.50", "007.250", "9" * 30, *NUMERIC_EDGE_CASES]),
    ],
    ids=["time", "whole", "number"],
)
def test_field_validation_matches_python_parser(spark, kind, read, fields):
    feed = Feed("test", "Test", (("label", STRING), ("value", kind)))
    expected = {
        line: read(field)
        for field in fields
        for line in (f"a,{field}", f'"a,b","{field}"')
    }
    lines_df = make_lines_df(spark, expected)
    parsed_values = {
        line: value
        for _, value, line in collect_sorted_rows(parse_valid_trips(lines_df, feed))
    }
    assert parsed_values == {
        line: value for line, value in expected.items() if value is not None
    }
    invalid_rows = collect_sorted_rows(
        bad_lines(lines_df, feed).select("line_text", "reason", "field_no")
    )
    assert invalid_rows == [
        (line, "bad_value", 2) for line in sorted(set(expected) - set(parsed_values))
    ]


def test_strings_of_any_length_are_unquoted_without_trimming(spark):
    long_text = 'say "hi", ' * 20_000
    cases = {
        " a ": " a ",
        '"a,b"': "a,b",
        '""': None,
        "": None,
        "a\\": "a\\",
        '"a\\"': "a\\",
        "#": "#",
        "夜": "夜",
    }
    cases["a\uffffb"] = "a\uffffb"
    cases['"' + long_text.replace('"', '""') + '"'] = long_text
    trips = parse_valid_trips(
        make_lines_df(spark, [f"{field},,,,,,{field}" for field in cases]), FHV
    )
    assert {row[-1]: (row[0], row[6]) for row in collect_sorted_rows(trips)} == {
        f"{field},,,,,,{field}": (text, text) for field, text in cases.items()
    }


def test_bad_lines_report_first_validation_error(spark):
    # Synthetic, deliberately malformed lines.
    expected_errors = {
        ",".join(FHV.names).upper(): ("header", None),
        ",,,,,": ("field_count", None),
        "," * 50_000: ("field_count", None),
        '"a,b",,,,,': ("field_count", None),
        "a,,never,x,,,": ("bad_value", 3),
        '"unclosed,,,,,,': ("bad_value", 1),
    }
    invalid_rows = bad_lines(make_lines_df(spark, expected_errors), FHV).collect()
    assert {
        row.line_text: (row.reason, row.field_no) for row in invalid_rows
    } == expected_errors


def test_exact_sum_equals_decimal_arithmetic(spark):
    mixed_magnitudes = [12.55, -2.5, 1e-9, 0.1234567896, 9999.99, 1e4, 1e27]
    groups = [
        [0.1] * 10,
        mixed_magnitudes,
        [5e28, 0.01],
        [None, math.nan, 1e30],
        [1e-9],
    ]
    df = create_small_dataframe(
        spark,
        [(n, x) for n, group in enumerate(groups) for x in group],
        "n int, x double",
    )
    expected = []
    with localcontext(Context(prec=60, rounding=ROUND_HALF_UP)):
        for group in groups:
            valid = [
                Decimal(repr(x)).quantize(Decimal("1e-9"))
                for x in group
                if x is not None and abs(x) < 1e29
            ]
            expected.append(sum(valid) if valid else None)
    sums = df.groupBy("n").agg(numbers.exact_sum(df, "x"))
    assert sums.dtypes[1][1] == numbers.MONEY_TYPE
    assert collect_sorted_rows(sums) == list(enumerate(expected))


def test_to_cents_rounds_half_away_from_zero(spark):
    expected = {
        -0.125: -13,
        0.004: 0,
        0.29: 29,
        1.005: 101,
        1e15: 1e17,
        1e30: None,
        math.inf: None,
    }
    amounts = create_small_dataframe(
        spark, [(amount,) for amount in expected], "amount double"
    )
    assert (
        dict(collect_sorted_rows(amounts.select("amount", numbers.to_cents("amount"))))
        == expected
    )


def test_epoch_seconds_ignores_dst_and_rounds_down(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 58, 500_000),
        datetime(2019, 3, 10, 2, 30, 0, 999_999),
    ]
    df = create_small_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "moment timestamp_ntz"
    )
    expected = [
        (math.floor((timestamp - datetime(1970, 1, 1)).total_seconds()),)
        for timestamp in timestamps
    ]
    assert collect_sorted_rows(df.select(times.epoch_seconds("moment"))) == expected


def test_surrogate_keys_are_unique_per_distinct_input(spark):
    timestamps = [None, datetime(2019, 1, 1), datetime(2019, 1, 1, 0, 0, 0, 1)]
    pairs = list(
        product([None, "", " ", "=", "|", "null", "|=2019-01-01 00:00:00"], timestamps)
    )
    df = create_small_dataframe(spark, pairs * 2, "base string, moment timestamp_ntz")
    assert df.agg(
        count_distinct(expr(codes.surrogate_key_sql("base", "moment")))
    ).first()[0] == len(pairs)


def test_message_round_trip_preserves_special_characters(spark):
    texts = ["a,b", 'a"b', "a\\", "a,\\", '\\"', "a\nb", "a\r\nb", "#a", "é" * 5000]
    texts += [
        "a\uffffb",
        "\uffff",
        "a,\uffff",
        "\ufffe",
        "\ufffe1",
        "\ufffe0\uffff0",
        "\ufffe\uffff",
    ]
    df = create_small_dataframe(
        spark, [(f"\t {text}\n", 1) for text in texts], "text string, number int"
    )
    decoded = messages.deserialize_messages(
        df.select(messages.serialize_message(df).alias("msg_value")),
        "text string, number int",
    )
    assert collect_sorted_rows(decoded.drop("msg_value")) == [
        (text, 1) for text in sorted(texts)
    ]


def test_backslashes_are_escaped_only_in_quoted_fields(spark):
    df = create_small_dataframe(
        spark, [("a\\b,c", "a\\b")], "quoted string, plain string"
    )
    assert collect_sorted_rows(df.select(messages.serialize_message(df))) == [
        (r'"a\\b,c",a\b',)
    ]


def test_deserialization_ignores_extra_fields(spark):
    # Synthetic, deliberately oversized message values.
    commas = "," * 100_000
    expected = {
        f"Q1,7{commas}": ("Q1", 7),
        f'"a,\\"b",8,"x{commas}': ('a,"b', 8),
        f'"{commas}",9,x': (commas, 9),
        f'"x"y"{commas}"': ('"x"y"', None),
    }
    records = create_small_dataframe(
        spark, [(value,) for value in expected], "msg_value string"
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_rows(
            messages.deserialize_messages(records, "base string, zone int")
        )
    } == expected


def test_deserialization_replaces_invalid_utf8(spark):
    # Synthetic payload with deliberately invalid UTF-8.
    records = create_small_dataframe(
        spark, [(b"Q\xff1\xe2\x82,7",)], "msg_value binary"
    )
    assert collect_sorted_rows(
        messages.deserialize_messages(records, "base string, zone int").drop(
            "msg_value"
        )
    ) == [("Q\ufffd1\ufffd", 7)]
