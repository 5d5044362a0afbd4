"""Tests for the shared operators against brute-force references, using skewed keys."""

from __future__ import annotations

import math
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from kerbline.operators.joins import broadcast_if_small, prefilter_by_keys
from kerbline.operators.ranking import exact_quantiles
from kerbline.operators.sequences import merge_spans, with_running_aggregate
from kerbline.session import settings_applied, create_small_dataframe
from kerbline.workspace import stored
from tests.support import collect_sorted_rows

SKEWED_KEYS = ["hot"] * 300 + ["cold"] * 7 + [None] * 2 + ["lone"]


@pytest.mark.parametrize(
    ("aggregate", "brute_force"), [(F.sum, sum), (F.max, max), (F.min, min)]
)
def test_running_aggregate_carries_across_buckets(spark, aggregate, brute_force):
    rng = Random(1)
    positions = rng.sample(range(-500, 500), len(SKEWED_KEYS))
    rows = [
        (position, key, rng.randint(-9, 99))
        for key, position in zip(SKEWED_KEYS, positions, strict=True)
    ]
    df = create_small_dataframe(spark, rows, "place int, key string, value bigint")
    result = with_running_aggregate(
        df, "running", aggregate, "value", ["key"], "place", floor(col("place") / 16)
    )
    expected = [
        (*row, brute_force(v for p, k, v in rows if k == row[1] and p <= row[0]))
        for row in rows
    ]
    assert collect_sorted_rows(result) == sorted(expected)


def test_exact_quantiles_use_nearest_rank(spark):
    rng = Random(2)
    rows = [(key, rng.randint(-5, 20)) for key in SKEWED_KEYS]
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    df = create_small_dataframe(
        spark, [*rows, ("hot", None), ("blank", None)], "key string, value int"
    )
    expected = []
    for key in ["cold", "hot", "lone", None]:
        values = sorted(value for group, value in rows if group == key)
        expected.append(
            (
                key,
                len(values),
                *[values[math.ceil(q * len(values)) - 1] for q in quantiles.values()],
            )
        )
    assert (
        collect_sorted_rows(exact_quantiles(df, ["key"], "value", quantiles))
        == expected
    )


def test_merges_overlapping_but_not_adjacent_spans(spark):
    spans = [
        ("a", 0, 10, 1),
        ("a", 0, 2, 1),
        ("a", 3, 4, 2),
        ("a", 9, 12, 1),
        ("a", 12, 13, 1),
        ("b", 5, 6, 1),
    ]
    merged = merge_spans(
        create_small_dataframe(
            spark, spans, "key string, start int, end int, weight int"
        ),
        ["key"],
    )
    assert collect_sorted_rows(merged) == [
        ("a", 0, 12, 5),
        ("a", 12, 13, 1),
        ("b", 5, 6, 1),
    ]


def test_broadcast_hint_requires_known_small_size(spark):
    small_df = stored(spark.range(1000), "test")
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,)]), "id bigint"
    )
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(small_df, limit=100) is small_df
    assert broadcast_if_small(unknown_size_df) is unknown_size_df


def test_prefilter_keeps_null_keys_and_is_skipped_above_broadcast_threshold(spark):
    df = create_small_dataframe(
        spark, [(1, "a"), (1, None), (2, "a")], "number int, letter string"
    )
    keys_df = stored(df.filter("number = 1"), "test")
    assert collect_sorted_rows(prefilter_by_keys(df, keys_df, df.columns)) == [
        (1, "a"),
        (1, None),
    ]
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert collect_sorted_rows(
            prefilter_by_keys(df, keys_df, df.columns)
        ) == collect_sorted_rows(df)
