"""Tests for top-k search against brute-force scoring of all pairs."""

from __future__ import annotations

import math
import random

import pytest

from kerbline.llm.search import quantise_embeddings, find_top_matches
from kerbline.session import create_small_dataframe
from tests.llm.texts import with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def make_vectors_df(spark, rows):
    return quantise_embeddings(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, "vec_id long, embedding array<double>"),
            "entries",
            "score",
        )
    )


@pytest.mark.parametrize("block_size", [7, 4096])
def test_sparse_vectors_with_many_ties_match_brute_force(spark, block_size):
    rng = random.Random(0)
    rows = [
        (vec_id, rng.choices([0, 0, 0, 0.5, -0.0001, 0.0009], k=rng.randrange(7)))
        for vec_id in range(-40, 110)
    ]
    quantised = {
        vec_id: [math.floor(1024 * x) for x in vector] for vec_id, vector in rows
    }
    expected = []
    for query_id in range(-40, 110, 10):
        scored = sorted(
            (
                -sum(a * b for a, b in zip(quantised[query_id], quantised[vec_id])),
                vec_id,
            )
            for vec_id in quantised
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:10], 1)
        ]
    vectors = make_vectors_df(spark, rows)
    matches = find_top_matches(
        vectors.filter("vec_id % 10 = 0"), vectors, block_size=block_size
    )
    assert collect_sorted_rows(matches) == expected
    assert "Broadcast" not in get_physical_plan(matches)


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (3, None),
        (4, [None]),
        (5, [math.nan]),
        (6, [-math.inf]),
        (None, [1.0]),
    ]
    vectors = make_vectors_df(
        spark,
        [(0, [2e6]), (0, [2e6]), (1, [-2e6]), (1, [-2e6]), (2, []), *invalid_rows],
    )
    large_negative_score = -((1024 * 2_000_000) ** 2)
    assert collect_sorted_rows(
        find_top_matches(vectors.filter("vec_id IN (0, 3, 5)"), vectors)
    ) == [
        (0, 1, 2, 0),
        (0, 2, 1, large_negative_score),
        (0, 3, 1, large_negative_score),
    ]
    assert collect_sorted_rows(find_top_matches(vectors, vectors.filter("false"))) == []


def test_large_components_score_exactly_and_saturate_at_int64_limits(spark):
    large_value = 2.0**40
    vectors = make_vectors_df(
        spark,
        [
            (0, [large_value, large_value, 1]),
            (1, [large_value, -large_value, 3]),
            (2, [1e300]),
            (3, [-1e30]),
        ],
    )
    expected = [(0, 1, 2, 2**63 - 1), (0, 2, 1, 3 * 2**20), (0, 3, 3, -(2**63))]
    assert (
        collect_sorted_rows(find_top_matches(vectors.filter("vec_id = 0"), vectors))
        == expected
    )
