"""Tests for the Jaccard similarity join against a brute-force all-pairs reference."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from kerbline.llm import jaccard
from kerbline.llm.prefixes import signatures
from kerbline.session import create_small_dataframe
from tests.llm.texts import (
    make_docs_df,
    text_of,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)
from tests.support import collect_sorted_rows


def build_shingle_sets(docs: list[tuple], width: int) -> dict[int, frozenset]:
    shingle_sets = {}
    for doc_id, text in docs:
        tokens = text.encode().lower().split()
        starts = range(max(len(tokens) - width, 0) + 1)
        shingle_sets[doc_id] = frozenset(
            tuple(tokens[pos : pos + width]) for pos in starts if tokens
        )
    return shingle_sets


def brute_force(docs: list[tuple], width: int, threshold: Fraction) -> list[tuple]:
    shingle_sets = build_shingle_sets(docs, width)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, x), (b, y) in combinations(shingle_sets.items(), 2):
        if x and len(x & y) >= threshold * len(x | y):
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    )


def generate_near_duplicate_docs(seed: int) -> list[tuple]:
    """Generate texts by successive small edits over a small vocabulary, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, length in enumerate((2, 5, 9, 18, 33, 36, 66, 70, 130, 260)):
        variants = [words(cluster_id, length, 30)]
        for _ in range(40):
            variant = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + length // 30)):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 2)] = words(
                    rng.random(), rng.randint(0, 2), 30
                )
            variants.append(variant)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize(
    ("width", "similarity", "class_limits"),
    [(4, "0.85", (64, 4096)), (5, "0.8", (2, 12)), (2, "0.7", (0, 0))],
)
def test_groups_match_brute_force(spark, width, similarity, class_limits):
    docs = generate_near_duplicate_docs(width)
    actual = jaccard.find_near_duplicate_groups(
        make_docs_df(spark, docs), width, float(similarity), class_limits, 200_000
    )
    expected = brute_force(docs, width, Fraction(similarity))
    assert 20 < len({component for _, _, component in expected}) < 350
    assert collect_sorted_rows(actual) == expected


def test_join_finds_all_similar_pairs_of_distinct_sets(spark):
    docs = generate_near_duplicate_docs(0)
    first_id_by_set = {}
    expected = [
        (first_id_by_set.setdefault(shingles, doc_id), doc_id, 1)
        for doc_id, shingles in build_shingle_sets(docs, 3).items()
        if shingles
    ]
    expected += [
        (a, b, len(x & y) / len(x | y))
        for (x, a), (y, b) in combinations(first_id_by_set.items(), 2)
    ]
    actual = jaccard.similar_pairs(
        make_docs_df(spark, docs), 3, 0.75, class_limits=(3, 20)
    )
    assert collect_sorted_rows(actual) == sorted(
        (a, b, similarity)
        for a, b, similarity in expected
        if a != b and similarity >= 0.75
    )


@pytest.mark.parametrize("class_limits", [(), (0,), (0, 0), (3, 6), (2, 4, 7)])
def test_similar_sets_share_a_signature_within_size_bounds(class_limits):
    rng = np.random.default_rng(0)
    for _ in range(600):
        threshold = Fraction(int(rng.integers(10, 21)), 20)
        overlap = int(rng.integers(1, 70))
        tokens = np.sort(rng.integers(0, 2**63, int(overlap / threshold), np.uint64))
        frequencies = rng.integers(1, 10, len(tokens))
        # In about half of the trials the differing tokens are the rarest, which is the worst case.
        token_order = np.argsort(
            frequencies if rng.random() < 0.5 else rng.random(len(tokens)),
            kind="stable",
        )
        exclusions = np.split(
            rng.permutation(token_order[: len(tokens) - overlap]),
            [rng.integers(len(tokens) - overlap + 1)],
        )
        x, y = (
            np.setdiff1d(np.arange(len(tokens)), excluded) for excluded in exclusions
        )
        x_signatures, y_signatures = (
            signatures(
                tokens[indices],
                frequencies[indices],
                len(indices),
                threshold,
                class_limits,
            )
            for indices in (x, y)
        )
        assert any(
            x_signatures[key] >= len(y) and y_signatures[key] >= len(x)
            for key in x_signatures.keys() & y_signatures.keys()
        )


def test_frequent_tokens_produce_only_composite_signatures():
    tokens = np.random.default_rng(1).integers(0, 2**62, 100, np.uint64)
    rare, frequent = (
        signatures(np.sort(tokens), np.full(100, n), 100, Fraction(4, 5), (10, 20))
        for n in (2, 15)
    )
    assert set(rare) <= set(tokens.tolist()) and len(rare) == 21
    assert frequent and set(frequent).isdisjoint(tokens.tolist())


def test_large_near_duplicate_group_needs_few_comparisons(spark, monkeypatch):
    base_words = words(1, 120)
    pair_counts = []
    original_verify = jaccard._verified
    docs = [
        (n, text_of(base_words[: n % 120], [f"own{n}"], base_words[n % 120 + 1 :]))
        for n in range(1500)
    ]

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert {
        row.component_id
        for row in jaccard.find_near_duplicate_groups(
            make_docs_df(spark, docs)
        ).collect()
    } == {0}
    assert sum(pair_counts) < 6 * len(docs)


def test_handles_edge_case_rows_and_exact_threshold(spark):
    base_words = words(1, 23)
    long_doc_words = words(2, 150_000)
    docs = [
        *[
            (1, text_of(base_words)),
            (2, text_of(base_words[:20])),
            (3, text_of(base_words[4:])),
        ],
        *[(4, None), (5, None), (6, ""), (7, " \t\n")],
        *[
            (8, "Two\x0bWORDS"),
            (9, " two words\r\n"),
            (9, " two words\r\n"),
            (None, "two words"),
            (10, "two\xa0words"),
        ],
        *[
            (11, "É"),
            (12, "é"),
            (13, text_of(long_doc_words)),
            (14, text_of(long_doc_words[9000:])),
        ],
        *[
            (15, "first text"),
            (16, "first text"),
            (16, "second text"),
            (17, "second text"),
        ],
    ]
    assert collect_sorted_rows(
        jaccard.find_near_duplicate_groups(
            with_conflicting_columns(make_docs_df(spark, docs), "size"), 4, 0.85
        )
    ) == [
        *[
            (1, 20, 1),
            (2, 17, 1),
            (3, 16, 3),
            (4, 0, 4),
            (5, 0, 5),
            (6, 0, 6),
            (7, 0, 7),
        ],
        *[
            (8, 1, 8),
            (9, 1, 8),
            (9, 1, 8),
            (10, 1, 10),
            (11, 1, 11),
            (12, 1, 12),
            (13, 149_997, 13),
            (14, 140_997, 13),
        ],
        *[(15, 1, 15), (16, 1, 15), (16, 1, 15), (17, 1, 15), (None, 1, None)],
    ]


def test_deduplication_keeps_lowest_id_per_group_with_all_columns(spark):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(2, "a b"), (1, "A b"), (3, None), (None, "a b")])
    )
    assert {
        row["doc_id"]
        for row in check_and_drop_conflicting_columns(
            jaccard.drop_near_duplicates(docs)
        )
    } == {1, 3, None}


def test_deduplication_keeps_one_row_per_distinct_text_of_an_id(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (1, "a b", "y"),
        (1, "a b", None),
        (1, "other", "x"),
    ]
    rows += [
        (2, "a b", "x"),
        (2, "a b", "x"),
        (3, None, "x"),
        (3, None, "x"),
        (3, "", "x"),
        (4, "alone", "x"),
    ]
    outputs = []
    for input_rows in (rows, rows[::-1]):
        docs = with_conflicting_columns(
            create_small_dataframe(
                spark, input_rows, "doc_id long, text string, source string"
            ),
            "digest",
            "place",
        )
        result = check_and_drop_conflicting_columns(
            jaccard.drop_near_duplicates(
                docs.withColumn("tags", expr("map(1, source)"))
            )
        )
        outputs.append(
            sorted(
                ((row["doc_id"], row["text"], row["source"]) for row in result),
                key=repr,
            )
        )
    assert [row[:2] for row in outputs[0]] == [
        (1, "a b"),
        (1, "other"),
        (3, ""),
        (3, None),
        (4, "alone"),
    ]
    assert outputs[0] == outputs[1] and set(outputs[0]) <= set(rows)
