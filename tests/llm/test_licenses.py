"""Tests for licence rules, the keyword prefilter and overlap suppression. All notices are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis.strategies import from_regex

from kerbline.llm.license_rules import RULES, Rule
from kerbline.llm.licenses import LicenseScanner, extract_keyword, scan_licenses
from kerbline.llm.queries import license_mentions
from tests.llm.texts import (
    make_docs_df,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "the GNU General Public License, version 3.": ["gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3": [
        "agpl-3.0"
    ],
    "SPDX-License-Identifier: GPL-2.0-or-later OR BSD-3-Clause": [
        "bsd-3-clause",
        "gpl-2.0",
    ],
    "CC BY": ["cc-by"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "https://creativecommons.org/licenses/by-nc-sa/2.5/": ["cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 4.0 International": ["cc-by-sa-4.0"],
    "This is not licensed under the MIT License. Tous droits réservés.": [
        "all-rights-reserved"
    ],
    "Please submit licenses to Acc by Monday; Apache helicopters; Mit Lizenz": [],
}


@pytest.mark.parametrize("notice", NOTICES)
def test_reports_most_specific_license(notice):
    assert LicenseScanner(RULES)(notice.encode())[2] == NOTICES[notice]


def test_keyword_prefilter_has_no_false_negatives():
    scanner = LicenseScanner(RULES)
    assert len(set(RULES)) == len(RULES) > 200
    for rule_index, rule in enumerate(RULES):

        @settings(
            max_examples=4,
            deadline=None,
            derandomize=True,
            suppress_health_check=list(HealthCheck),
        )
        @given(from_regex(rule.pattern.replace("[^ ]+", "word"), fullmatch=True))
        def assert_rule_detected(text):
            assert rule_index in [
                detection[0] for detection in scanner(text.encode())[1]
            ], rule

        assert_rule_detected()


def test_detections_match_brute_force():
    rng = random.Random(0)
    scanner = LicenseScanner(RULES)
    for _ in range(10):
        words = re.findall(
            "[0-9a-zé]+", " ".join(rng.choices(list(NOTICES), k=6)).lower()
        )
        expected = {
            (rule_index, pos)
            for rule_index, rule in enumerate(RULES)
            for pos in range(len(words))
            if re.match(f"({rule.pattern}) ", " ".join([*words[pos:], ""]))
        }
        assert {
            (rule_index, pos)
            for rule_index, _, pos, _, _ in scanner(" ".join(words).encode())[1]
        } == expected


def test_overlaps_resolve_by_containment_then_priority_then_rule_order():
    rules = [
        Rule("inner", 90, "bb"),
        Rule("outer", 50, "aa bb cc"),
        Rule("weaker", 40, "cc dd"),
    ]
    rules += [Rule("twin", 50, "aa bb cc"), Rule("free", 10, "dd ee")]
    n_words, detections, licenses, score = LicenseScanner(rules)(b"aa bb cc dd ee")
    assert (n_words, len(detections), licenses, score) == (5, 5, ["free", "outer"], 0.5)


def test_rule_pattern_requires_keyword():
    assert extract_keyword("(gnu )?licen[cs]es? of gpl ?3") == " of gpl"
    with pytest.raises(ValueError):
        extract_keyword("mit|bsd")


def test_handles_edge_case_rows(spark):
    docs = [
        (1, None),
        (2, ""),
        (None, "ü " * 400_000 + "MIT\n_license"),
        (3, "cc by"),
        (3, "cc by"),
    ]
    rows = check_and_drop_conflicting_columns(
        scan_licenses(
            with_conflicting_columns(make_docs_df(spark, docs), "score", "licenses")
        )
    )
    actual = [
        (
            row["n_words"],
            [detection["start_word"] for detection in row["detections"]],
            row["score"],
        )
        for row in rows
    ]
    assert sorted(actual) == [
        (0, [], 0),
        (0, [], 0),
        (2, [0], 0.7),
        (2, [0], 0.7),
        (400_002, [400_000], 0.7),
    ]


def test_suppressed_base_phrases_still_count_as_mentions(spark, tmp_path):
    make_docs_df(spark, [(1, "See CC BY-SA 4.0, cc cc by")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    both_licenses = "cc-by,cc-by-sa-4.0"
    assert collect_sorted_rows(license_mentions(spark, str(tmp_path))) == [
        (1, 9, 2, 1, 7, "cc-by", both_licenses, 0.85, both_licenses)
    ]
