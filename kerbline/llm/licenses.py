"""Detect licence notices with ordered signature rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_letters, digits

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame

from kerbline.llm.batches import rows_to_columns, with_computed_columns
from kerbline.llm.columns import encode_utf8
from kerbline.llm.license_rules import RULES, Rule

_RESULT_SCHEMA = """
    n_words long,
    detections array<struct<rule: int, label: string, start_word: long, end_word: long, suppressed: boolean>>,
    licenses array<string>,
    score double
"""
# Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()


def extract_keyword(pattern: str) -> str:
    """Return the longest literal required by every match of ``pattern``, including spaces around whole words."""
    masked = re.sub(r"\\.|\[[^]]*]", ".", f" {pattern} ")
    n_replaced = 1
    while n_replaced:
        masked, n_replaced = re.subn(r"\([^()]*\)", ".", masked)
    keyword = max(re.split(r".(?:[?*]|\{[^}]*})|[.+?^$]", masked), key=len)
    if "|" in masked or len(keyword.strip()) < 2:
        raise ValueError(
            f"{pattern!r} needs some plain text outside its groups and alternatives"
        )
    return keyword


class LicenseScanner:
    """Match rules against a text, prefiltering them by keyword in a single Aho-Corasick pass."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns: dict[int, re.Pattern] = {}
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            rule_ids_by_keyword[extract_keyword(rule.pattern)].append(rule_id)
        self._keywords = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self._keywords.add_word(keyword, rule_ids)
        self._keywords.make_automaton()

    def _pattern(self, rule_id: int) -> re.Pattern:
        """Compile and cache a rule's regex, using a lookahead so that overlapping matches are found."""
        if rule_id not in self._patterns:
            self._patterns[rule_id] = re.compile(
                f" (?=({self._rules[rule_id].pattern}) )"
            )
        return self._patterns[rule_id]

    def _matches(self, text: str) -> list[tuple[int, int, int]]:
        """Return (start word, end word, rule index) per match. Each word in ``text`` must have a space on both sides."""
        candidates = (
            {
                rule_id
                for _, rule_ids in self._keywords.iter(text)
                for rule_id in rule_ids
            }
            if self._rules
            else ()
        )
        char_spans = [
            (match.start(), match.end(1), i)
            for i in candidates
            for match in self._pattern(i).finditer(text)
        ]
        if not char_spans:
            return []
        space_offsets = np.flatnonzero(
            np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" ")
        )
        return [
            (*space_offsets.searchsorted((start, end)).tolist(), rule_id)
            for start, end, rule_id in char_spans
        ]

    def _standing(
        self, matches: list[tuple[int, int, int]]
    ) -> set[tuple[int, int, int]]:
        """Return the unsuppressed matches: drop nested ones, then resolve overlaps by priority and rule order."""

        def precedence(match: tuple[int, int, int]) -> tuple[int, int]:
            return -self._rules[match[2]].priority, match[2]

        outermost, max_end = [], 0
        for match in sorted(
            matches, key=lambda match: (match[0], -match[1], precedence(match))
        ):
            if match[1] > max_end:
                outermost.append(match)
                max_end = match[1]
        unsuppressed, covered_words = set(), set()
        for match in sorted(outermost, key=precedence):
            if covered_words.isdisjoint(word_range := range(*match[:2])):
                covered_words.update(word_range)
                unsuppressed.add(match)
        return unsuppressed

    def __call__(self, text: bytes) -> tuple:
        words = text.translate(_NORMALIZATION_TABLE).split()
        matches = sorted(
            self._matches(b" ".join([b"", *words, b""]).decode(errors="replace"))
        )
        unsuppressed = self._standing(matches)
        detections = [
            (i, self._rules[i].label, *span, (*span, i) not in unsuppressed)
            for *span, i in matches
        ]
        labeled_rules = [
            self._rules[rule_id]
            for _, _, rule_id in unsuppressed
            if self._rules[rule_id].label
        ]
        score = max((rule.priority for rule in labeled_rules), default=0) / 100
        return (
            len(words),
            detections,
            sorted({rule.label for rule in labeled_rules}),
            score,
        )


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document's full ``text`` and add ``n_words``, ``detections``, ``licenses`` and ``score``.

    ``detections`` lists every match in order, with its ``rule`` (an index into ``rules``), its ``label``
    and its zero-based word span from ``start_word`` to ``end_word`` (exclusive). A match is ``suppressed``
    if it is nested in another or overlaps one of higher priority; ties go to the earlier rule.
    ``licenses`` holds the sorted distinct labels of the unsuppressed matches, and ``score`` is the
    highest priority among those that have a label, divided by 100.

    A null or empty text has no words or detections and scores 0. All rows are preserved, including
    duplicates. Existing columns with the same names as the output columns are replaced.
    """

    def make_batch_scanner():
        scanner = LicenseScanner(rules)
        return lambda texts: rows_to_columns(
            [scanner(text) for text in texts.to_pylist()], 4
        )

    return with_computed_columns(
        docs, [encode_utf8("text")], make_batch_scanner, _RESULT_SCHEMA
    )
