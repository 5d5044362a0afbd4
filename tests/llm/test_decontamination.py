"""Tests for decontamination against a brute-force n-gram matching reference."""

from __future__ import annotations

import re

import pytest

from kerbline.llm.decontamination import with_contamination
from kerbline.session import create_small_dataframe
from kerbline.workspace import stored
from tests.llm.texts import (
    make_docs_df,
    text_of,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)
from tests.support import get_physical_plan, collect_sorted_rows


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(text: str | None, items: list[tuple], window_words: int = 10) -> tuple:
    tokens = reference_tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        ngram_size = min(window_words, len(item := reference_tokenize(item)))
        ngrams = {
            tuple(item[pos : pos + ngram_size])
            for pos in range(len(item) - ngram_size + 1)
            if item
        }
        for pos in range(len(tokens)):
            if tuple(tokens[pos : pos + ngram_size]) in ngrams:
                matched_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    return (
        len(tokens),
        sorted(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
        bool(matched_positions),
    )


def run_decontamination(spark, docs: list[tuple], items: list[tuple]) -> list[dict]:
    benchmark = with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string"),
        "words",
        "window",
    )
    result = with_contamination(
        with_conflicting_columns(make_docs_df(spark, docs), "n_words", "contaminated"),
        benchmark,
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result))
    rows = check_and_drop_conflicting_columns(result)
    assert len(rows) == len(docs)
    for row in rows:
        assert tuple(row.values())[2:] == brute_force(row["text"], items), row["doc_id"]
    return rows


def test_small_vocabulary_texts_match_brute_force(spark):
    items = [(n, text_of(words(n, 6 + n % 12, 3))) for n in range(25)]
    rows = run_decontamination(
        spark, [(n, text_of(words(100 + n, n, 3))) for n in range(200)], items
    )
    assert 30 < sum(row["contaminated"] for row in rows) < 170


def test_handles_edge_case_rows(spark):
    item = words(1, 14)
    items = [
        (10, text_of(item)),
        (9, text_of(item[2:12])),
        (9, text_of(item[2:12])),
        (3, "Solo"),
        (4, "É-two words"),
    ]
    items += [(5, None), (6, " ... "), (None, "nameless item"), (7, "ha " * 12)]
    docs = [
        (1, text_of(item).upper()),
        (1, text_of(item).upper()),
        (1, "clean"),
        (None, "a_solo!"),
        (2, None),
        (3, ""),
    ]
    docs += [
        (4, text_of(item[:9])),
        (5, text_of(item[5:], ["x"])),
        (6, "é two words"),
        (7, "É TWO\nwords"),
    ]
    docs += [
        (8, "a nameless item"),
        (9, "ha " * 3000),
        (10, text_of(words(2, 100_000), item[4:])),
    ]
    rows = run_decontamination(spark, docs, items)
    assert {row["doc_id"] for row in rows if row["contaminated"]} == {
        1,
        None,
        7,
        8,
        9,
        10,
    }


@pytest.mark.parametrize(("window_words", "shingle_words"), [(7, 2), (3, 5)])
def test_matches_ngrams_at_text_boundaries_with_duplicate_ids(
    spark, window_words, shingle_words
):
    item = words(1, 12)
    items = [(1, text_of(item)), (None, text_of(item[:8]))]
    texts = [
        None,
        "",
        *[
            text_of(item[start:end])
            for start in range(12)
            for end in range(start + 1, 13)
        ],
    ]
    texts += [text_of(item[:pos], ["x"], item[pos + 1 :]) for pos in range(12)]
    docs = make_docs_df(
        spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)]
    )
    benchmark = create_small_dataframe(spark, items, "item_id long, text string")
    rows = collect_sorted_rows(
        with_contamination(docs, benchmark, window_words, shingle_words)
    )
    assert rows == [
        (*doc, *brute_force(doc[1], items, window_words))
        for doc in collect_sorted_rows(docs)
    ]


def test_text_column_is_not_shuffled_unless_selected(spark):
    docs = stored(
        make_docs_df(spark, [(1, "some words"), (2, "other text here")]), "test"
    )
    result = with_contamination(
        docs,
        create_small_dataframe(spark, [(7, "some words")], "item_id long, text string"),
    ).drop("text")
    shuffle_inputs = re.findall(
        r"Input .*(?=\nArguments: hashpartitioning)", get_physical_plan(result)
    )
    assert shuffle_inputs and not any("text#" in columns for columns in shuffle_inputs)
    assert collect_sorted_rows(result) == [
        (1, 2, [0, 1], ["7"], True),
        (2, 3, [], [], False),
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert not run_decontamination(spark, [(1, "some words")], [])[0]["contaminated"]
