"""Tests for language identification: held-out accuracy and edge cases."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from kerbline.llm.language import fit_language_model, identify_languages
from kerbline.llm.queries import document_languages, read_table
from kerbline.session import create_small_dataframe
from tests.llm.texts import (
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def predicted(spark, sample_dir) -> list[tuple]:
    return collect_sorted_rows(document_languages(spark, sample_dir))


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_language_model(
        read_table(spark, sample_dir, "documents"), sample_size=80
    )


def test_classifies_held_out_documents_accurately(predicted, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(sample_dir, "documents")
    }
    held_out_rows = [row for row in predicted if row[1]]
    assert [row[0] for row in held_out_rows] == sorted(
        n for n in true_labels if zlib.crc32(str(n).encode()) % 4 == 2
    )
    assert (
        np.mean(
            [lang == true_labels[doc_id] for doc_id, _, lang, _, _ in held_out_rows]
        )
        > 0.98
    )
    assert np.mean([rejected for *_, rejected in held_out_rows]) < 0.02
    assert all(0 <= score <= 1 for _, _, _, score, _ in predicted)


def test_held_out_labels_do_not_affect_predictions(
    spark, sample_dir, predicted, tmp_path
):
    held_out_ids = [doc_id for doc_id, held_out, *_ in predicted if held_out]
    relabelled = when(col("doc_id").isin(held_out_ids), "xx").otherwise(col("lang"))
    docs = read_table(spark, sample_dir, "documents").withColumns(
        {"lang": relabelled, "source": lit("other")}
    )
    docs.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(document_languages(spark, str(tmp_path))) == predicted


def test_model_has_multiple_unit_norm_centroids(model):
    assert model.languages == ["de", "en", "es", "fr"] and len(model.owners) > 4
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_rejects_texts_without_letters_or_in_unknown_languages(
    spark, sample_dir, model
):
    german = max(
        (
            row["text"]
            for row in read_sample_rows(sample_dir, "documents")
            if row["lang"] == "de"
        ),
        key=len,
    )
    # Synthetic inputs: random letters, and languages absent from the training data.
    noise = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz   ", k=900))
    unknown_texts = [
        "Это предложение написано на другом языке. " * 9,
        "这是一个用中文写的句子" * 9,
        noise,
    ]
    texts = [
        None,
        "",
        "12 + 34 = 46!",
        *unknown_texts,
        german,
        german,
        german.upper().replace("SS", "ß") * 100,
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, enumerate(texts)), "score", "rejected"
    )
    rows = sorted(
        check_and_drop_conflicting_columns(identify_languages(docs, model)),
        key=lambda row: row["doc_id"],
    )
    assert [(row["lang_pred"], row["score"]) for row in rows[:3]] == [("und", 0)] * 3
    assert all(row["lang_pred"] in model.languages for row in rows[3:6])
    assert [row["lang_pred"] for row in rows[6:]] == ["de"] * 3
    assert [row["rejected"] for row in rows] == [True] * 6 + [False] * 3


def test_training_ignores_invalid_rows_and_ties_resolve_to_first_language(spark):
    rows = [
        ("b", "same words"),
        ("a", "same words"),
        ("a", "same words"),
        (None, "other"),
        ("c", None),
        ("d", "1"),
    ]
    labelled_df = create_small_dataframe(spark, rows, "lang string, text string")
    model = fit_language_model(labelled_df)
    assert model.languages == ["a", "b"]
    assert identify_languages(labelled_df, model).first()[2:] == (
        "a",
        pytest.approx(1),
        False,
    )
    empty_model = fit_language_model(labelled_df.filter("lang > 'b'"))
    assert identify_languages(labelled_df, empty_model).first()[2:] == ("und", 0, True)
