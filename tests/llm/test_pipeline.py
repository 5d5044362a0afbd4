"""End-to-end test of the corpus pipeline on sample documents, with test cases injected for each stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from kerbline.llm.pieces import decode_ids
from kerbline.llm.queries import load_standard_piece_model
from kerbline.session import create_small_dataframe
from tests.llm.texts import (
    read_sample_rows,
    text_of,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def prose(sample_dir) -> list[list[str]]:
    """Return unrelated synthetic 200-word texts built from the English sample documents."""
    english_words = " ".join(
        row["text"]
        for row in read_sample_rows(sample_dir, "documents")
        if row["lang"] == "en"
    ).split()
    return [english_words[start::401][:200] for start in range(50)]


def test_each_stage_drops_only_expected_documents(spark, prose, tmp_path, monkeypatch):
    texts = dict(enumerate(map(" ".join, prose[:40])))
    texts |= {
        100: None,
        101: "123 456",
        102: "Это предложение написано на другом языке. " * 20,
    }
    texts |= {200: texts[0], 201: text_of(prose[1][:100], ["changed"], prose[1][101:])}
    texts |= {
        300: text_of(prose[40], prose[2][:60], prose[41]),
        301: text_of(prose[3][:70]),
    }
    texts |= {400: text_of(prose[42], prose[43][5:17])}
    docs = [
        (doc_id, text, "en" if doc_id < 30 else None, None, text and len(text))
        for doc_id, text in texts.items()
    ]
    input_df = with_conflicting_columns(
        create_small_dataframe(spark, [*docs, docs[5]], SCHEMA),
        "score",
        "rejected",
        "n_words",
        "contaminated",
    )
    input_df.write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = create_small_dataframe(
        spark, [(1, text_of(prose[43][:30]))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))

    stage_dfs = []
    original_stored = corpus_pipeline.stored
    monkeypatch.setattr(
        corpus_pipeline,
        "stored",
        lambda *args: stage_dfs.append(original_stored(*args)) or stage_dfs[-1],
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    ids_by_stage = [
        set(texts),
        *({row.doc_id for row in df.select("doc_id").collect()} for df in stage_dfs),
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{100, 101, 102}, {200, 201}, {301}, {400}, set()]
    assert all(df.dtypes == input_df.dtypes for df in stage_dfs[:-1])
    rows = check_and_drop_conflicting_columns(
        decode_ids(encoded_df, load_standard_piece_model())
    )
    expected = texts | {300: text_of(prose[40], prose[41])}
    assert sorted(row["doc_id"] for row in rows) == [*range(40), 300]
    for row in rows:
        assert (row["decoded"], row["n_chars"]) == (
            expected[row["doc_id"]],
            len(expected[row["doc_id"]]),
        )
        assert (
            row["round_trips"]
            and row["score"] == "score"
            and row["n_words"] == "n_words"
        )
