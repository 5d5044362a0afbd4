"""Tests for the prefix-table tokenizer against the sentencepiece library."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor

from kerbline.llm.piece_model import read_piece_model
from kerbline.llm.pieces import decode_ids, encode_texts
from kerbline.llm.queries import piece_round_trip, load_standard_piece_model
from kerbline.session import create_small_dataframe
from tests.llm.texts import (
    make_docs_df,
    read_sample_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library(model_file) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=str(model_file))


def test_sample_digests_match_sentencepiece(spark, sample_dir, library):
    expected = []
    for row in read_sample_rows(sample_dir, "documents"):
        ids = library.encode(row["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_rows(piece_round_trip(spark, sample_dir)) == sorted(expected)


def test_encoding_matches_sentencepiece_on_edge_case_and_random_texts(spark, library):
    model = load_standard_piece_model()
    rng = random.Random(0)
    fragments = [" ", "  ", "▁", "\n", "\r", "\t", "\0", "a", "aa", "-", "=", "."]
    fragments += ["é", "e\u0301", "🙂", "\U0010ffff", "中", "1"]
    texts = [
        None,
        "",
        "same",
        "same",
        "<s></s><unk><0x41>",
        "\ufffd\ufeff\xa0",
        "a" * 100_000,
        "中文" * 20_000,
    ]
    texts += [
        f"{' ' * n}{middle}{' ' * n}" for n in range(70) for middle in ("", "x", "🙂")
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)
    ]
    texts += ["".join(rng.choices(model.pieces, k=20)) for _ in range(3000)] + [
        " ".join(model.pieces)
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, [(None, text) for text in texts]).coalesce(2),
        "ids",
        "decoded",
    )
    rows = check_and_drop_conflicting_columns(
        encode_texts(docs, model, with_decoded=True)
    )
    assert len(rows) == len(texts)
    for row in rows:
        ids = library.encode(row["text"] or "")
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (
            ids,
            len(ids),
            library.decode(ids),
        ), repr(row["text"])


def test_decoding_matches_sentencepiece_on_random_ids(spark, library):
    rng = random.Random(0)
    # Control pieces, spaces, and byte pieces that do not always form valid UTF-8.
    special_ids = [
        0,
        1,
        2,
        259,
        library.piece_to_id("▁"),
        272,
        *(3 + byte for byte in " Aé€▁".encode()),
    ]
    id_sequences = [
        rng.choices(pool, k=rng.randrange(9))
        for pool in (special_ids, range(32_000))
        for _ in range(1500)
    ]
    df = create_small_dataframe(
        spark, [(ids,) for ids in id_sequences], "ids array<int>"
    ).coalesce(1)
    for ids, decoded in decode_ids(df, load_standard_piece_model()).collect():
        assert decoded == library.decode(ids), ids


def test_decodes_null_and_out_of_range_ids(spark):
    df = create_small_dataframe(
        spark, [(1, None), (2, [None, -1, 32_000])], "n int, ids array<long>"
    ).coalesce(1)
    assert collect_sorted_rows(
        decode_ids(df, load_standard_piece_model()).drop("ids")
    ) == [(1, ""), (2, " ⁇ " * 3)]


def test_rejects_non_bpe_model(model_file, tmp_path):
    # Synthetic model: a copy of the file with its model type patched to unigram.
    unigram_file = tmp_path / "unigram.model"
    unigram_file.write_bytes(
        model_file.read_bytes().replace(
            b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01"
        )
    )
    with pytest.raises(ValueError, match="BPE"):
        read_piece_model(str(unigram_file))
