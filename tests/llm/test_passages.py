"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

import random
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import alignment, lookup, passages
from kerbline.llm.batches import values_of
from kerbline.llm.compact_windows import (
    compact_windows,
    find_overlaps,
    decode_window_positions,
    encode_window_shapes,
)
from kerbline.llm.passages import PassageRule, remove_repeated_passages
from kerbline.llm.queries import repeated_passages
from kerbline.llm.scratch import scratch
from kerbline.llm.shingles import mixed, shingle_hashes, batch_shingle_hashes
from tests.llm.texts import (
    make_docs_df,
    read_sample_rows,
    text_of,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
    words,
)


def find_exact_repeat_positions(docs: list[tuple], length: int) -> dict[int, set[int]]:
    """Return, per document, the positions in ``length``-word spans that also occur in a document with a smaller id."""
    first_doc_by_hash, positions = {}, {}
    for doc_id, text in sorted(docs):
        tokens, positions[doc_id] = text.encode().lower().split(), set()
        for pos in range(len(tokens) - length + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(tokens[pos : pos + length])), doc_id
                )
                < doc_id
            ):
                positions[doc_id].update(range(pos, pos + length))
    return positions


def get_removed_word_positions(result_df) -> dict[int, set[int]]:
    rows = result_df.select("doc_id", "passages").collect()
    return {
        doc_id: {pos for span in spans for pos in range(span.start_word, span.end_word)}
        for doc_id, spans in rows
    }


def test_each_passage_has_one_window_per_hash_keyed_by_its_minhash():
    tokens = mixed(np.random.default_rng(0).integers(0, 25, 400, np.uint64))
    bounds = np.array([0, 0, 5, 12, 200, 200, 400])
    windows = compact_windows(tokens, bounds, 7, 3)
    actual = sorted(
        (pos, int(key))
        for key, _, first, end in zip(*windows)
        for pos in range(first, end)
    )
    starts = [
        pos for start, end in zip(bounds, bounds[1:]) for pos in range(start, end - 6)
    ]
    min_hashes = [
        (pos, mixed(tokens[pos : pos + 7], seed).min(keepdims=True))
        for pos in starts
        for seed in (1, 2, 3)
    ]
    assert actual == sorted(
        (pos, int(mixed(min_hash)[0])) for pos, min_hash in min_hashes
    )


def test_find_overlaps_counts_per_group_and_merges_adjacent_intervals():
    intervals = np.array(
        [(0, 0, 5), (0, 5, 9), (0, 3, 7), (1, 3, 7), (2, 0, 9), (2, 8, 9)]
    )
    assert np.column_stack(find_overlaps(*intervals.T, 2)).tolist() == [
        [0, 3, 7],
        [2, 8, 9],
    ]


@pytest.mark.parametrize("vocabulary", [6, 10**6])
def test_finds_all_exact_repeats_even_when_all_shingles_are_frequent(spark, vocabulary):
    rng = random.Random(vocabulary)
    shared_passages = [words(seed, 45, vocabulary) for seed in range(12)]

    def make_fragment() -> list[str]:
        start = rng.randrange(15)
        suffix = words(rng.random(), rng.randrange(9), vocabulary)
        return rng.choice(shared_passages)[start : rng.randint(start, 45)] + suffix

    docs = [
        (doc_id, text_of(make_fragment(), make_fragment(), make_fragment()))
        for doc_id in rng.sample(range(-99, 999), 150)
    ]
    rule = PassageRule(words=25, shingle_words=3, similarity=1)
    removed = get_removed_word_positions(
        remove_repeated_passages(make_docs_df(spark, docs), rule, block_bytes=100_000)
    )
    expected = find_exact_repeat_positions(docs, 25)
    assert sum(map(bool, expected.values())) > 40
    assert all(removed[doc_id] >= positions for doc_id, positions in expected.items())
    assert vocabulary == 6 or removed == expected


def test_removes_sample_repeats_and_preserves_clean_documents(spark, sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    removed = get_removed_word_positions(repeated_passages(spark, sample_dir))
    long_repeats = find_exact_repeat_positions(docs, 50)
    short_repeats = find_exact_repeat_positions(docs, 20)
    assert any(long_repeats.values())
    assert all(
        removed[doc_id] >= long_repeats[doc_id]
        and (short_repeats[doc_id] or not removed[doc_id])
        for doc_id, _ in docs
    )


def test_removes_near_duplicates_and_keeps_dissimilar_or_short_passages(spark):
    docs, edits = [], {
        "replaced": lambda word: ["x"],
        "inserted": lambda word: [word, "x"],
        "deleted": lambda word: [],
    }
    for seed in range(60):
        passage, edit = words(seed, 91), list(edits.values())[seed % 3]
        edited = [*passage[:45], *edit(passage[45]), *passage[46:]]
        dissimilar = [word if pos % 15 else "x" for pos, word in enumerate(passage)]
        docs += [
            (seed, text_of(words(100 + seed, 7 * seed), passage)),
            (100 + seed, text_of(words(200 + seed, 20), edited, words(300 + seed, 9))),
            (200 + seed, text_of(dissimilar)),
            (
                300 + seed,
                text_of(words(400 + seed, 30), passage[:49], words(500 + seed, 30)),
            ),
        ]
    rows = {
        row.doc_id: row
        for row in remove_repeated_passages(make_docs_df(spark, docs)).collect()
    }
    assert {doc_id for doc_id, row in rows.items() if row.removed_words} == set(
        range(100, 160)
    )
    fully_removed = [
        rows[100 + seed].text == text_of(words(200 + seed, 20), words(300 + seed, 9))
        for seed in range(60)
    ]
    assert sum(fully_removed) >= 57
    assert all(rows[100 + seed].passages[0].source_id == seed for seed in range(60))


def changed(passage: list[str], positions) -> list[str]:
    return [
        f"x{word}" if pos in positions else word for pos, word in enumerate(passage)
    ]


def test_similarity_is_computed_over_full_span_regardless_of_edit_positions(spark):
    # Synthetic passages: (word count, edited positions, whether the similarity threshold is still met).
    cases = [
        (size, {pos, pos + 1}, True) for size in (60, 70, 80) for pos in range(size - 1)
    ]
    cases += [(51, {pos}, True) for pos in range(51)]
    cases += [
        (300, {pos + offset for pos in range(25, 300, 50) for offset in (0, 1)}, True)
    ]
    cases += [
        (58, {28, 29}, True),
        (57, {28, 29}, False),
        (300, set(range(10, 300, 20)), False),
    ]
    docs, expected = [], {}
    for seed, (size, edit_positions, is_similar) in enumerate(cases):
        passage = words(seed, size)
        docs += [
            (seed, text_of(words(1000 + seed, seed), passage, words(2000 + seed, 9))),
            (
                1000 + seed,
                text_of(
                    words(3000 + seed, 20),
                    changed(passage, edit_positions),
                    words(4000 + seed, 9),
                ),
            ),
        ]
        match_starts = [
            20 + pos
            for pos in range(size - 4)
            if edit_positions.isdisjoint(range(pos, pos + 5))
        ]
        expected |= {
            seed: set(),
            1000
            + seed: (
                set(range(match_starts[0], match_starts[-1] + 5))
                if is_similar
                else set()
            ),
        }
    assert (
        get_removed_word_positions(remove_repeated_passages(make_docs_df(spark, docs)))
        == expected
    )


def test_alignment_spans_long_insertions_and_deletions(spark):
    first, second = words(1, 80), words(2, 90)
    texts = [
        first,
        second,
        first[:40] + words(3, 8) + first[40:],
        second[:40] + second[50:],
    ]
    removed = get_removed_word_positions(
        remove_repeated_passages(make_docs_df(spark, enumerate(map(text_of, texts))))
    )
    assert removed == {0: set(), 1: set(), 2: set(range(88)), 3: set(range(80))}


def test_finds_source_despite_dissimilar_variants_with_smaller_ids(spark):
    # Synthetic templates: twelve variants below the similarity threshold, then the source, then its near-duplicate.
    docs = []
    for seed in range(10):
        passage = words(seed, 100)
        for variant in range(12):
            dissimilar = [
                word if pos % 20 != variant else f"{word}-{variant}"
                for pos, word in enumerate(passage)
            ]
            docs.append((100 * seed + variant, text_of(dissimilar)))
        docs += [
            (100 * seed + 50, text_of(passage)),
            (100 * seed + 60, text_of(changed(passage, {45 + seed}))),
        ]
    rows = (
        remove_repeated_passages(make_docs_df(spark, docs))
        .filter("removed_words > 0")
        .collect()
    )
    actual = {row.doc_id: (row.text, row.passages[0].source_id) for row in rows}
    assert actual == {100 * seed + 60: ("", 100 * seed + 50) for seed in range(10)}


def test_finds_source_among_hundreds_of_documents_sharing_all_its_shingles(spark):
    # Synthetic false-positive candidates: they contain every shingle of the passage, but in reordered fragments.
    passage = words(1, 100)
    fragments = [passage[60:], passage[30:70], passage[:40]]
    docs = [
        (doc_id, text_of(words(10 + doc_id, 3), *fragments)) for doc_id in range(300)
    ]
    docs += [(500, text_of(passage)), (600, text_of(changed(passage, {33, 66})))]
    rows = (
        remove_repeated_passages(make_docs_df(spark, docs))
        .filter("doc_id >= 500")
        .collect()
    )
    assert {row.doc_id: row.passages for row in rows} == {500: [], 600: [(0, 100, 500)]}


def test_removes_periodic_repeats_and_keeps_text_between_them(spark):
    docs = [
        (1, "la di " * 26),
        (2, f"{'la di ' * 300}own {'di la ' * 12}words {'la di ' * 300}end"),
    ]
    assert remove_repeated_passages(make_docs_df(spark, docs)).filter(
        "doc_id = 2"
    ).first().text == (f"own {'di la ' * 12}words end")


def make_near_duplicate(
    passage: list[str], rng: random.Random, n_edits: int
) -> list[str]:
    """Return a copy of ``passage`` with random word replacements, insertions and deletions."""
    edited = list(passage)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randrange(3)] = words(rng.random(), rng.randrange(3), 20)
    return edited


def expand_to_word_positions(repeat_mask: np.ndarray) -> set[int]:
    return {
        pos + offset
        for pos in np.flatnonzero(repeat_mask).tolist()
        for offset in range(5)
    }


def test_deduplicates_passage_variants_without_comparing_all_pairs(spark, monkeypatch):
    pair_counts = []

    @contextmanager
    def scratch_spy(*args):
        with scratch(*args) as materialise:
            tables = []
            yield lambda df: tables.append(materialise(df)) or tables[-1]
            pair_counts.extend(
                table.count()
                for table in tables
                if table.columns == ["segment", "source"]
            )

    monkeypatch.setattr(passages, "scratch", scratch_spy)
    rng = random.Random(1)
    texts = [text_of(make_near_duplicate(words(1, 150), rng, 6)) for _ in range(400)]
    removed = get_removed_word_positions(
        remove_repeated_passages(make_docs_df(spark, enumerate(texts)))
    )
    assert 0 < sum(pair_counts) < 25 * len(texts)
    sources = [alignment.SourceIndex(PassageRule(), text.encode()) for text in texts]
    for doc_id in range(19, 400, 20):
        shingles = sources[doc_id].shingles
        for source in sources[:doc_id]:
            repeat_mask, _ = source.repeats_in(
                texts[doc_id].encode(), shingles, np.ones(len(shingles), bool)
            )
            assert (
                expand_to_word_positions(
                    repeat_mask & np.isin(shingles, source.shingles)
                )
                <= removed[doc_id]
            )


@pytest.mark.parametrize("seed", range(9))
def test_source_pool_matches_per_source_alignment(seed, monkeypatch):
    monkeypatch.setattr(alignment, "_MATCHES", 1500)
    rng, rule = random.Random(seed), PassageRule()
    # Synthetic passages: all distinct words, runs of a single word, and a line repeated three times.
    word_runs = [word for word in words(seed, 3) for _ in range(rng.randint(30, 56))]
    passage = (words(seed, 130), word_runs, words(seed, 47) * 3)[seed % 3]
    ids_by_text = {
        text_of(make_near_duplicate(passage, rng, rng.randint(1, 6))).encode(): doc_id
        for doc_id in range(24)
    }
    pool = alignment.SourcePool(rule, ids_by_text)
    total = 0
    for text, doc_id in list(ids_by_text.items())[::3]:
        shingles, actual, expected = shingle_hashes(text, 5), set(), set()
        keys, candidate_mask = np.unique(shingles[::40]), np.arange(
            len(shingles)
        ) >= rng.randrange(60)
        remaining_mask = np.arange(len(shingles) + 4) >= rng.randrange(60)
        for _, repeat_mask in pool.repeats_in(
            doc_id, text, keys, candidate_mask, remaining_mask
        ):
            actual |= {
                pos
                for pos in expand_to_word_positions(repeat_mask)
                if remaining_mask[pos]
            }
        for source in (
            alignment.SourceIndex(rule, other)
            for other in ids_by_text
            if ids_by_text[other] < doc_id
        ):
            if np.isin(keys, source.shingles).any():
                expected |= {
                    pos
                    for pos in expand_to_word_positions(
                        source.repeats_in(text, shingles, candidate_mask)[0]
                    )
                    if remaining_mask[pos]
                }
        assert actual == expected
        total += len(actual)
    assert total


@pytest.mark.parametrize(
    "source", ["la " * 20, "la " * 49, f"{'la ' * 40}and {'la ' * 40}"]
)
def test_skips_alignment_of_periodic_text_when_source_run_is_too_short(
    source, monkeypatch
):
    calls = []
    original_aligned = alignment._AlignmentPair.aligned
    monkeypatch.setattr(
        alignment._AlignmentPair,
        "aligned",
        lambda *args: calls.append(args) or original_aligned(*args),
    )
    text = b"la " * 300
    shingles = shingle_hashes(text, 5)
    repeat_mask, _ = alignment.SourceIndex(PassageRule(), source.encode()).repeats_in(
        text, shingles, np.ones(len(shingles), bool)
    )
    assert (repeat_mask.any(), len(calls)) == (False, 0)


def test_windows_are_computed_once_per_text(spark, monkeypatch):
    shingle_count = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        passages,
        "compact_windows",
        lambda *args: shingle_count.add(len(args[0])) or compact_windows(*args),
    )
    docs = [(doc_id, text_of(words(doc_id % 19, 204))) for doc_id in range(20)]
    removed = get_removed_word_positions(
        remove_repeated_passages(make_docs_df(spark, docs), block_bytes=100_000)
    )
    assert removed == dict.fromkeys(range(19), set()) | {19: set(range(204))}
    assert shingle_count.value == 200 * len(docs)


@pytest.mark.parametrize("width", [1, 3, 5])
def test_batch_shingle_hashes_match_per_text_hashes(width):
    # Synthetic texts with every kind of whitespace, and bytes that are neither whitespace nor valid UTF-8.
    rng = random.Random(width)
    alphabet = b"aAbZ \t\n\v\f\r\0\x1c\x85\xa0\xff"
    random_texts = [
        bytes(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(300)
    ]
    for texts in ([], [b""], [b" ", b"one"], random_texts):
        expected = [shingle_hashes(text, width).tolist() for text in texts]
        assert [
            shingles.tolist() for shingles in batch_shingle_hashes(texts, width)
        ] == expected


def test_periodic_text_avoids_binary_search_per_shingle(monkeypatch):
    calls, bisect_left = [], alignment.bisect_left
    monkeypatch.setattr(
        alignment, "bisect_left", lambda *args: calls.append(args) or bisect_left(*args)
    )
    source = alignment.SourceIndex(PassageRule(), b"la di " * 30 + b"and no more")
    text = b"la di " * 3000
    shingles = shingle_hashes(text, 5)
    assert source.repeats_in(text, shingles, np.ones(len(shingles), bool))[0].all()
    assert len(calls) < len(shingles)


@pytest.mark.parametrize("length", [1, 7, 300, 2000])
def test_window_shape_encoding_round_trips(length):
    tokens = mixed(np.random.default_rng(0).integers(0, 25, 1200, np.uint64))
    bounds = np.array([0, 0, 5, 12, 400, 400, 1197, 1200])
    windows = compact_windows(tokens, bounds, length, 3)
    indices = np.arange(0, len(windows.key), 2)
    decoded = decode_window_positions(
        encode_window_shapes(windows, length), bounds, length, indices
    )
    assert [values.tolist() for values in decoded] == [
        values[indices].tolist() for values in windows[1:]
    ]


@pytest.mark.parametrize("buckets", [1, 256, 257, 100_003])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_serialized_cache_is_compact_and_preserves_lookup_results(buckets, size):
    emitted_keys = mixed(np.arange(size, dtype=np.uint64))
    keys = np.append(emitted_keys[::-1], emitted_keys[::7])
    result_addresses = lookup._key_addresses(emitted_keys[1::3], buckets)
    serialized = lookup._serialize_cache(
        lookup.BlockCache(keys, (np.arange(3),)), emitted_keys
    )
    cache = lookup._deserialize_cache(serialized, result_addresses, buckets)
    find_keys = lookup._build_key_finder(
        result_addresses, {"number": np.arange(len(result_addresses))}, buckets
    )
    np.testing.assert_equal(find_keys(cache.keys), find_keys(keys))
    assert [values.tolist() for values in cache.arrays] == [[0, 1, 2]]
    assert len(serialized) < 1000 + 3.2 * len(keys)


def test_values_of_sliced_array_preserves_null_fields_and_large_integers():
    spans = pa.array(
        [
            [{"at": 0, "id": 0}],
            None,
            [{"at": 1, "id": 2**62 + 1}, {"at": 2, "id": None}],
            [],
        ]
    )
    assert values_of(spans.slice(1)) == [[], [(1, 2**62 + 1), (2, None)], []]


def test_blank_source_yields_no_repeats():
    text = text_of(words(1, 60)).encode()
    shingles = shingle_hashes(text, 5)
    assert (
        not alignment.SourceIndex(PassageRule(), b" ")
        .repeats_in(text, shingles, np.ones(len(shingles), bool))[0]
        .any()
    )


def test_handles_edge_case_rows(spark):
    passage = text_of(words(1, 50))
    unshared_text = text_of(words(2, 60))
    long_text = text_of(words(3, 120_000))
    uppercased = f"Größe\n{passage.upper()}\n\nend"
    docs = [
        *[(1, passage), (2, uppercased), (2, uppercased), (2, "other ")],
        *[
            (None, passage),
            (3, None),
            (4, ""),
            (5, f"{unshared_text} {unshared_text}"),
            (5, unshared_text),
        ],
        *[
            (6, long_text),
            (7, f"{long_text} tail"),
            (8, "la " * 40_000),
            (9, "la " * 50),
        ],
    ]
    rows = check_and_drop_conflicting_columns(
        remove_repeated_passages(
            with_conflicting_columns(make_docs_df(spark, docs), "n_words", "passages")
        )
    )
    actual = [
        (row["doc_id"], row["text"], row["n_words"], row["removed_words"])
        for row in rows
    ]
    expected = [
        *[
            (1, passage, 50, 0),
            (2, "Größe\nend", 52, 50),
            (2, "Größe\nend", 52, 50),
            (2, "other ", 1, 0),
        ],
        *[
            (None, passage, 50, 0),
            (3, None, 0, 0),
            (4, "", 0, 0),
            (5, f"{unshared_text} {unshared_text}", 120, 0),
            (5, unshared_text, 60, 0),
        ],
        *[
            (6, long_text, 120_000, 0),
            (7, "tail", 120_001, 120_000),
            (8, "la " * 40_000, 40_000, 0),
            (9, "", 50, 50),
        ],
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
