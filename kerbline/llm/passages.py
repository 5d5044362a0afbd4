"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Each text's `compact_windows` are grouped by min-hash across the corpus. A window is initially paired only
   with the first document containing its min-hash, so a passage in a million documents gives a million pairs.
2. Where enough of a text's windows overlap and point to the same position in one source, their passages
   become candidates. These are aligned with the source, and similar spans of any length are removed.
3. The first document with a min-hash may be unrelated and mask the true source. Passages whose min-hashes are
   all shared, but which no source matched verbatim, are therefore grouped by content hash. No exact
   duplicate is missed.
4. The remaining text may still be a near duplicate of any other document with the same min-hashes. Regions with
   enough shared min-hashes are deduplicated by content and indexed by shingle. A span with words remaining is
   compared with every earlier region that could be similar, however many there are. Similar regions are
   pooled, and the span is aligned only with those that could still remove one of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from kerbline.llm.alignment import (
    SourcePool,
    SourceIndex,
    find_dense_spans,
    find_candidate_spans,
)
from kerbline.llm.batches import (
    arrow_schema,
    lengths_to_offsets,
    rows_to_columns,
    slices,
    rows_to_arrow_table,
    values_of,
    with_computed_columns,
)
from kerbline.llm.columns import unique_column_name
from kerbline.llm.compact_windows import (
    compact_windows,
    find_overlaps,
    decode_window_positions,
    encode_window_shapes,
)
from kerbline.llm.lookup import (
    BLOCK_BYTES,
    Document,
    Fields,
    KeyFinder,
    LookupSpec,
    BlockCache,
    run_lookup,
    run_starts,
    document_version,
)
from kerbline.llm.scratch import Materializer, scratch
from kerbline.llm.shingles import (
    mixed,
    shingle_hashes,
    batch_shingle_hashes,
    word_boundary_mask,
)
from kerbline.operators.joins import broadcast_if_small
from kerbline.workspace import stored

# A source is replicated once per slice of this many candidates, which spreads a skewed source over many tasks.
_SLICE_SIZE = 128
# Similar sources are bucketed into pools of about this many bytes. Each pool is replicated once per slice of segments.
_POOL_BYTES = 2**21
_POOL_SLICE_SIZE = 512

_CANDIDATE_SCHEMA = (
    "doc_id long, version long, start long, text binary, all_shared binary, source long"
)
_RUN_COLUMNS = ["doc_id", "version", "start", "all_shared", "uncut", "text"]
_SEGMENT_SCHEMA = "doc_id long, content long, offset long, text binary, earlier binary, counts binary, shared array<long>"
_PROBE_SCHEMA = (
    "segment long, doc_id long, uncut binary, standing binary, keys array<long>"
)
_SPAN_SCHEMA = (
    "doc_id long, version long, source_id long, start_word long, end_word long"
)
_VERIFICATION_SCHEMA = """
    doc_id long, version long, source_id long, spans array<struct<start_word: long, end_word: long>>,
    open_contents array<long>, open_starts array<long>, open_lengths array<long>
"""
_PASSAGES_TYPE = "array<struct<start_word: long, end_word: long, source_id: long>>"


@dataclass(frozen=True)
class PassageRule:
    """Criteria for treating a span of at least ``words`` words as a duplicate of another.

    Both spans must start with the same word and end with the same word, and their shingles must reach the
    Jaccard ``similarity``, with the common shingles in the same order. Text is removed from the first common
    shingle to the last. Spans are compared if ``shared_hashes`` of the ``hashes`` min-hashes match for some
    passage of ``words`` words within them, which is nearly always the case with the defaults.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 8
    shared_hashes: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.words
            and 0 < self.shared_hashes <= self.hashes
        ):
            raise ValueError(
                "a shingle must fit into a passage, and shared_hashes must be from 1 to hashes"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")

    @cached_property
    def length(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    @cached_property
    def least_common(self) -> int:
        return ceil(round(2 * self.length * self.similarity / (1 + self.similarity), 9))

    @cached_property
    def reach(self) -> int:
        """Exclusive upper bound on how many words a minimal duplicate extends beyond its common shingles."""
        return ceil(self.length * (1 - self.similarity) / self.similarity) + 1

    @cached_property
    def weights(self) -> np.ndarray:
        """The multiplier for each shingle in a passage's content hash."""
        return mixed(np.arange(self.length, dtype=np.uint64)) | np.uint64(1)


def _reduce_first_occurrences(
    starts: np.ndarray, entries: Fields
) -> tuple[np.ndarray, Fields]:
    """For each key, return whether it occurs in multiple documents, and its first document and position."""
    doc_ids = entries["holder"]
    positions = entries["place"]
    first_doc_ids = np.minimum.reduceat(doc_ids, starts)
    is_first = doc_ids == np.repeat(first_doc_ids, np.diff(starts, append=len(doc_ids)))
    shared = np.logical_or.reduceat(entries["shared"] | ~is_first, starts)
    first_positions = np.minimum.reduceat(
        np.where(is_first, positions, positions.max(initial=0)), starts
    )
    return shared, {"holder": first_doc_ids, "place": first_positions}


def _emit_minhash_keys(
    rule: PassageRule, docs: list[Document]
) -> tuple[np.ndarray, Fields, BlockCache]:
    doc_shingles = batch_shingle_hashes([doc.text for doc in docs], rule.shingle_words)
    lengths = [len(hashes) for hashes in doc_shingles]
    offsets = lengths_to_offsets(lengths)
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), lengths)
    windows = compact_windows(
        np.concatenate(doc_shingles), offsets, rule.length, rule.hashes
    )
    order = np.argsort(windows.key)
    keys = windows.key[order]
    centres = windows.centre[order]
    doc_ids = np.array([doc.doc_id for doc in docs], np.int64)
    window_docs = doc_indices[centres]
    starts = run_starts(keys)
    entries = {
        "holder": doc_ids[window_docs],
        "place": centres - offsets[window_docs],
        "shared": np.zeros(len(keys), bool),
    }
    shared, first_seen = _reduce_first_occurrences(starts, entries)
    # Entries compress far better when sorted by document.
    doc_order = np.argsort(first_seen["holder"])
    fields = {
        name: values[doc_order]
        for name, values in (first_seen | {"shared": shared}).items()
    }
    return (
        keys[starts[doc_order]],
        fields,
        BlockCache(windows.key, (offsets, encode_window_shapes(windows, rule.length))),
    )


def _mask_to_spans(mask: np.ndarray) -> list[list[int]]:
    """Return the start and exclusive end of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    return (padded[1:] != padded[:-1]).nonzero()[0].reshape(-1, 2).tolist()


def _find_block_candidates(
    rule: PassageRule, docs: list[Document], find: KeyFinder, notes: BlockCache
) -> list[tuple]:
    """Return runs of passages to align with a source, plus regions with enough shared min-hashes (null source).

    A passage whose min-hashes are all shared is flagged in its runs or, if it has no source, in its region.
    """
    offsets, shapes = notes.arrays
    doc_indices = np.repeat(np.arange(len(docs)), np.diff(offsets))
    shared, first_seen = find(notes.keys)
    centres, starts, ends = decode_window_positions(
        shapes, offsets, rule.length, shared
    )

    def count_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        opened, closed = (
            np.bincount(positions, minlength=len(doc_indices) + 1)
            for positions in (starts, ends)
        )
        return np.cumsum(opened - closed)

    shared_hashes = count_coverage(starts, ends)
    all_shared = shared_hashes == rule.hashes

    # Interval join: each window votes for a source and for the relative offset of its match in that source.
    doc_ids = np.array([doc.doc_id for doc in docs], np.int64)
    votes = np.stack(
        [
            doc_indices[centres],
            first_seen["holder"],
            first_seen["place"] - centres,
            starts,
            ends,
        ]
    )
    votes = votes[:, first_seen["holder"] < doc_ids[doc_indices[centres]]]
    votes = votes[:, np.lexsort(votes[2::-1])]
    group_starts = run_starts(*votes[:3])
    groups = np.repeat(group_starts, np.diff(group_starts, append=votes.shape[1]))
    group_starts, starts, ends = find_overlaps(groups, *votes[3:], rule.shared_hashes)
    unmatched = all_shared & (count_coverage(starts, ends) == 0)
    word_cache = {}

    def build_run(start: int, end: int, margin: int, mask: np.ndarray) -> tuple:
        """Build a row for the passages from ``start`` to ``end``, padded by up to ``margin`` words on either side."""
        doc_index = doc_indices[start]
        if doc_index not in word_cache:
            word_cache.clear()
            word_cache[doc_index] = docs[doc_index].text.lower().split()
        start_word = max(0, start - offsets[doc_index] - margin)
        run_words = word_cache[doc_index][
            start_word : end - offsets[doc_index] - 1 + rule.words + margin
        ]
        mask_bytes = (
            bytes(int(start - offsets[doc_index] - start_word))
            + mask[start:end].tobytes()
        )
        return (
            docs[doc_index].doc_id,
            docs[doc_index].version,
            start_word,
            b" ".join(run_words),
            mask_bytes.rstrip(b"\0"),
        )

    # Edits and boilerplate disrupt nearby votes, so pad runs by one passage length and merge those that touch.
    pair_starts = run_starts(*votes[:2])
    group_starts = pair_starts[pair_starts.searchsorted(group_starts, "right") - 1]
    group_starts, starts, ends = find_overlaps(
        group_starts, starts, ends + 2 * rule.words, 1
    )
    matched_runs = zip(votes[1, group_starts].tolist(), starts, ends - 2 * rule.words)
    rows = [
        (*build_run(start, end, rule.words, all_shared), source)
        for source, start, end in matched_runs
    ]

    starts, ends = (
        np.array(_mask_to_spans(shared_hashes >= rule.shared_hashes), np.int64)
        .reshape(-1, 2)
        .T
    )
    _, starts, ends = find_overlaps(
        doc_indices[starts], starts, ends + 2 * rule.words, 1
    )
    return rows + [
        (*build_run(start, end, rule.reach, unmatched), None)
        for start, end in zip(starts, ends - 2 * rule.words)
    ]


def _hash_passages(
    rule: PassageRule, shingles: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the content hash, start and word count of each passage at ``places``, merging overlapping duplicates."""
    covered = shingles[places[0] : places[-1] + rule.length]
    hashes = np.correlate(covered, rule.weights)[places - places[0]].view(np.int64)
    sorted_hashes = np.sort(hashes)
    if (sorted_hashes[1:] != sorted_hashes[:-1]).all():
        return hashes, places, np.full(len(places), rule.words)
    order = np.argsort(hashes, kind="stable")
    hashes, places = hashes[order], places[order]
    group_starts = run_starts(
        hashes, np.cumsum(np.diff(places, prepend=0) > rule.words)
    )
    return (
        hashes[group_starts],
        places[group_starts],
        np.maximum.reduceat(places, group_starts) - places[group_starts] + rule.words,
    )


def _verify_run(
    rule: PassageRule,
    source_id: int | None,
    source: SourceIndex | None,
    doc_id: int,
    version: int,
    start: int,
    all_shared: bytes,
    uncut: bytes | None,
    text: bytes,
    own: np.ndarray,
) -> Iterator[tuple]:
    """Yield a run's duplicate word spans, along with its shared passages that have no verbatim match in the source."""
    unresolved = np.flatnonzero(np.frombuffer(all_shared, bool))
    spans = []
    if source is not None:
        search_mask = (
            np.ones(len(own), bool) if uncut is None else np.frombuffer(uncut, bool)
        )
        repeated, verbatim = source.repeats_in(text, own, search_mask)
        if repeated.any():
            spans = [
                (start + a, start + b - 1 + rule.shingle_words)
                for a, b in _mask_to_spans(repeated)
            ]
            unresolved = unresolved[~verbatim[unresolved]]
    if len(unresolved):
        content_hashes, starts, lengths = _hash_passages(rule, own, unresolved)
        yield doc_id, version, source_id, spans, content_hashes, start + starts, lengths
    elif spans:
        yield doc_id, version, source_id, spans, [], [], []


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*map(values_of, batch.columns))


def _iter_shingled_rows(rule: PassageRule, batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over rows, appending the shingle hashes of the text in the last column."""
    columns = list(map(values_of, batch.columns))
    return zip(*columns, batch_shingle_hashes(columns[-1], rule.shingle_words))


def _flat_map_rows(
    rows: DataFrame, map_row, schema: str, read_rows=_iter_rows
) -> DataFrame:
    """Flat-map ``map_row`` over the rows, using ``read_rows`` to extract row values from each Arrow batch."""
    output_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield from rows_to_arrow_table(
                [row for values in read_rows(batch) for row in map_row(*values)],
                output_schema,
            ).to_batches()

    return rows.mapInArrow(map_batches, schema)


def _colocate_runs_with_sources(
    runs: DataFrame, sources: DataFrame, size: int, keep: Materializer
) -> DataFrame:
    """Partition ``runs`` so each ``group`` of about ``size`` rows follows the ``sources`` with the same ``source``.

    A source is sorted ahead of its runs rather than joined to them, to avoid copying a long text to every run.
    """
    slice_counts = keep(
        runs.groupBy("source").agg(F.ceil(count("*") / size).alias("slices"))
    )
    # Sources grow with the corpus, so they are never broadcast.
    sources = sources.join(slice_counts.hint("merge"), "source")
    sources = sources.withColumn("slice", expr("explode(sequence(0, slices - 1))"))
    runs = runs.join(broadcast_if_small(slice_counts), "source")
    runs = runs.withColumn("slice", pmod(xxhash64("doc_id", "start"), col("slices")))
    colocated = sources.unionByName(runs, allowMissingColumns=True).repartition(
        "source", "slice"
    )
    colocated = colocated.sortWithinPartitions(
        "source", "slice", col("source_id").asc_nulls_last()
    )
    return colocated.withColumn("group", array("source", "slice"))


def _verified(
    runs: DataFrame, sources: DataFrame, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Check each run against the ``sources`` with the same ``source`` key, using `_verify_run`."""
    output_schema = arrow_schema(_VERIFICATION_SCHEMA)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sources_by_text = None, {}
        for batch in slices(batches):
            rows = []
            for group, source_id, *run, text, shingles in _iter_shingled_rows(
                rule, batch
            ):
                if group != current_group:
                    current_group, sources_by_text = group, {}
                if source_id is None:
                    rows += [
                        row
                        for source in sources_by_text.values()
                        for row in _verify_run(rule, *source, *run, text, shingles)
                    ]
                elif text not in sources_by_text:
                    sources_by_text[text] = source_id, SourceIndex(rule, text, shingles)
            yield from rows_to_arrow_table(rows, output_schema).to_batches()

    colocated = _colocate_runs_with_sources(runs, sources, _SLICE_SIZE, keep).select(
        "group", "source_id", *_RUN_COLUMNS
    )
    return colocated.mapInArrow(verify_batches, _VERIFICATION_SCHEMA)


def _find_initial_candidates(
    docs: DataFrame, rule: PassageRule, block_bytes: int
) -> DataFrame:
    """Run `_find_block_candidates` over all documents."""
    field_types = {"holder": np.int64, "place": np.int32}
    lookup = LookupSpec(
        field_types | {"shared": np.bool_},
        partial(_emit_minhash_keys, rule),
        field_types,
        _reduce_first_occurrences,
    )
    return run_lookup(
        docs,
        lookup,
        partial(_find_block_candidates, rule),
        _CANDIDATE_SCHEMA,
        block_bytes,
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Run `_verify_run` over all ``candidates``."""
    candidates = candidates.withColumn("uncut", lit(None).cast("binary"))
    sources = docs.selectExpr(
        "doc_id AS source", "doc_id AS source_id", "CAST(text AS binary) AS text"
    )
    matched_results = _verified(
        candidates.filter("source IS NOT NULL"), sources, rule, keep
    )
    unmatched = candidates.filter("source IS NULL AND length(all_shared) > 0").select(
        *_RUN_COLUMNS
    )
    unmatched_results = _flat_map_rows(
        unmatched,
        partial(_verify_run, rule, None, None),
        _VERIFICATION_SCHEMA,
        partial(_iter_shingled_rows, rule),
    )
    return keep(matched_results.union(unmatched_results))


def _find_exact_repeats(
    verified: DataFrame, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Return the unresolved passages that appear verbatim in an earlier document."""
    entries = inline(arrays_zip("open_contents", "open_starts", "open_lengths"))
    unresolved = verified.select(
        "doc_id", "version", entries.alias("content", "start_word", "words")
    )
    doc_id_ranges = unresolved.groupBy("content").agg(
        F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last")
    )
    repeats = unresolved.join(keep(doc_id_ranges.filter("source_id < last")), "content")
    end_word = (col("start_word") + col("words")).alias("end_word")
    return repeats.filter("source_id < doc_id").select(
        "doc_id", "version", "source_id", "start_word", end_word
    )


def _explode_spans(verified: DataFrame) -> DataFrame:
    return verified.select("doc_id", "version", "source_id", inline("spans"))


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    sorted_spans = sort_array(
        collect_set(struct("start_word", "end_word", "source_id"))
    )
    return spans.groupBy("doc_id", "version").agg(sorted_spans.alias("spans"))


def _reduce_shingle_counts(
    starts: np.ndarray, entries: Fields
) -> tuple[np.ndarray, Fields]:
    """For each shingle, return whether it occurs more than once, its first document, and a capped count for ranking."""
    counts = np.minimum(
        np.add.reduceat(entries["count"], starts, dtype=np.int64),
        np.iinfo(np.uint16).max,
    )
    return counts > 1, {
        "holder": np.minimum.reduceat(entries["holder"], starts),
        "count": counts,
    }


def _emit_shingle_keys(
    rule: PassageRule, regions: list[Document]
) -> tuple[np.ndarray, Fields]:
    region_shingles = batch_shingle_hashes(
        [region.text for region in regions], rule.shingle_words
    )
    doc_ids = np.repeat(
        np.array([region.doc_id for region in regions], np.int64),
        [len(hashes) for hashes in region_shingles],
    )
    keys = np.concatenate(region_shingles)
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    _, fields = _reduce_shingle_counts(
        starts, {"holder": doc_ids[order], "count": np.ones(len(keys), np.uint16)}
    )
    doc_order = np.argsort(fields["holder"])
    return keys[order[starts[doc_order]]], {
        name: values[doc_order] for name, values in fields.items()
    }


def _find_dense_segments(
    rule: PassageRule, regions: list[Document], find: KeyFinder
) -> list[tuple]:
    """Return the segments of ``regions`` that share enough shingles to be a duplicate or source, with those shingles."""
    region_shingles = batch_shingle_hashes(
        [region.text for region in regions], rule.shingle_words
    )
    shingles = np.concatenate(region_shingles)
    offsets = lengths_to_offsets([len(hashes) for hashes in region_shingles])
    shared, fields = find(shingles)
    counts = np.zeros(offsets[-1], np.uint16)
    first_doc_ids = np.full(offsets[-1], np.iinfo(np.int64).max)
    counts[shared], first_doc_ids[shared] = fields["count"], fields["holder"]
    rows = []
    for region, region_start, region_end in zip(regions, offsets, offsets[1:]):
        if not (dense_spans := find_dense_spans(rule, counts[region_start:region_end])):
            continue
        segment_mask = np.zeros(region_end - region_start, bool)
        words = region.text.split()
        for start, end in dense_spans:
            segment_mask[max(0, start - rule.reach) : end + rule.reach] = True
        for start, end in _mask_to_spans(segment_mask):
            text = b" ".join(words[start : end - 1 + rule.shingle_words])
            segment = slice(region_start + start, region_start + end)
            seen_earlier = first_doc_ids[segment] < region.doc_id
            keys = np.sort(shingles[segment][counts[segment] > 0])
            shingle_stats = seen_earlier.tobytes(), counts[segment].tobytes()
            rows.append(
                (
                    region.doc_id,
                    region.version,
                    start,
                    text,
                    *shingle_stats,
                    keys[run_starts(keys)].view(np.int64),
                )
            )
    return rows


def _build_segments(
    candidates: DataFrame, rule: PassageRule, block_bytes: int, keep: Materializer
) -> DataFrame:
    """Run `_find_dense_segments` over the deduplicated regions. Later copies of a region are already removed in full."""
    regions = candidates.filter("source IS NULL").select(
        "doc_id", "version", "start", col("text").cast("string")
    )
    regions = regions.withColumn("content", document_version())
    first_docs = regions.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    positions = keep(
        regions.drop("text").join(
            first_docs.hint("merge"), ["doc_id", "content"], "semi"
        )
    )
    texts = (
        regions.join(broadcast_if_small(positions), ["doc_id", "content"], "semi")
        .select("doc_id", "text")
        .distinct()
    )
    field_types = {"holder": np.int64, "count": np.uint16}
    lookup = LookupSpec(
        field_types,
        partial(_emit_shingle_keys, rule),
        field_types,
        _reduce_shingle_counts,
    )
    segments = keep(
        run_lookup(
            keep(texts),
            lookup,
            partial(_find_dense_segments, rule),
            _SEGMENT_SCHEMA,
            block_bytes,
        )
    )
    positioned = segments.join(broadcast_if_small(positions), ["doc_id", "content"])
    positioned = positioned.withColumn("start", col("start") + col("offset"))
    return positioned.withColumn("segment", xxhash64("doc_id", "version", "start"))


def _merge_spans(spans: list[tuple]) -> list[tuple]:
    """Merge sorted (start, end, source) ``spans`` that overlap or touch, keeping the source of the first."""
    merged = spans[:1]
    for start, end, source_id in spans:
        prev_start, prev_end, prev_source_id = merged[-1]
        if start > prev_end:
            merged.append((start, end, source_id))
        elif end > prev_end:
            merged[-1] = prev_start, end, prev_source_id
    return merged


def _select_probes(
    rule: PassageRule,
    segment: int,
    doc_id: int,
    start: int,
    text: bytes,
    earlier: bytes,
    counts: bytes,
    spans: list[tuple],
) -> Iterator[tuple]:
    """Select rare shingles of a segment such that any source duplicating a remaining word must contain one.

    Probes are masked out until the other shingles form no candidate span with a remaining word. The ``uncut``
    column flags shingles that contain such a word and occur in an earlier document; ``standing`` flags the words.
    """
    available, counts = np.frombuffer(earlier, bool).copy(), np.frombuffer(
        counts, np.uint16
    )
    remaining_mask = np.ones(len(available) + rule.shingle_words - 1, bool)
    for span_start, span_end, _ in _merge_spans(spans):
        remaining_mask[max(0, span_start - start) : max(0, span_end - start)] = False
    if not remaining_mask.any():
        return
    uncut = available & np.convolve(
        remaining_mask, np.ones(rule.shingle_words, bool), "valid"
    )
    if not uncut.any():
        return
    shingles = shingle_hashes(text, rule.shingle_words)
    pending_spans = list(find_candidate_spans(rule, shingles, available))
    probes = []
    while pending_spans:
        span_start, span_end = pending_spans.pop()
        positions = span_start + np.flatnonzero(available[span_start:span_end])
        if not len(uncut_positions := positions[uncut[positions]]):
            continue
        # Spread equally rare probes across the span, so that fewer are needed to split it.
        rarest = positions[
            np.lexsort((positions % 8, counts[positions]))[: ceil(len(positions) / 8)]
        ]
        rarest = rarest[counts[rarest] // 2 <= counts[rarest[0]]]
        selected = min(
            uncut_positions,
            rarest,
            key=lambda indices: (counts[indices].max(), len(indices)),
        )
        available[selected] = False
        probes += selected.tolist()
        subspans = find_candidate_spans(
            rule, shingles[span_start:span_end], available[span_start:span_end]
        )
        pending_spans += [(span_start + a, span_start + b) for a, b in subspans]
    if probes:
        yield segment, doc_id, uncut.tobytes(), remaining_mask.tobytes(), np.unique(
            shingles[probes]
        ).view(np.int64)


class _SearchIndex(NamedTuple):
    """Unresolved segments, their probes, the postings for those probes, and the texts of all segments."""

    segments: DataFrame
    probes: DataFrame
    holders: DataFrame
    sources: DataFrame


def _pair_segments_with_sources(
    segments: DataFrame, matches: DataFrame, keep: Materializer
) -> DataFrame:
    """Return one row per segment and distinct earlier ``source`` among its ``matches``."""
    pairs = keep(
        matches.filter("source_id < doc_id").select("segment", "source").distinct()
    )
    return pairs.join(segments.hint("merge"), "segment")


def _find_first_source_repeats(
    search: _SearchIndex, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Find duplicate spans by comparing each segment with the first source containing each of its probes."""
    segments, probes, postings, sources = search
    first_sources = postings.groupBy("key").agg(
        F.min(struct("source_id", "source")).alias("first")
    )
    runs = _pair_segments_with_sources(
        segments, probes.join(keep(first_sources.select("key", "first.*")), "key"), keep
    )
    return _explode_spans(
        _verified(runs.withColumn("all_shared", lit(b"")), sources, rule, keep)
    )


def _join_probes_to_postings(
    probes: DataFrame, holders: DataFrame, keep: Materializer
) -> DataFrame:
    """Join each probe to all its postings, salting the join key to limit skew from frequent shingles."""
    slice_counts = broadcast_if_small(
        keep(
            holders.groupBy("key").agg(F.ceil(count("*") / _SLICE_SIZE).alias("slices"))
        )
    )
    probes = probes.join(slice_counts, "key").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    holders = holders.join(slice_counts, "key").withColumn(
        "slice", pmod("source", col("slices"))
    )
    return probes.join(holders.hint("merge"), ["key", "slice"])


def _pool_sources(
    search: _SearchIndex, keep: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the postings and sources of a search with a pool id as ``source``. Keys are deduplicated per pool.

    Sources are pooled by their most frequently probed key, which variants of a passage usually share.
    """
    probe_stats = keep(
        search.probes.groupBy("key").agg(
            count("*").alias("probes"), F.max("doc_id").alias("last")
        )
    )
    postings = search.holders.join(broadcast_if_small(probe_stats), "key").filter(
        "source_id < last"
    )
    families = postings.groupBy("source").agg(
        F.max(struct("probes", "key")).key.alias("family")
    )
    members = keep(search.sources.join(broadcast_if_small(keep(families)), "source"))
    pool_counts = keep(
        members.groupBy("family").agg(
            F.ceil(F.sum(F.length("text")) / _POOL_BYTES).alias("pools")
        )
    )
    members = members.join(broadcast_if_small(pool_counts), "family")
    members = members.withColumn(
        "pool", xxhash64("family", pmod("source", col("pools")))
    )
    postings = postings.join(
        broadcast_if_small(keep(members.select("source", "pool"))), "source"
    )
    postings = postings.groupBy("key", col("pool").alias("source")).agg(
        F.min("source_id").alias("source_id")
    )
    return keep(postings), members.selectExpr("pool AS source", "source_id", "text")


def _find_pool_spans(
    pool: SourcePool,
    doc_id: int,
    version: int,
    start: int,
    keys: list[int],
    uncut: bytes,
    remaining_mask: bytes,
    text: bytes,
    own: np.ndarray,
) -> Iterator[tuple]:
    keys = np.array(keys, np.int64).view(np.uint64)
    masks = (np.frombuffer(uncut, bool), np.frombuffer(remaining_mask, bool))
    for source_id, repeated in pool.repeats_in(doc_id, text, keys, *masks, own):
        for span_start, span_end in _mask_to_spans(repeated):
            yield doc_id, version, source_id, start + span_start, start + span_end - 1 + pool.rule.shingle_words


def _find_all_repeats(
    search: _SearchIndex, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Find spans covering every remaining word that a segment duplicates from any source matching its probes."""
    output_schema = arrow_schema(_SPAN_SCHEMA)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = None
        source_ids_by_text = {}
        pool = None
        for batch in slices(batches):
            input_rows, output_rows = list(_iter_rows(batch)), []
            run_shingles = iter(
                batch_shingle_hashes(
                    [row[-1] for row in input_rows if row[1] is None],
                    rule.shingle_words,
                )
            )
            for group, source_id, *run, text in input_rows:
                if group != current_group:
                    current_group = group
                    source_ids_by_text = {}
                    pool = None
                if source_id is None:
                    pool = pool or SourcePool(rule, source_ids_by_text)
                    output_rows += _find_pool_spans(
                        pool, *run, text, next(run_shingles)
                    )
                else:
                    source_ids_by_text.setdefault(text, source_id)
            yield from rows_to_arrow_table(output_rows, output_schema).to_batches()

    postings, sources = _pool_sources(search, keep)
    runs = _pair_segments_with_sources(
        search.segments, _join_probes_to_postings(search.probes, postings, keep), keep
    )
    colocated = _colocate_runs_with_sources(runs, sources, _POOL_SLICE_SIZE, keep)
    colocated = colocated.select(
        "group",
        "source_id",
        "doc_id",
        "version",
        "start",
        "keys",
        "uncut",
        "standing",
        "text",
    )
    return colocated.mapInArrow(search_batches, _SPAN_SCHEMA)


def _with_remaining_repeats(
    spans: DataFrame, segments: DataFrame, rule: PassageRule, keep: Materializer
) -> DataFrame:
    """Extend ``spans`` with duplicates of any earlier segment among the words they do not yet cover."""
    postings = segments.selectExpr(
        "segment AS source", "doc_id AS source_id", "explode(shared) AS key"
    )
    sources = segments.selectExpr("segment AS source", "doc_id AS source_id", "text")
    unresolved = segments.select(
        "segment", "doc_id", "version", "start", "text", "earlier", "counts"
    )
    # The first-source pass resolves most of a near-duplicate cluster, which avoids an all-pairs comparison.
    for find_repeats in (_find_first_source_repeats, _find_all_repeats):
        with_spans = unresolved.join(
            _group_spans_by_document(spans).hint("merge"), ["doc_id", "version"], "left"
        )
        with_spans = with_spans.select(
            "segment", "doc_id", "start", "text", "earlier", "counts", "spans"
        )
        segment_probes = keep(
            _flat_map_rows(with_spans, partial(_select_probes, rule), _PROBE_SCHEMA)
        )
        if segment_probes.isEmpty():
            break
        unresolved = unresolved.drop("uncut", "standing", "keys")
        unresolved = keep(
            unresolved.join(
                broadcast_if_small(segment_probes.drop("doc_id")), "segment"
            )
        )
        probes = keep(
            segment_probes.select("segment", "doc_id", explode("keys").alias("key"))
        )
        matched_postings = keep(
            postings.join(broadcast_if_small(probes.select("key")), "key", "semi")
        )
        spans = spans.union(
            keep(
                find_repeats(
                    _SearchIndex(unresolved, probes, matched_postings, sources),
                    rule,
                    keep,
                )
            )
        )
    return spans


def _remove_spans(text: bytes | None, spans: list[tuple]) -> tuple:
    """Remove word spans and return the new text, original word count, removed word count and merged spans."""
    boundaries = word_boundary_mask(text or b"")
    n_words = int(np.count_nonzero(boundaries)) // 2
    merged = _merge_spans(spans)
    if merged:
        word_offsets = np.append(boundaries.nonzero()[0][::2], len(text))
        retained_offsets = word_offsets[
            [0, *(word for span in merged for word in span[:2]), n_words]
        ].tolist()
        text = b"".join(
            text[start:end]
            for start, end in zip(retained_offsets[::2], retained_offsets[1::2])
        ).rstrip()
    return text, n_words, sum(end - start for start, end, _ in merged), merged


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages from ``text`` that duplicate a passage in a document with a smaller ``doc_id``.

    ``n_words`` is the original word count, and ``removed_words`` the number of words removed. ``passages``
    lists the removed spans, from ``start_word`` (zero-based) to ``end_word`` (exclusive), each with the
    ``source_id`` of a document containing the start of the span. Words are split as in `shingle_hashes`
    and removed with their trailing whitespace. Modified texts are right-trimmed; all others are unchanged.

    The first occurrence of a passage is kept, as are duplicates within one document or across rows with
    the same id. Rows with a null id or text are left unchanged. No rows are dropped, even if their text
    becomes empty. Existing columns with the same names as the output columns are replaced.
    """
    texts = docs.select(col("doc_id").cast("long"), "text").dropna()
    removals_col = unique_column_name(docs, "cuts")
    with scratch(docs.sparkSession, "passages") as keep:
        candidates = keep(_find_initial_candidates(texts, rule, block_bytes))
        verified = _verify_candidates(texts, candidates, rule, keep)
        spans = keep(
            _explode_spans(verified).union(_find_exact_repeats(verified, rule, keep))
        )
        spans = _with_remaining_repeats(
            spans, _build_segments(candidates, rule, block_bytes, keep), rule, keep
        )
        removals = stored(
            _group_spans_by_document(spans).select(struct("*").alias(removals_col)),
            "passages",
        )

    def make_batch_fn():
        return lambda texts, spans: rows_to_columns(
            list(map(_remove_spans, values_of(texts), values_of(spans))), 4
        )

    join_condition = (col("doc_id") == col(removals_col).doc_id) & (
        document_version() == col(removals_col).version
    )
    joined = docs.join(removals.hint("merge"), join_condition, "left")
    schema = f"text binary, n_words long, removed_words long, passages {_PASSAGES_TYPE}"
    deduplicated = with_computed_columns(
        joined,
        [col("text").cast("binary"), col(removals_col).spans],
        make_batch_fn,
        schema,
    )
    return deduplicated.withColumn("text", col("text").cast("string")).drop(
        removals_col
    )
