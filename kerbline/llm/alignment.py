"""Align a text with a source to find near-duplicate spans of any length."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import accumulate, compress, pairwise, product
from math import inf
from typing import TYPE_CHECKING, NamedTuple

import numpy as np

from kerbline.llm.batches import lengths_to_offsets
from kerbline.llm.lookup import run_starts
from kerbline.llm.shingles import shingle_hashes, batch_shingle_hashes

if TYPE_CHECKING:
    from kerbline.llm.passages import PassageRule

_EPSILON = 1e-7
# Pruning bounds need a looser floating-point tolerance because a pool's cumulative scores are large.
_SLACK = 0.01
# Approximate maximum number of shingle matches per batch of sources in a pool.
_MATCHES = 2**17
# Maximum number of span similarity results cached per text pair.
_CACHE_SIZE = 2**10
# Most gaps between runs are shorter than this many shingles, where a linear scan is fastest.
_NEAR = 24


class MatchRun(NamedTuple):
    """A run of ``size`` matching shingles, starting at index ``at`` in the text and ``place`` in the source."""

    at: int
    place: int
    size: int


def _last_index_at_least(totals: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """For each threshold, return the last index at which ``totals`` meets it, or -1 if there is none."""
    return (
        len(totals)
        - 1
        - np.maximum.accumulate(totals[::-1]).searchsorted(thresholds - _EPSILON)
    )


def find_dense_spans(
    rule: PassageRule, match_mask: np.ndarray
) -> list[tuple[int, int]]:
    """Return the (start, end) spans where ``match_mask`` is dense enough to contain a duplicate."""
    (positions,) = match_mask.nonzero()
    if len(positions) < rule.least_common:
        return []
    if positions[-1] - positions[0] < len(positions):
        return [(int(positions[0]), int(positions[-1]) + 1)]
    indices = np.arange(len(positions))
    scores = indices - rule.similarity * positions
    last_indices = _last_index_at_least(scores + 1 - rule.similarity, scores)
    is_candidate = last_indices - indices + 1 >= rule.least_common
    if not is_candidate.any():
        return []
    starts = positions[is_candidate]
    ends = np.maximum.accumulate(positions[last_indices[is_candidate]]) + 1
    is_boundary = np.concatenate(([True], starts[1:] > ends[:-1], [True]))
    return list(zip(starts[is_boundary[:-1]].tolist(), ends[is_boundary[1:]].tolist()))


def _count_distinct(shingles: np.ndarray) -> int:
    sorted_hashes = np.sort(shingles)
    return 1 + np.count_nonzero(sorted_hashes[1:] != sorted_hashes[:-1])


def _sorted_unique(shingles: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(shingles)
    return np.concatenate(
        (sorted_hashes[:1], sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]])
    )


def _stable_sort(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort indices and the sorted ``shingles``. Two quicksorts are faster than one stable sort."""
    order = shingles.argsort()
    sorted_hashes = shingles[order]
    if not (is_boundary := sorted_hashes[1:] != sorted_hashes[:-1]).all():
        group_offsets = lengths_to_offsets(is_boundary) * len(order)
        order = np.sort(group_offsets + order) - group_offsets
    return order, sorted_hashes


def _bridgeable_gap_mask(rule: PassageRule, segments: list[set]) -> np.ndarray:
    """Flag the gaps a duplicate could span. ``segments`` alternates the shingle sets of matching runs and gaps."""
    runs = segments[::2]
    gaps = segments[1::2]
    mismatch_ratio = 1 / rule.similarity - 1
    seen, penalties = set(), [0]
    for gap in gaps:
        seen |= gap
        penalties.append(len(seen))
    gains = mismatch_ratio * np.array([len(run) for run in runs])
    end_scores = np.cumsum(gains) - penalties
    best_scores = (
        np.maximum.accumulate(end_scores[::-1])[::-1][1:]
        - np.minimum.accumulate(end_scores - gains)[:-1]
    )
    return (
        np.minimum(
            best_scores,
            mismatch_ratio * len(set().union(*runs))
            - np.array([len(gap) for gap in gaps]),
        )
        > -_EPSILON
    )


def _can_extend_to_passage(
    rule: PassageRule, size: int | np.ndarray, num_distinct: int | np.ndarray
) -> bool | np.ndarray:
    """Check if ``size`` is passage length, or ``num_distinct`` matches can offset padding both texts to that length."""
    return (size >= rule.length) | (
        rule.length - size + 1 < num_distinct * (1 / rule.similarity - 1) + _SLACK
    )


def _split_dense_spans(
    rule: PassageRule, shingles: np.ndarray, match_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield `find_dense_spans`, splitting repetitive spans at gaps they have too few distinct shingles to bridge."""
    spans = find_dense_spans(rule, match_mask)
    while spans:
        start, end = spans.pop()
        if (
            not match_mask[start:end].all()
            and 2 * _count_distinct(shingles[start:end]) < end - start
        ):
            boundaries = [
                start,
                *(start + 1 + np.flatnonzero(np.diff(match_mask[start:end]))).tolist(),
                end,
            ]
            bridgeable = _bridgeable_gap_mask(
                rule, [set(shingles[a:b].tolist()) for a, b in pairwise(boundaries)]
            )
            if not bridgeable.all():
                boundaries = [
                    start,
                    *compress(boundaries[1:-1], np.repeat(~bridgeable, 2)),
                    end,
                ]
                spans += [
                    (a, b)
                    for a, b in zip(boundaries[::2], boundaries[1::2])
                    if b - a >= rule.least_common
                ]
                continue
        yield start, end


def find_candidate_spans(
    rule: PassageRule, shingles: np.ndarray, match_mask: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield the spans from `_split_dense_spans` that meet the passage length or can be extended to it."""
    for start, end in _split_dense_spans(rule, shingles, match_mask):
        if end - start >= rule.length or _can_extend_to_passage(
            rule, end - start, _count_distinct(shingles[start:end])
        ):
            yield start, end


class SourceIndex:
    """Shingle index of a source text, built once and reused across comparisons."""

    def __init__(
        self, rule: PassageRule, text: bytes, shingles: np.ndarray | None = None
    ):
        self.rule, self.text = rule, text
        self.shingles = (
            shingle_hashes(text, rule.shingle_words) if shingles is None else shingles
        )
        self.order, self.ordered = _stable_sort(self.shingles)
        self.ends = self.ordered.searchsorted(self.ordered, "right")

    def repeats_in(
        self, text: bytes, shingles: np.ndarray, seed_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ``shingles`` within a duplicate of this source and of those starting a verbatim passage.

        Alignments are extended from the shingles of ``text`` flagged in ``seed_mask``.
        """
        duplicate_mask, verbatim_mask = np.zeros((2, len(shingles)), bool)
        if not len(self.shingles):
            return duplicate_mask, verbatim_mask
        pair = _AlignmentPair(self, text, shingles)
        seed_buffer = bytearray((pair.recurs & seed_mask).tobytes())
        pending_seeds = np.frombuffer(seed_buffer, bool)
        for start, end in (
            find_candidate_spans(self.rule, shingles, pair.recurs)
            if 1 in seed_buffer
            else ()
        ):
            if seed_buffer.find(1, start, end) < 0 or not self._has_room(
                pair, start, end
            ):
                continue
            seen, last_tried, at = set(), None, start - 1
            while (at := seed_buffer.find(1, at + 1, end)) >= 0:
                # Skip runs that were already aligned from the previous shingle.
                for place in (
                    pair.fresh_places(at) if last_tried == at - 1 else pair.places(at)
                ):
                    if (seed_run := pair.run_through(at, place, start, end)) in seen:
                        continue
                    runs = pair.aligned(seed_run, start, end)
                    seen.update(runs)
                    for first, last in pair.similar(runs):
                        duplicate_mask[first.at : last.at + last.size] = True
                        pending_seeds[first.at : last.at + last.size] = False
                        verbatim_mask[
                            first.at : first.at
                            + max(0, first.size - self.rule.length + 1)
                        ] = True
                    if duplicate_mask[at]:
                        break
                else:
                    last_tried = at
        return duplicate_mask, verbatim_mask

    def _has_room(self, pair: _AlignmentPair, start: int, end: int) -> bool:
        """Return False for a repetitive span with no long enough match in this source, to avoid trying every offset."""
        rule = self.rule
        num_distinct = _count_distinct(pair.own[start:end])
        if 2 * num_distinct >= end - start:
            return True
        match_mask = np.zeros(len(self.shingles), bool)
        for low, high in set(zip(pair.lows[start:end], pair.highs[start:end])):
            match_mask[self.order[low:high]] = True
        min_length = rule.length - num_distinct * (1 / rule.similarity - 1) - _SLACK
        return any(
            span_end - span_start >= min_length
            for span_start, span_end in _split_dense_spans(
                rule, self.shingles, match_mask
            )
        )


class _ProbeSet(NamedTuple):
    """A text's shingles, a probe mask (a source must match at least one probe), and their `_recurrence_stats`."""

    shingles: np.ndarray
    probed: np.ndarray
    occurrence: np.ndarray
    varied: np.ndarray


def _recurrence_stats(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per position, the shingle's prior occurrence count and the length of the all-distinct run from there."""
    positions = np.arange(len(shingles) + 1)
    if _count_distinct(shingles) == len(shingles):
        return np.zeros(len(shingles), np.int64), positions[::-1]
    order, sorted_hashes = _stable_sort(shingles)
    prior_counts = np.empty_like(order)
    next_positions = np.full_like(positions, len(shingles))
    prior_counts[order] = positions[:-1] - sorted_hashes.searchsorted(sorted_hashes)
    is_repeat = sorted_hashes[1:] == sorted_hashes[:-1]
    next_positions[order[:-1][is_repeat]] = order[1:][is_repeat]
    return prior_counts, np.minimum.accumulate(next_positions[::-1])[::-1] - positions


class SourcePool:
    """Inverted index over many sources, used to align a text only with those that could remove more of its words."""

    def __init__(self, rule: PassageRule, sources: Mapping[bytes, int]):
        """Index ``sources``, a mapping from text to document id. Sources are numbered in id order."""
        self.rule = rule
        self.texts = sorted(sources, key=lambda text: (sources[text], text))
        self.followed = {}
        self.ids = [sources[text] for text in self.texts]
        source_hashes = batch_shingle_hashes(self.texts, rule.shingle_words)
        lengths = [len(shingles) for shingles in source_hashes]
        order, shingles = _stable_sort(np.concatenate(source_hashes))
        source_indices = np.repeat(np.arange(len(source_hashes)), lengths)[order]
        positions = (order - lengths_to_offsets(lengths)[source_indices]).astype(
            np.int32
        )
        group_starts = run_starts(shingles, source_indices)
        # One posting per (shingle, source), with its first position, last position and occurrence count.
        self.shingles = shingles[group_starts]
        self.members = source_indices[group_starts].astype(
            np.min_scalar_type(len(source_hashes))
        )
        self.firsts = positions[group_starts]
        self.lasts = np.maximum.reduceat(positions, group_starts)
        self.counts = np.diff(group_starts, append=len(positions)).astype(np.int32)
        self.codes = (
            self.shingles.searchsorted(self.shingles) * len(source_hashes)
            + source_indices[group_starts]
        )
        self.hashed = source_hashes
        self.longest = max(lengths)

    def repeats_in(
        self,
        doc_id: int,
        text: bytes,
        keys: np.ndarray,
        seed_mask: np.ndarray,
        remaining_mask: np.ndarray,
        shingles: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (source id, duplicate shingle mask) pairs for ``text``, using `SourceIndex.repeats_in`.

        Together, the results remove the same words from ``remaining_mask`` as checking every source
        before ``doc_id`` that contains one of ``keys``. ``keys`` must be sorted.
        """
        shingles = (
            shingle_hashes(text, self.rule.shingle_words)
            if shingles is None
            else shingles
        )
        remaining_mask = remaining_mask.copy()
        num_earlier = bisect_left(self.ids, doc_id)
        batch_size = max(1, _MATCHES // len(shingles))
        probe_mask = keys.take(keys.searchsorted(shingles), mode="clip") == shingles
        probes = _ProbeSet(shingles, probe_mask, *_recurrence_stats(shingles))
        for low in range(0, num_earlier, batch_size):
            spans = self._possible(probes, low, min(num_earlier, low + batch_size))
            while spans.size:
                source_indices, starts, ends = spans
                prefix_sums = lengths_to_offsets(remaining_mask)
                if not (gains := prefix_sums[ends] - prefix_sums[starts]).any():
                    break
                source_idx = int(source_indices[gains.argmax()])
                if source_idx not in self.followed:
                    self.followed[source_idx] = SourceIndex(
                        self.rule, self.texts[source_idx], self.hashed[source_idx]
                    )
                duplicate_mask, _ = self.followed[source_idx].repeats_in(
                    text, shingles, seed_mask
                )
                if duplicate_mask.any():
                    remaining_mask &= ~np.convolve(
                        duplicate_mask, np.ones(self.rule.shingle_words, bool)
                    )
                    yield self.ids[source_idx], duplicate_mask
                spans = spans[:, (gains > 0) & (source_indices != source_idx)]

    def _possible(self, probes: _ProbeSet, low: int, high: int) -> np.ndarray:
        """Return (source index, start word, end word) spans covering all duplicates of sources ``low`` to ``high``.

        This is an upper bound: every shingle found in a source counts as a match at its most favourable position.
        """
        shingles, probe_mask, prior_counts, distinct_run_lengths = probes
        rule = self.rule
        posting_starts = self.shingles.searchsorted(shingles)
        positions = np.flatnonzero(
            self.shingles.take(posting_starts, mode="clip") == shingles
        )
        base_keys = posting_starts[positions] * len(self.ids)
        lows = (
            self.codes.searchsorted(base_keys + low)
            if low
            else posting_starts[positions]
        )
        highs = self.codes.searchsorted(base_keys + high)
        offsets = lengths_to_offsets(highs - lows)
        if offsets[-1] < rule.least_common:
            return np.empty((3, 0), np.int64)
        postings = np.arange(offsets[-1]) + np.repeat(lows - offsets[:-1], highs - lows)
        positions = np.repeat(positions, highs - lows)
        source_indices, prior_counts = self.members[postings], prior_counts[positions]
        masks = (
            probe_mask[positions],
            prior_counts == 0,
            prior_counts < self.counts[postings],
        )
        probe_counts, distinct_counts, match_counts = (
            np.bincount(source_indices[mask], minlength=high) for mask in masks
        )
        if not (
            eligible := (probe_counts > 0) & (match_counts >= rule.least_common)
        ).any():
            return np.empty((3, 0), np.int64)
        order = np.argsort(source_indices, kind="stable")
        postings, positions, source_indices = (
            postings[order],
            positions[order],
            source_indices[order],
        )
        min_shifts = self.firsts[postings] - positions
        max_shifts = self.lasts[postings] - positions
        group_starts = run_starts(
            source_indices,
            positions - np.arange(len(positions)),
            min_shifts,
            max_shifts,
        )
        group_ends, source_indices, starts = (
            np.append(group_starts[1:], len(positions)),
            source_indices[group_starts].astype(np.int64),
            positions[group_starts],
        )
        ends = starts + group_ends - group_starts
        # Offset each source's scores far below the previous source's, so that no span crosses sources.
        score_offsets = source_indices * 8.0 * (len(shingles) + self.longest)
        start_scores = group_starts - rule.similarity * starts - score_offsets - _SLACK
        end_scores = group_ends - rule.similarity * ends - score_offsets
        # Unmatched source shingles penalise a span, and that penalty is never negative.
        unmatched_at_start = starts + max_shifts[group_starts] - group_starts
        unmatched_at_end = ends + min_shifts[group_starts] - group_ends
        last_aligned = _last_index_at_least(
            end_scores - rule.similarity * unmatched_at_end,
            start_scores - rule.similarity * unmatched_at_start,
        )
        last_indices = np.minimum(
            _last_index_at_least(end_scores, start_scores), last_aligned
        )
        # A duplicate cannot span a gap with more distinct shingles than all the matches can offset.
        gaps = np.minimum(np.append(starts[1:], 0) - ends, distinct_run_lengths[ends])
        distinct_counts = distinct_counts[source_indices]
        stop_indices = np.where(
            gaps > distinct_counts * (1 / rule.similarity - 1) + _SLACK,
            np.arange(len(group_starts)),
            len(group_starts),
        )
        last_indices = np.minimum(
            last_indices, np.minimum.accumulate(stop_indices[::-1])[::-1]
        )
        is_candidate = eligible[source_indices] & (
            group_ends[last_indices] - group_starts >= rule.least_common
        )
        is_candidate &= _can_extend_to_passage(
            rule, ends[last_indices] - starts, distinct_counts
        )
        return np.stack(
            [source_indices, starts, ends[last_indices] + rule.shingle_words - 1]
        )[:, is_candidate]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two shingle arrays. Assumes their first elements match."""
    size = min(len(left), len(right))
    return int((left[:size] != right[:size]).argmax()) or size


class _AlignmentPair:
    """Alignment state for a text and a source. Uses memoryviews for much faster scalar access than NumPy arrays."""

    def __init__(self, source: SourceIndex, text: bytes, shingles: np.ndarray):
        lows = source.ordered.searchsorted(shingles)
        self.rule = source.rule
        self.recurs = source.ordered.take(lows, mode="clip") == shingles
        highs = np.where(self.recurs, source.ends.take(lows, mode="clip"), lows)
        self.texts, self.words = (text, source.text), None
        self.own, self.other = shingles, source.shingles
        self.order, self.lows, self.highs = map(memoryview, (source.order, lows, highs))
        self.neighbours = {}
        self.fresh = {}
        self.lengths = {}

    def places(self, at: int) -> memoryview:
        """Return the source positions that match the text shingle at index ``at``."""
        return self.order[self.lows[at] : self.highs[at]]

    def fresh_places(self, at: int) -> list[int]:
        """Return the `places` that start a new run, i.e. where the preceding shingles do not match."""
        prev_shingle = self.own.item(at - 1)
        if (cache_key := (self.lows[at], prev_shingle)) not in self.fresh:
            self.fresh[cache_key] = [
                place
                for place in self.places(at)
                if not place or self.other.item(place - 1) != prev_shingle
            ]
        return self.fresh[cache_key]

    def run_through(self, at: int, place: int, start: int, end: int) -> MatchRun:
        """Extend a matching shingle to its maximal run between ``start`` and ``end``."""
        if (
            at > start
            and place > 0
            and self.own.item(at - 1) == self.other.item(place - 1)
        ):
            left_extension = _common_prefix_length(
                self.own[start:at][::-1], self.other[:place][::-1]
            )
            at = at - left_extension
            place = place - left_extension
        return MatchRun(
            at, place, _common_prefix_length(self.own[at:end], self.other[place:])
        )

    @cached_property
    def _copies(self) -> np.ndarray:
        """Previous and next position of each shingle in the text, defaulting to -1 and the shingle count."""
        order, sorted_hashes = _stable_sort(self.own)
        is_repeat = sorted_hashes[1:] == sorted_hashes[:-1]
        occurrences = np.repeat([[-1], [len(order)]], len(order), axis=1)
        prev_positions = order[:-1][is_repeat]
        next_positions = order[1:][is_repeat]
        occurrences[0, next_positions], occurrences[1, prev_positions] = (
            prev_positions,
            next_positions,
        )
        return occurrences

    def _outwards(self, at: int, step: int, start: int, end: int) -> Iterator[int]:
        """Yield positions from ``at`` in direction ``step``; past `_NEAR`, only those of unseen matching shingles."""
        positions = range(at, end if step > 0 else start - 1, step)
        yield from positions[:_NEAR]
        if len(positions) > _NEAR:
            remainder = (
                slice(at + _NEAR, end) if step > 0 else slice(start, at + 1 - _NEAR)
            )
            is_unseen = (
                self._copies[0, remainder] < at
                if step > 0
                else self._copies[1, remainder] > at
            )
            yield from memoryview(
                remainder.start + (is_unseen & self.recurs[remainder]).nonzero()[0]
            )[::step]

    def _neighbour(
        self, at: int, place: int, step: int, start: int, end: int
    ) -> MatchRun | None:
        """Return the run in direction ``step`` that skips the fewest shingles, or None if there is none."""
        order = self.order
        lows = self.lows
        highs = self.highs
        nearest = None
        min_cost = inf
        for position in self._outwards(at, step, start, end):
            if (distance := (position - at) * step) >= min_cost:
                break
            if (low := lows[position]) < (high := highs[position]):
                index = bisect_left(order, place + (step < 0), low, high) - (step < 0)
                if (
                    low <= index < high
                    and (cost := distance + abs(order[index] - place)) < min_cost
                ):
                    nearest, min_cost = (position, order[index]), cost
        if nearest is None:
            return None
        at, place = nearest
        if step > 0:
            return MatchRun(
                at, place, _common_prefix_length(self.own[at:end], self.other[place:])
            )
        size = _common_prefix_length(
            self.own[start : at + 1][::-1], self.other[place::-1]
        )
        return MatchRun(at + 1 - size, place + 1 - size, size)

    def aligned(self, middle: MatchRun, start: int, end: int) -> list[MatchRun]:
        """Return the ordered chain of runs aligned with ``middle`` between ``start`` and ``end``."""

        def extend_chain(run: MatchRun, step: int) -> Iterator[MatchRun]:
            while True:
                offset = run.size if step > 0 else -1
                cache_key = run.at + offset, run.place + offset, step, start, end
                if cache_key not in self.neighbours:
                    self.neighbours[cache_key] = (
                        self._neighbour(*cache_key)
                        if 0 <= cache_key[1] < len(self.other)
                        else None
                    )
                if (run := self.neighbours[cache_key]) is None:
                    return
                yield run

        return [
            *reversed(list(extend_chain(middle, -1))),
            middle,
            *extend_chain(middle, 1),
        ]

    def similar(self, runs: list[MatchRun]) -> Iterator[tuple[MatchRun, MatchRun]]:
        """Yield the (first, last) runs of near-duplicate spans that together cover all such spans in ``runs``."""
        rule = self.rule
        yield from ((run, run) for run in runs if run.size >= rule.length)
        cumulative_matches = [0, *accumulate(run.size for run in runs)]
        last_covered = -1
        if cumulative_matches[-1] < rule.least_common or (
            len(runs) == 1 and runs[0].size >= rule.length
        ):
            return
        # The score (intersection size - similarity threshold * union size) is additive across runs.
        end_scores = [
            (1 + rule.similarity) * total - rule.similarity * (at + place + 2 * size)
            for total, (at, place, size) in zip(cumulative_matches[1:], runs)
        ]
        best_scores = list(accumulate(reversed(end_scores), max))
        for first_idx, first in enumerate(runs):
            threshold = end_scores[first_idx] - (1 - rule.similarity) * first.size
            max_last_idx = (
                len(runs) - 1 - bisect_left(best_scores, threshold - _EPSILON)
            )
            min_last_idx = max(
                last_covered + 1,
                bisect_left(
                    cumulative_matches,
                    cumulative_matches[first_idx] + rule.least_common,
                )
                - 1,
            )
            if max_last_idx < min_last_idx:
                continue
            # Cache results, since alignments from different positions in repetitive text quickly converge.
            if (
                cache_key := (
                    tuple(runs[first_idx : max_last_idx + 1]),
                    min_last_idx - first_idx,
                )
            ) not in self.lengths:
                if len(self.lengths) == _CACHE_SIZE:
                    self.lengths.clear()
                self.lengths[cache_key] = self._similar_runs(*cache_key)
            if self.lengths[cache_key]:
                last_covered = first_idx + self.lengths[cache_key] - 1
                yield first, runs[last_covered]

    def _similar_runs(self, runs: tuple[MatchRun, ...], min_last_idx: int) -> int:
        """Return the length of the longest near-duplicate prefix of ``runs`` that reaches ``min_last_idx``, or 0."""
        first, last = runs[0], runs[-1]
        text_shingles = _sorted_unique(self.own[first.at : last.at + last.size])
        source_shingles = (
            text_shingles
            if first is last
            else _sorted_unique(self.other[first.place : last.place + last.size])
        )
        union = (
            len(text_shingles)
            if first is last
            else _count_distinct(np.concatenate((text_shingles, source_shingles)))
        )
        if self._is_similar(
            first, last, len(text_shingles), len(source_shingles), union
        ):
            return len(runs)
        text_shingles = set()
        source_shingles = set()
        union = set()
        at, place, best_count = first.at, first.place, 0
        for count, last in enumerate(runs[min_last_idx:-1], min_last_idx + 1):
            added = (
                self.own[at : last.at + last.size].tolist(),
                self.other[place : last.place + last.size].tolist(),
            )
            at = last.at + last.size
            place = last.place + last.size
            text_shingles.update(added[0])
            source_shingles.update(added[1])
            union.update(*added)
            if self._is_similar(
                first, last, len(text_shingles), len(source_shingles), len(union)
            ):
                best_count = count
        return best_count

    def _is_similar(
        self,
        first: MatchRun,
        last: MatchRun,
        text_count: int,
        source_count: int,
        union_count: int,
    ) -> bool:
        """Check if a span padded to passage length meets the Jaccard threshold, given distinct shingle counts."""
        mismatch_budget = (
            (text_count + source_count - union_count) / self.rule.similarity
            - union_count
            + _EPSILON
        )
        return mismatch_budget >= 0 and self._lacking(first, last) <= mismatch_budget

    def _lacking(self, first: MatchRun, last: MatchRun) -> float:
        """Return the fewest shingles that extend a span to passage length in both texts, with matching end words."""
        rule = self.rule
        text_length = last.at + last.size - first.at
        source_length = last.place + last.size - first.place
        if text_length >= rule.length:
            return max(0, rule.length - source_length)
        text_words, source_words = self.words = self.words or [
            text.lower().split() for text in self.texts
        ]

        def find_matching_offsets(
            at: int, place: int, step: int
        ) -> list[tuple[int, int]]:
            def get_context(words: list[bytes], boundary: int) -> list[bytes]:
                return words[
                    boundary : (
                        None
                        if boundary + step * rule.reach < 0
                        else boundary + step * rule.reach
                    ) : step
                ]

            source_context = get_context(source_words, place)[1:]
            text_context = enumerate(get_context(text_words, at)[1:], 1)
            return [
                (0, 0),
                *(
                    (offset, source_context.index(word) + 1)
                    for offset, word in text_context
                    if word in source_context
                ),
            ]

        last_word_offset = last.size + rule.shingle_words - 2
        boundary_pairs = product(
            find_matching_offsets(first.at, first.place, -1),
            find_matching_offsets(
                last.at + last_word_offset, last.place + last_word_offset, 1
            ),
        )
        paddings = (
            (left[0] + right[0], left[1] + right[1]) for left, right in boundary_pairs
        )
        return min(
            (
                text_pad + max(source_pad, rule.length - source_length)
                for text_pad, source_pad in paddings
                if text_length + text_pad >= rule.length
            ),
            default=inf,
        )
