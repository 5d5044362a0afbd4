"""Compact windows: groups of passages that share a min-hash token (Peng, Wang and Deng, SIGMOD 2023).

In the Cartesian tree over a text's token hashes, each node is the minimum of the range its subtree
covers, so it is the min-hash of every passage in that range that contains it. Only nodes whose
range is at least one passage long are needed, about two per passage length of text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from kerbline.llm.batches import lengths_to_offsets
from kerbline.llm.shingles import mixed

_LOW_32_MASK = 2**32 - 1
_HASH_MULTIPLIER = 0x9E3779B1
# Rank tokens in chunks that fit in the CPU cache.
_STEP = 2**13


class Windows(NamedTuple):
    """Passages starting in [``first``, ``end``) share the min-hash ``key`` of the token at ``centre``."""

    key: np.ndarray
    centre: np.ndarray
    first: np.ndarray
    end: np.ndarray


def _find_wide_nodes(ranks: np.ndarray, bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the start, centre and end of each node that covers at least ``length`` tokens.

    Processes all texts together, level by level. The low 32 bits of each rank encode its position.
    """
    # Order the ranges right to left so that reduceat skips the gaps between them.
    ranges = np.column_stack([bounds[:-1], bounds[1:]])[::-1]
    nodes = [np.empty((3, 0), np.int64)]
    while len(ranges := ranges[ranges[:, 1] - ranges[:, 0] >= length]):
        min_ranks = np.minimum.reduceat(ranks, ranges.ravel())[::2]
        centres = (
            min_ranks * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**32))
            & np.uint64(_LOW_32_MASK)
        ).astype(np.int64)
        starts, ends = ranges.T
        nodes.append(np.stack([starts, centres, ends]))
        ranges = np.column_stack([centres + 1, ends, starts, centres]).reshape(-1, 2)
    return np.hstack(nodes)


def compact_windows(
    tokens: np.ndarray, bounds: np.ndarray, length: int, num_hashes: int
) -> Windows:
    """Compute the windows for passages of ``length`` tokens. ``bounds`` delimits the texts in ``tokens``.

    Each passage belongs to exactly one window for each of the ``num_hashes`` hash functions. Windows are
    ordered by hash function, then by position.
    """
    # Break ties between equal tokens by hashed position so that repetitive text does not produce a deep tree.
    position_hashes = np.arange(len(tokens) + 1, dtype=np.uint64) * np.uint64(
        _HASH_MULTIPLIER
    ) & np.uint64(_LOW_32_MASK)
    padded = np.append(tokens, np.uint64(0))
    windows = []
    ranks = np.empty_like(padded)
    chunks = [slice(offset, offset + _STEP) for offset in range(0, len(padded), _STEP)]
    for seed in range(1, num_hashes + 1):
        for chunk in chunks:
            np.bitwise_or(
                mixed(padded[chunk], seed) & np.uint64(_LOW_32_MASK << 32),
                position_hashes[chunk],
                out=ranks[chunk],
            )
        nodes = _find_wide_nodes(ranks, bounds, length)
        starts, centres, ends = nodes.take(nodes[1].argsort(), axis=1)
        first = np.maximum(starts, centres - length + 1)
        last = np.minimum(centres, ends - length)
        # Min-hashes are skewed towards small values, so rehash them before partitioning.
        windows.append((mixed(mixed(padded[centres], seed)), centres, first, last + 1))
    return Windows(*map(np.concatenate, zip(*windows)))


def encode_window_shapes(windows: Windows, length: int) -> np.ndarray:
    """Encode each window from `compact_windows` as its passage count and its centre's offset in the first passage."""
    return np.stack(
        [windows.end - windows.first, windows.centre - windows.first]
    ).astype(np.min_scalar_type(length))


def decode_window_positions(
    shapes: np.ndarray, bounds: np.ndarray, length: int, selected: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the ``centre``, ``first`` and ``end`` positions of the ``selected`` windows.

    The windows cover every passage, so the ``shapes`` of all windows are enough to recover positions.
    """
    sizes, centre_offsets = shapes
    passage_offsets = lengths_to_offsets(np.maximum(np.diff(bounds) - length + 1, 0))
    passage_indices = lengths_to_offsets(sizes)[selected] % passage_offsets[-1]
    text_indices = passage_offsets.searchsorted(passage_indices, "right") - 1
    first = bounds[text_indices] + passage_indices - passage_offsets[text_indices]
    return first + centre_offsets[selected], first, first + sizes[selected]


def find_overlaps(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_depth: int
) -> tuple[np.ndarray, ...]:
    """Return group, start and end of each maximal range where at least ``min_depth`` intervals of a group overlap."""
    stride = int(ends.max(initial=0)) + 1
    endpoints, inverse = np.unique(
        np.concatenate([groups * stride + starts, groups * stride + ends]),
        return_inverse=True,
    )
    meets_depth = (
        np.cumsum(np.bincount(inverse, np.repeat([1, -1], len(starts)))) >= min_depth
    )
    boundaries = endpoints[np.diff(meets_depth, prepend=False)]
    return (
        boundaries[::2] // stride,
        boundaries[::2] % stride,
        boundaries[1::2] % stride,
    )
