"""Hashing of word shingles (n-grams)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from kerbline.llm.batches import lengths_to_offsets, values_of

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITESPACE = b" \t\n\v\f\r"
_WORD_BYTE_TABLE = bytes(value not in _WHITESPACE for value in range(256))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values. Each ``seed`` gives an unrelated permutation."""
    values = (
        values + np.uint64((seed + 1) * 0xD1B54A32D192ED03 % 2**64)
    ) * _HASH_MULTIPLIER
    values ^= values >> 32
    values *= _HASH_MULTIPLIER
    return values


def word_boundary_mask(text: bytes) -> np.ndarray:
    """Return a mask over byte offsets 0 through ``len(text)`` marking each word's start and exclusive end."""
    in_word = np.frombuffer(
        b"".join((b"\0", text.translate(_WORD_BYTE_TABLE), b"\0")), bool
    )
    return in_word[1:] != in_word[:-1]


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _combine_word_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    shingles = hashes
    for offset in range(1, min(width, len(hashes))):
        shingles = shingles[:-1] * _HASH_MULTIPLIER + hashes[offset:]
    return mixed(shingles)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the 64-bit hash of each ``width``-word shingle, in order.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width`` words
    yields a single shingle, or none if it has no words.
    """
    return _combine_word_hashes(_hash_words(text.lower().split()), width)


def batch_shingle_hashes(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Compute `shingle_hashes` for a batch of ``texts``, using dictionary encoding to avoid rehashing repeated words."""
    joined = b" ".join(texts).lower()
    starts, ends = word_boundary_mask(joined).nonzero()[0].reshape(-1, 2).T
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, _WHITESPACE)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    shingles = _combine_word_hashes(
        _hash_words(values_of(words.dictionary)).take(words.indices.to_numpy()), width
    )
    word_offsets = starts.searchsorted(
        lengths_to_offsets([len(text) + 1 for text in texts])
    ).tolist()
    return [
        (
            shingles[start : end - width + 1]
            if end - start >= width
            else shingle_hashes(text, width)
        )
        for text, start, end in zip(texts, word_offsets, word_offsets[1:])
    ]
