"""Prefix filtering with token combinations: any two similar sets are guaranteed to share a signature.

Tokens are sorted by corpus frequency and partitioned into buckets by frequency class and hash.
Buckets of rare tokens use single tokens as signatures, while buckets of more frequent tokens use all
pairs or triples. A candidate set that shares no k-token signature with a bucket of n tokens lacks at
least n - k + 1 of them. The prefix is extended until these mismatches exceed what the similarity
threshold allows (Wang, Xiao, Qin, Wang, Zhang and Ishikawa, SIGMOD 2016).
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction
from itertools import combinations
from math import ceil

import numpy as np

# Document frequency thresholds: tokens above the first are combined in pairs, and above the second in triples.
CLASS_LIMITS = (64, 4096)


def signatures(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    class_limits: tuple[int, ...],
) -> dict[int, int]:
    """Map each signature of a set of ``size`` tokens to the largest candidate size it can be the first match for.

    ``tokens`` holds the tokens shared with other sets, in ascending order. The remaining tokens come first
    in the prefix and never match a candidate, so a set with many of them has no signatures.
    """
    min_overlap = ceil(threshold * size)
    if not size or len(tokens) < min_overlap:
        return {}
    order = np.argsort(frequencies, kind="stable")
    ranked_tokens = list(
        zip(
            tokens[order].tolist(),
            np.searchsorted(class_limits, frequencies[order]).tolist(),
        )
    )
    slack_per_bucket = max(1, sum(range(len(class_limits) + 1)))
    numerator, denominator = threshold.as_integer_ratio()

    max_size_by_signature: dict[int, int] = {}
    # A pair is matched in the size band of its smaller set. Larger sets get more buckets to keep each one small,
    # but never so many that the prefix could run out of tokens.
    for band in range(min_overlap.bit_length() - 1, size.bit_length()):
        bucket_count = (ceil(threshold * 2**band) - 1) // slack_per_bucket
        buckets = defaultdict(list)
        max_overlap = len(tokens)
        for token, frequency_class in (
            ranked_tokens
            if bucket_count
            else ((token, 0) for token, _ in ranked_tokens)
        ):
            bucket = buckets[frequency_class, token % max(bucket_count, 1)]
            if len(bucket) >= frequency_class:
                max_size = max_overlap * (numerator + denominator) // numerator - size
                for other_tokens in combinations(bucket, frequency_class):
                    signature = sum(other_tokens, token) % 2**63
                    max_size_by_signature[signature] = max(
                        max_size, max_size_by_signature.get(signature, 0)
                    )
                max_overlap -= 1
                if max_overlap < min_overlap:
                    break
            bucket.append(token)
    return max_size_by_signature
