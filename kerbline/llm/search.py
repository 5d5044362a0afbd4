"""Exact inner-product search by exhaustive term-at-a-time accumulation."""

from __future__ import annotations

from math import ceil, inf

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from kerbline.llm.batches import lengths_to_offsets, register_pickle_by_value
from kerbline.operators.ranking import first_per_group, top_n_per_group


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``entries``: ``term`` and ``weight`` of each place where ``floor(scale * x)`` is not 0.

    An ``embedding`` that is null, or holds a null or non-finite component, takes no part.
    Weights beyond 64 bits are held at that limit.
    """
    # NaN counts as larger than any number.
    fits = forall("embedding", lambda x: F.abs(x) < inf)
    weights = transform("embedding", lambda x: floor(x.cast("double") * scale))
    entries = transform(
        weights,
        lambda weight, place: struct(place.alias("term"), weight.alias("weight")),
    )
    return embeddings.filter(fits).select(
        "vec_id", F.filter(entries, lambda entry: entry.weight != 0).alias("entries")
    )


def _unpack_vectors(vectors: pa.Table) -> tuple[np.ndarray, ...]:
    """The ids of ``vectors``, their numbers of entries, and the terms and weights of all entries."""
    terms, weights = (vectors[name].combine_chunks() for name in ("terms", "weights"))
    parts = vectors["vec_id"], terms.value_lengths(), terms.flatten(), weights.flatten()
    return tuple(part.to_numpy() for part in parts)


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the ``count`` highest scores, the first places in a tie."""
    if len(scores) <= count:
        return np.arange(len(scores))
    least = np.partition(scores, -count)[-count]
    return np.concatenate(
        [np.flatnonzero(scores > least), np.flatnonzero(scores == least)]
    )[:count]


def _search_tile(queries: pa.Table, candidates: pa.Table, count: int) -> pa.Table:
    """Each query's best matches among one block of candidates."""
    ids, sizes, terms, weights = _unpack_vectors(candidates.sort_by("vec_id"))
    by_term = np.argsort(terms, kind="stable")
    known, starts = np.unique(terms[by_term], return_index=True)
    lists = (
        np.split(values[by_term], starts[1:])
        for values in (np.repeat(np.arange(len(ids)), sizes), weights)
    )
    postings = dict(zip(known.tolist(), zip(*lists)))
    heaviest = np.abs(weights, dtype=float).max(initial=0)

    query_ids, sizes, terms, weights = _unpack_vectors(queries)
    bounds = lengths_to_offsets(sizes)
    found = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(query_ids, bounds, bounds[1:]):
        # Sums that might not fit 64 bits are taken in Python's integers.
        fits = heaviest * np.abs(weights[start:end], dtype=float).sum() < 2**62
        scores = np.zeros(len(ids), np.int64 if fits else object)
        for term, weight in zip(terms[start:end].tolist(), weights[start:end].tolist()):
            if term in postings:
                holders, their_weights = postings[term]
                np.add.at(
                    scores,
                    holders,
                    weight * their_weights.astype(scores.dtype, copy=False),
                )
        scores = scores if fits else scores.clip(-(2**63), 2**63 - 1).astype(np.int64)
        others = np.flatnonzero(ids != query_id)
        best = others[_top_k_indices(scores[others], count)]
        found.append(np.stack([np.full(len(best), query_id), ids[best], scores[best]]))
    return pa.table(list(np.hstack(found)), names=["query_id", "vec_id", "score"])


def _assign_tiles(vectors: DataFrame, query_block: Column, row_block: Column):
    return vectors.select(
        query_block.cast("int").alias("query_block"),
        row_block.cast("int").alias("row_block"),
        col("vec_id").cast("long"),
        col("entries.term").alias("terms"),
        col("entries.weight").cast("array<long>").alias("weights"),
    ).groupBy("query_block", "row_block")


def find_top_matches(
    queries: DataFrame, candidates: DataFrame, count: int = 10, block_size: int = 4096
) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``count`` highest inner products.

    Both sides are sparse integer vectors, as from `quantised`. They are cut into blocks of about
    ``block_size``, and each pair of blocks is searched by itself, so neither side has to fit
    anywhere whole. Only the best of each block are shuffled to be merged.

    A query never matches its own id, and gets all candidates if there are too few. Ties go to the
    smaller ``vec_id``. A term that a vector lacks counts as 0, and a score beyond 64 bits is held at
    that limit. Rows with a null id or null entries take no part. Repeated candidates are ranked one
    after the other, and of several queries with one id the least is asked. Other columns are ignored.
    """
    queries, candidates = (
        side.select("vec_id", "entries").dropna() for side in (queries, candidates)
    )
    query_blocks, row_blocks = (
        max(1, ceil(side.count() / block_size)) for side in (queries, candidates)
    )
    queries = first_per_group(queries, ["vec_id"], ["entries"])
    register_pickle_by_value()

    def own(blocks: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(blocks))

    def in_each(vectors: DataFrame, blocks: int) -> DataFrame:
        return vectors.withColumn("each", explode(sequence(lit(0), lit(blocks - 1))))

    def search(asked: pa.Table, searched: pa.Table) -> pa.Table:
        return _search_tile(asked, searched, count)

    tiles = _assign_tiles(
        in_each(queries, row_blocks), own(query_blocks), col("each")
    ).cogroup(
        _assign_tiles(in_each(candidates, query_blocks), col("each"), own(row_blocks))
    )
    found = tiles.applyInArrow(search, "query_id long, vec_id long, score long")
    best = top_n_per_group(found, ["query_id"], [desc("score"), "vec_id"], count)
    return best.select("query_id", col("place").alias("rank"), "vec_id", "score")
