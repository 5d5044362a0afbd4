"""Find near-duplicate groups using an exact Jaccard self-join on word shingles.

Documents that share a signature (see `kerbline.llm.prefixes`) are candidates. To avoid generating
every pair within a group of near duplicates, the join runs in two passes. The first compares each
document with a single hub document per signature, which connects most of every group. The second
compares documents that share a signature but are still in different components. Only pairs already
known to be connected are skipped, so the groups are exact.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    expr,
    inline,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from kerbline.functions.evaluation import with_pushdown_barrier
from kerbline.llm.columns import unique_column_name
from kerbline.llm.lookup import (
    BLOCK_BYTES,
    Document,
    Fields,
    KeyFinder,
    LookupSpec,
    run_lookup,
    run_starts,
)
from kerbline.llm.prefixes import CLASS_LIMITS, signatures
from kerbline.llm.scratch import Materializer, scratch
from kerbline.llm.shingles import shingle_hashes
from kerbline.operators.components import connected_components
from kerbline.operators.ranking import first_per_group
from kerbline.workspace import stored

_PROFILE_SCHEMA = """
    doc_id long, size long, digest binary, shingles array<long>, signatures array<long>, reaches array<long>
"""
# Each signature's postings are salted into slices of roughly this size for comparison.
_POSTINGS_PER_SLICE = 1000


class _SignatureIndex(NamedTuple):
    """Document index for the self-join. ``signed`` keeps only the lowest id among identical shingle sets."""

    threshold: Fraction
    sizes: DataFrame
    sets: DataFrame
    signed: DataFrame
    copies: DataFrame


def _shingle_set(doc: Document, width: int) -> np.ndarray:
    sorted_hashes = np.sort(shingle_hashes(doc.text, width))
    return sorted_hashes[run_starts(sorted_hashes)]


def _count_shingles(width: int, docs: list[Document]) -> tuple[np.ndarray, Fields]:
    shingles, doc_counts = np.unique(
        np.concatenate([_shingle_set(doc, width) for doc in docs]), return_counts=True
    )
    return shingles, {"holders": doc_counts}


def _merge_counts(starts: np.ndarray, entries: Fields) -> tuple[np.ndarray, Fields]:
    doc_counts = np.add.reduceat(entries["holders"], starts, dtype=np.int64)
    return doc_counts > 1, {"holders": doc_counts}


def _build_profiles(
    width: int,
    threshold: Fraction,
    class_limits: tuple[int, ...],
    docs: list[Document],
    find: KeyFinder,
) -> list[tuple]:
    """Build one profile row per document, including shingles and signatures only for potential matches."""
    rows, seen_digests = [], set()
    for doc in docs:
        shingles = _shingle_set(doc, width)
        size = len(shingles)
        digest = xxh3_128_digest(shingles.tobytes())
        if doc.doc_id is not None and digest in seen_digests:
            rows.append((doc.doc_id, size, digest, None, None, None))
            continue
        shared, lookup_values = find(shingles)
        reach_by_signature = signatures(
            shingles[shared], lookup_values["holders"], size, threshold, class_limits
        )
        if doc.doc_id is not None and reach_by_signature:
            seen_digests.add(digest)
            rows.append(
                (
                    doc.doc_id,
                    size,
                    digest,
                    shingles.view(np.int64),
                    list(reach_by_signature),
                    list(reach_by_signature.values()),
                )
            )
        else:
            rows.append((doc.doc_id, size, None, None, None, None))
    return rows


def _index(
    docs: DataFrame,
    width: int,
    similarity: float,
    class_limits: tuple[int, ...],
    block_bytes: int,
    keep: Materializer,
) -> _SignatureIndex:
    threshold = Fraction(similarity).limit_denominator(10**6)
    if not 0.5 <= threshold <= 1:
        raise ValueError("similarity must be from 0.5 to 1")
    count_spec = LookupSpec(
        {"holders": np.uint32},
        partial(_count_shingles, width),
        {"holders": np.int64},
        _merge_counts,
    )
    profiles = keep(
        run_lookup(
            docs,
            count_spec,
            partial(_build_profiles, width, threshold, class_limits),
            _PROFILE_SCHEMA,
            block_bytes,
        )
    )
    with_signatures = profiles.filter("signatures IS NOT NULL")
    canonical_ids = keep(
        with_signatures.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    )
    return _SignatureIndex(
        threshold,
        sizes=profiles.select("doc_id", col("size").alias("n_shingles")),
        sets=profiles.select("doc_id", "shingles").dropna(),
        signed=keep(
            with_signatures.drop("shingles").join(
                canonical_ids, ["digest", "doc_id"], "left_semi"
            )
        ),
        copies=profiles.join(canonical_ids.toDF("digest", "a"), "digest").selectExpr(
            "a", "doc_id AS b", "1D AS similarity"
        ),
    )


def _join_labels(rows: DataFrame, labels: DataFrame, node: str, name: str) -> DataFrame:
    """Set column ``name`` to the label of ``node``, defaulting to the node id. ``labels`` is (node, label)."""
    joined = rows.join(labels.toDF(node, "label"), node, "left")
    return joined.withColumn(name, coalesce("label", node)).drop("label")


def _build_postings(signed: DataFrame, *carried: str) -> DataFrame:
    entries = inline(arrays_zip("signatures", "reaches")).alias("signature", "reach")
    return signed.select("doc_id", "size", *carried, entries)


def _star_pairs(signed: DataFrame, keep: Materializer) -> DataFrame:
    """Pair each document with the hub of each of its signatures, subject to the size filter.

    A signature's hub is the document in its posting list that overlaps most with the corpus.
    """
    postings = _build_postings(
        signed.withColumn("oddness", -array_max("reaches") / col("size")), "oddness"
    )
    hub = F.min(struct("oddness", "doc_id", "size", "reach")).alias("hub")
    hubs = keep(
        postings.groupBy("signature")
        .agg(hub, count("*").alias("holders"))
        .filter("holders > 1")
    )
    joined = postings.join(hubs, "signature")
    candidates = joined.filter(
        "doc_id != hub.doc_id AND size <= hub.reach AND hub.size <= reach"
    )
    return candidates.selectExpr("hub.doc_id AS a", "doc_id AS b")


def _remaining_pairs(signed: DataFrame, keep: Materializer) -> DataFrame:
    """Return all cross-component pairs that share a signature and pass the size filter.

    At least one document in each pair is outside the signature's largest component, so only those
    documents are joined against the signature's other postings.
    """
    postings = _build_postings(signed, "component")
    component_stats = postings.groupBy("signature", "component").agg(
        count("*").alias("holders"),
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        count("*").alias("components"),
        F.max(struct("holders", "component")).component.alias("main"),
        ceil(F.sum("holders") / _POSTINGS_PER_SLICE).alias("slices"),
        F.min("least_size").alias("least_size"),
        F.max("most_reach").alias("most_reach"),
    )
    candidate_postings = postings.join(
        keep(signature_stats.filter("components > 1")), "signature"
    )
    candidate_postings = keep(
        candidate_postings.filter("size <= most_reach AND least_size <= reach")
    )
    minority_postings = candidate_postings.filter("component != main").withColumn(
        "slice", expr("explode(sequence(0, slices - 1))")
    )
    salted_postings = candidate_postings.withColumn(
        "slice", pmod(xxhash64("doc_id"), col("slices"))
    )
    joined = minority_postings.alias("x").join(
        salted_postings.alias("y"), ["signature", "slice"]
    )
    cross_component_pairs = joined.filter(
        "y.component = y.main OR y.component < x.component"
    )
    return cross_component_pairs.filter(
        "x.size <= y.reach AND y.size <= x.reach"
    ).selectExpr("y.doc_id AS a", "x.doc_id AS b")


def _verified(
    pairs: DataFrame, index: _SignatureIndex, keep: Materializer
) -> DataFrame:
    """Return the ``pairs`` that meet the Jaccard threshold, with their ``similarity``."""
    # Hubs are in column ``a``. Join them last, when row size lets adaptive execution estimate the work.
    pairs_with_sets = (
        keep(pairs.distinct())
        .join(index.sets.toDF("b", "b_set"), "b")
        .join(index.sets.toDF("a", "a_set"), "a")
    )
    intersection_size = with_pushdown_barrier(
        F.size(array_intersect("a_set", "b_set")).cast("long")
    )
    overlaps = pairs_with_sets.withColumn("common", intersection_size).withColumn(
        "either", expr("size(a_set) - common + size(b_set)")
    )
    numerator, denominator = index.threshold.as_integer_ratio()
    return overlaps.filter(
        f"common * {denominator} >= either * {numerator}"
    ).selectExpr("a", "b", "common / either AS similarity")


def _connected_components(edges: DataFrame, keep: Materializer) -> DataFrame:
    """Map each node in ``edges`` to the lowest node id in its connected component.

    Edges are never collected into a single task, even for small graphs.
    """
    nodes = keep(connected_components(edges, task_edges=0))
    min_node_ids = keep(nodes.groupBy("component").agg(F.min("node").alias("least")))
    return keep(nodes.join(min_node_ids, "component").select("node", "least"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    A document's shingle set contains the `shingle_hashes` of its full ``text``. Two documents share
    an edge if the Jaccard similarity of their sets is at least ``similarity``, which must be between
    0.5 and 1. ``component_id`` is the lowest id in the document's connected component.
    ``class_limits`` and ``block_bytes`` affect performance but not the result.

    Text that is null or contains no words has an empty set and no edges. A row with a null id has no
    edges and a null component. Rows sharing an id form a single node with the edges of all their texts.
    Other columns are ignored.
    """
    with scratch(docs.sparkSession, "jaccard") as keep:
        index = _index(docs, shingle_words, similarity, class_limits, block_bytes, keep)
        star_components = _connected_components(
            _verified(_star_pairs(index.signed, keep), index, keep).union(index.copies),
            keep,
        )
        remaining_pairs = _remaining_pairs(
            _join_labels(index.signed, star_components, "doc_id", "component"), keep
        )
        cross_component_edges = _verified(remaining_pairs, index, keep)
        merged_components = _connected_components(
            _join_labels(
                _join_labels(cross_component_edges, star_components, "a", "a"),
                star_components,
                "b",
                "b",
            ),
            keep,
        )
        labeled_docs = _join_labels(
            _join_labels(index.sizes, star_components, "doc_id", "star"),
            merged_components,
            "star",
            "component_id",
        )
        return stored(labeled_docs.drop("star"), "near-duplicates")


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    class_limits: tuple[int, ...] = CLASS_LIMITS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the edges underlying `find_near_duplicate_groups`: ids ``a`` < ``b`` and their ``similarity``.

    Documents with identical shingle sets are paired only with the lowest id among them, which carries
    all edges to other sets. Unlike the groups, this output grows quadratically with the size of a
    near-duplicate group.
    """
    with scratch(docs.sparkSession, "jaccard") as keep:
        index = _index(docs, shingle_words, similarity, class_limits, block_bytes, keep)
        candidates = _remaining_pairs(
            index.signed.withColumn("component", col("doc_id")), keep
        )
        ordered_pairs = candidates.selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        return stored(
            _verified(ordered_pairs, index, keep).union(index.copies).filter("a != b"),
            "similar-pairs",
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Deduplicate ``docs``, keeping the lowest id in each group from `find_near_duplicate_groups`.

    Rows with a null id are always kept. Rows with the same id and text are deterministically reduced
    to one. Distinct texts under a retained id are all kept, since they may be unrelated.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, similarity)
    join_key = unique_column_name(docs, "copy")
    near_duplicate_ids = groups.filter("doc_id != component_id").select(
        col("doc_id").alias(join_key)
    )
    canonical_id_counts = (
        groups.filter("doc_id = component_id")
        .groupBy(col("doc_id").alias(join_key))
        .count()
    )
    repeated_ids = stored(
        canonical_id_counts.filter("count > 1").select(join_key), "repeated-ids"
    )

    # Only rows with repeated ids are shuffled for deduplication.
    join_condition = col("doc_id") == col(join_key)
    row_struct = struct("*").alias("row")
    repeated_id_rows = docs.join(repeated_ids, join_condition, "left_semi").select(
        "doc_id", sha2("text", 256).alias("digest"), row_struct
    )
    deduplicated = first_per_group(
        repeated_id_rows, ["doc_id", "digest"], [xxhash64(col("row").cast("string"))]
    )
    return docs.join(
        near_duplicate_ids.union(repeated_ids), join_condition, "left_anti"
    ).union(deduplicated.select("row.*"))
