"""Nearest-centroid language identification with several TF-IDF centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
    shiftrightunsigned,
    when,
    xxhash64,
)

from kerbline.llm.batches import (
    arrow_schema,
    rows_to_columns,
    register_pickle_by_value,
    slices,
    rows_to_arrow_table,
    with_computed_columns,
)
from kerbline.operators.ranking import top_n_per_group
from kerbline.session import create_small_dataframe

UNDETERMINED = "und"

# Character n-grams up to this length are hashed to 2**16 features.
_MAX_NGRAM_SIZE = 3
_FEATURE_BITS = 16
_NUM_FEATURES = 2**_FEATURE_BITS
# Caps the model size at 256 MB with four centroids per language.
_MAX_LANGUAGES = 256
_KMEANS_ITERATIONS = 15
# Clusters below this share of a language's texts are more likely label noise than a language variant.
_MIN_CLUSTER_SHARE = 0.05
_LENGTH_BANDS = 8


class LanguageModel(NamedTuple):
    """Language centroids and the expected cosine similarity by text length."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    """One unit vector per column."""
    owners: np.ndarray
    """Index into ``languages`` for each centroid."""
    usual: list[tuple[list[float], list[float]]]
    """Calibration curve per language: square roots of n-gram counts, and the median cosine similarity at each."""


def _normalize_text(text_col: str) -> Column:
    """Lowercase the text and surround its words with single spaces. Return null if it has no letters."""
    normalized = regexp_replace(
        lower(concat(lit(" "), text_col, lit(" "))), r"[^\p{L}\p{M}]+", " "
    )
    return when(col(text_col).rlike(r"\p{L}"), normalized)


def _count_ngrams(letters: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed character n-gram features of the full text and their counts."""
    code_points = np.frombuffer(letters.encode("utf-32-le"), np.uint32)
    ngrams = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes)
    return np.unique(np.concatenate(ngrams) >> (32 - _FEATURE_BITS), return_counts=True)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return weights / np.linalg.norm(weights)


def _compute_idf(texts: DataFrame, num_docs: int) -> np.ndarray:
    """Compute the smoothed IDF of each feature over ``num_docs`` texts. Each task emits one count per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slices(batches):
            for text in batch.column(0).to_pylist():
                doc_freqs[_count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.select(_normalize_text("text").alias("letters")).mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    features, counts = (
        partial_counts.groupBy("feature").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(features.to_numpy(), counts.to_numpy(), _NUM_FEATURES)
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _fit_language(sample: pa.Table, idf: np.ndarray, num_clusters: int) -> tuple:
    """Fit spherical k-means to one language's sample and compute the median cosine similarity by text length."""
    sample = sample.sort_by("draw")
    ngrams = [
        (a.values.to_numpy(), b.values.to_numpy())
        for a, b in zip(sample["features"], sample["counts"])
    ]
    features = np.concatenate([doc_features for doc_features, _ in ngrams])
    weights = np.concatenate(
        [
            _normalized_tfidf(doc_features, counts, idf)
            for doc_features, counts in ngrams
        ]
    )
    doc_indices = np.arange(len(ngrams))
    feature_doc_indices = np.repeat(
        doc_indices, [len(doc_features) for doc_features, _ in ngrams]
    )

    assignments = np.where(doc_indices < num_clusters, doc_indices, -1)
    for _ in range(_KMEANS_ITERATIONS):
        membership = assignments[:, None] == np.unique(assignments[assignments >= 0])
        cluster_sums = np.stack(
            [
                np.bincount(
                    features, weights * mask[feature_doc_indices], _NUM_FEATURES
                )
                for mask in membership.T
            ]
        )
        norms = np.linalg.norm(cluster_sums, axis=1)
        dot_products = np.stack(
            [
                np.bincount(feature_doc_indices, weights * cluster_sum[features])
                for cluster_sum in cluster_sums
            ],
            axis=1,
        )
        cluster_sizes = np.bincount(
            (dot_products / norms).argmax(axis=1), minlength=len(cluster_sums)
        )
        meets_min_size = cluster_sizes >= min(
            _MIN_CLUSTER_SHARE * len(doc_indices), cluster_sizes.max()
        )
        assignments = np.where(meets_min_size, dot_products / norms, -1).argmax(axis=1)

    # Use leave-one-out centroids so that each text is scored as if it were unseen.
    leave_one_out_norms = np.sqrt(
        np.maximum(norms**2 - membership * (2 * dot_products - 1), 1)
    )
    cosines = ((dot_products - membership) / leave_one_out_norms).max(axis=1)
    lengths = np.sqrt([counts.sum() for _, counts in ngrams])
    bands = np.array_split(
        np.argsort(lengths, kind="stable"), min(_LENGTH_BANDS, len(doc_indices))
    )
    calibration = [
        [0.0, *(np.median(values[band]) for band in bands)]
        for values in (lengths, cosines)
    ]
    return (
        sample["lang"][0].as_py(),
        (cluster_sums / norms[:, None]).astype(np.float32).tobytes(),
        *calibration,
    )


def fit_language_model(
    labelled_docs: DataFrame, sample_size: int = 1000, num_clusters: int = 4
) -> LanguageModel:
    """Fit up to ``num_clusters`` centroids on ``text`` for each value of ``lang``.

    Document frequencies are counted over all rows. Centroids are fitted to at most ``sample_size``
    distinct texts per language, sampled by hash. Rows with a null language or no letters are
    ignored; if no rows remain, the model has no languages. More than 256 languages raises
    ``ValueError``, which bounds the size of the broadcast model.
    """
    register_pickle_by_value()
    texts = labelled_docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    texts = texts.select(
        "lang", "text", shiftrightunsigned(xxhash64("text"), 1).alias("draw")
    )
    lang_counts = (
        texts.groupBy("lang")
        .agg(count("*"), count_distinct("draw"))
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} values")
    idf = _compute_idf(texts, sum(row_count for _, row_count, _ in lang_counts))

    # Prefilter so that only about twice the sample size is featurized and shuffled.
    hash_limits = [
        (lang, (2 * sample_size + 50) / distinct_count * 2.0**63)
        for lang, _, distinct_count in lang_counts
    ]
    candidates = texts.join(
        broadcast(
            create_small_dataframe(
                labelled_docs.sparkSession, hash_limits, "lang string, most double"
            )
        ),
        "lang",
    )
    candidates = candidates.filter("draw <= most").dropDuplicates(["draw", "lang"])
    featurized = with_computed_columns(
        candidates,
        [_normalize_text("text")],
        lambda: lambda text_batch: rows_to_columns(
            [_count_ngrams(text) for text in text_batch.to_pylist()], 2
        ),
        "features array<long>, counts array<long>",
    )
    sample = top_n_per_group(
        featurized.select("lang", "draw", "features", "counts"),
        ["lang"],
        ["draw"],
        sample_size,
    )
    schema_ddl = (
        "lang string, centroids binary, lengths array<double>, cosines array<double>"
    )
    schema = arrow_schema(schema_ddl)

    def fit_group(group: pa.Table) -> pa.Table:
        return rows_to_arrow_table([_fit_language(group, idf, num_clusters)], schema)

    fitted = sorted(
        sample.groupBy("lang").applyInArrow(fit_group, schema_ddl).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroids for row in fitted), np.float32
    ).reshape(-1, _NUM_FEATURES)
    lang_indices = np.repeat(
        np.arange(len(fitted)),
        [len(row.centroids) // (4 * _NUM_FEATURES) for row in fitted],
    )
    calibration = [(row.lengths, row.cosines) for row in fitted]
    return LanguageModel(
        [row.lang for row in fitted], idf, centroids.T.copy(), lang_indices, calibration
    )


def _classify(
    model: LanguageModel, tolerance: float, letters: str | None
) -> tuple[str, float, bool]:
    if letters is None or not model.languages:
        return UNDETERMINED, 0.0, True
    features, counts = _count_ngrams(letters)
    cosines = _normalized_tfidf(features, counts, model.idf) @ model.centroids.take(
        features, axis=0
    )
    lang_idx = model.owners[cosines.argmax()]
    cosine = min(float(cosines.max()), 1.0)
    expected_cosine = np.interp(np.sqrt(counts.sum()), *model.usual[lang_idx])
    return model.languages[lang_idx], cosine, bool(cosine < tolerance * expected_cosine)


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, based only on the full ``text``.

    ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and ``score``
    is the cosine similarity. A text is ``rejected`` if its score is below ``tolerance`` times the
    expected similarity for its length and language. If the text is null or has no letters, or the
    model has no languages, the text is labelled `UNDETERMINED`, scores 0 and is rejected.
    All rows are preserved, including duplicates. Existing columns with the result names are replaced.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def build_classifier():
        classify = partial(_classify, LanguageModel(*broadcast_model.value), tolerance)
        return lambda text_batch: rows_to_columns(
            [classify(text) for text in text_batch.to_pylist()], 3
        )

    return with_computed_columns(
        docs,
        [_normalize_text("text")],
        build_classifier,
        "lang_pred string, score double, rejected boolean",
    )
