"""Detect benchmark contamination in documents with a prefix-filtered set join, using only Spark SQL.

Each benchmark item is split into word windows, and each window is a set of shingles with offsets. A
document containing a window must contain all its shingles, so the prefix filter needs only the one
that is rarest in the corpus. That shingle's offset determines where the window would start. If the
window fits in the document at that position, its words are compared with the context stored around
the shingle, so verification does not shuffle the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from kerbline.llm.columns import tokenize_words, unique_column_name, with_result_columns
from kerbline.llm.scratch import Materializer, scratch
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.ranking import first_per_group
from kerbline.workspace import stored


def _row_key() -> Column:
    """Build a key that distinguishes documents even when their ids are null or duplicated.

    This is the join key for verified matches, so different texts must not collide.
    """
    return unhex(sha2(concat_ws(" ", xxhash64("doc_id"), "text"), 256))


def _shingle_hash(width: int) -> Column:
    """Hash ``width`` consecutive ``words`` starting at ``place``, or return null if too few remain."""
    words = [get("words", col("place") + offset) for offset in range(width)]
    return when(col("place") + width <= size("words"), xxhash64(*words))


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows as ``words``, each with the ``items`` that contain it."""
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_words("text").alias("words")
    )
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    item_windows = items.withColumn("start", explode(starts)).withColumn(
        "words", F.slice("words", "start", window_words)
    )
    windows = (
        item_windows.filter("size(words) > 0")
        .groupBy("words")
        .agg(collect_set("item_id").alias("items"))
    )
    return windows.withColumn("window", xxhash64("words"))


def _find_candidate_matches(
    docs: DataFrame,
    windows: DataFrame,
    window_words: int,
    shingle_words: int,
    materialize: Materializer,
) -> DataFrame:
    """Return ``row_key``, ``start``, ``window`` and the document's ``words`` for each candidate window match."""
    windows_with_width = windows.withColumn(
        "width", least(size("words"), lit(shingle_words))
    )
    widths = [
        row.width for row in windows_with_width.select("width").distinct().collect()
    ] or [shingle_words]
    window_shingle_hash = coalesce(
        *[when(col("width") == width, _shingle_hash(width)) for width in widths]
    )
    window_shingles = windows_with_width.select(
        "*", posexplode("words").alias("place", "word")
    ).select(
        "window",
        size("words").alias("length"),
        col("place").alias("offset"),
        window_shingle_hash.alias("shingle"),
    )
    window_shingles = materialize(window_shingles.dropna())

    # Use posexplode_outer so that Spark does not tokenize each text a second time to filter out empty arrays.
    doc_tokens = docs.select(
        _row_key().alias("row_key"), tokenize_words("text").alias("words")
    )
    doc_tokens = doc_tokens.select(
        "*", posexplode_outer("words").alias("place", "word")
    )
    doc_shingle_hash = (
        _shingle_hash(*widths)
        if len(widths) == 1
        else explode(array(*map(_shingle_hash, widths)))
    )
    # The context covers every window containing the shingle and starts `words_before` words before it.
    words_before = least("place", lit(max(window_words - shingle_words, 0)))
    context = F.slice(
        "words", col("place") - words_before + 1, words_before + window_words
    )
    doc_shingles = doc_tokens.select(
        "row_key",
        "place",
        words_before.alias("lead"),
        context.alias("nearby"),
        doc_shingle_hash.alias("shingle"),
    )
    matched_shingles = materialize(
        doc_shingles.join(
            broadcast_if_small(window_shingles.select("shingle")),
            "shingle",
            "left_semi",
        )
    )

    # A shingle absent from the corpus becomes its window's prefix, so that window has no candidates.
    shingle_counts = window_shingles.join(
        matched_shingles.groupBy("shingle").count(), "shingle", "left"
    )
    prefixes = materialize(
        first_per_group(
            shingle_counts, ["window"], [asc_nulls_first("count"), "offset"]
        ).dropna()
    )
    candidates = matched_shingles.join(broadcast_if_small(prefixes), "shingle")
    in_bounds = "offset <= lead AND lead - offset + length <= size(nearby)"
    words_expr = (
        f"CASE WHEN {in_bounds} THEN slice(nearby, lead - offset + 1, length) END"
    )
    return candidates.selectExpr(
        "row_key", "place - offset AS start", "window", f"{words_expr} AS words"
    ).dropna()


def with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 5,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` to ``docs``, based on the full ``text``.

    A window is ``window_words`` consecutive words (see `tokenize_words`) of a ``benchmark`` text, or the
    whole text if it is shorter. ``hit_words`` lists the zero-based positions of words covered by any
    matching window, and ``item_ids`` lists the items those windows come from, sorted as strings.

    Null and empty texts in either input have no words. An item with a null ``item_id`` still flags
    contamination but is not listed, and item ids are deduplicated. All rows of ``docs`` are preserved,
    even with a null or duplicate ``doc_id``. Existing columns with the result names are replaced.
    """
    key_col, matches_col, n_words_col = (
        unique_column_name(docs, name) for name in ("row_key", "found", "n_words")
    )

    def collect_sorted_union(arrays: str | Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(arrays))))

    with scratch(docs.sparkSession, "contamination") as materialize:
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        candidates = _find_candidate_matches(
            docs, windows, window_words, shingle_words, materialize
        )
        verified = candidates.join(broadcast_if_small(windows), ["window", "words"])
        hit_positions = sequence("start", col("start") + size("words") - 1)
        doc_matches = verified.groupBy("row_key").agg(
            struct(
                collect_sorted_union(hit_positions).alias("hit"),
                collect_sorted_union("items").alias("items"),
            )
        )
        doc_matches = stored(doc_matches.toDF(key_col, matches_col), "contamination")

    # Compute the key and word count before the join so that the text is shuffled only if the caller selects it.
    keyed_docs = docs.withColumns(
        {key_col: _row_key(), n_words_col: size(tokenize_words("text")).cast("long")}
    )
    # Avoid a broadcast join: matches grow with the corpus and are much larger in memory than on disk.
    joined = keyed_docs.join(doc_matches.hint("merge"), key_col, "left")
    results = {
        "n_words": col(n_words_col),
        "hit_words": coalesce(col(matches_col)["hit"], array()),
        "item_ids": coalesce(col(matches_col)["items"], array()),
        "contaminated": col(matches_col).isNotNull(),
    }
    return with_result_columns(joined, results).drop(key_col, matches_col, n_words_col)
